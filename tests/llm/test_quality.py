import random

import numpy as np

from aerostar.llm.quality import judge_documents


def test_small_sources_are_judged_by_their_language(spark):
    """Made-up texts: a large source, and in the same and in a rare language a few documents that are mostly symbols."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefghijklmnop"), rng.integers(2, 9))) for _ in range(3000)]
    good = lambda: " ".join(rng.choice(words, 200)) + "."
    junk = lambda: " ".join(f"#{w}$$%|<>&*" for w in rng.choice(words, 200))
    rows = [(k, "en", "large", good()) for k in range(400)]
    rows += [(1000, "en", "small", junk()), (1001, "en", "small", junk()), (1002, "en", "small", good())]
    rows += [(2000, "xx", "rare", junk()), (2001, "xx", "rare", good())]
    kept = {r["doc_id"] for r in judge_documents(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")).where("kept").collect()}
    assert not kept & {1000, 1001, 2000}
    assert {1002, 2001} <= kept and len(kept) >= 395


def test_a_missing_source_is_judged_by_its_own_documents(spark):
    """Made-up texts: those without a source are all alike, and those of another small source don't change that."""
    rng = random.Random(1)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(80))
    rows = [(k, "en", None, text()) for k in range(250)] + [(300 + k, "en", "small", text().upper() + " #!" * 40) for k in range(3)]
    got = {r["doc_id"]: r["kept"] for r in judge_documents(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")).collect()}
    assert sum(got[k] for k in range(250)) >= 245 and not any(got[300 + k] for k in range(3))
