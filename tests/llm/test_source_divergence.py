import random
import re
from collections import Counter, defaultdict

from aerostar.llm.source_divergence import SCALE, audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, n int, documents long, total string"


def _expected(docs, least, top):
    """The audit straight from its definition, over every pair and term."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in docs:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    rows = set()
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= least]
        own = [s for other, s in groups if other == lang]
        share = lambda of: {t: 1 + SCALE * (of[t] + 2) // (sum(of[k] for k in kept) + 2 * len(kept)) for t in kept}
        shares = {s: share(counts[lang, s]) for s in own}
        whole = share(sum((counts[lang, s] for s in own), Counter()))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        pairs = [(sum(f(shares[source][t], shares[s][t]) for t in kept), s) for s in own if s != source]
        terms = [(f(p, whole[t]), t) for t, p in shares[source].items() if counts[lang, source][t] and p > whole[t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, top)):
            order = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
            rows |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(order, 1)}
    return rows


def test_equals_the_definition(spark, monkeypatch):
    """Made-up texts, with odd characters, ties, repeated rows, and a language that keeps no term."""
    monkeypatch.setattr("aerostar.llm.source_divergence.CELLS", 60)
    rng = random.Random(2)
    words = ["Ab", "aB", "é", "É", "x1y", "don't", "漢字", "\U0001f600", "_z_", "w\x7fv", *(f"t{chr(97 + k)}" for k in range(20))]
    docs = [(k, " ".join(rng.choices(words[: rng.choice([8, 30])], k=rng.randint(1, 40))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "c", "", None, "é"]), 1, 2, "x") for k in range(120)]
    docs += [docs[0], (500, None, "en", "silent", 1, 2, "x"), (501, "", "fr", "a", 1, 2, "x"), (502, "seul", "fr", "b", 1, 2, "x")]
    got = audit_sources(spark.createDataFrame(docs, SCHEMA), least_documents=4, top=5)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _expected(docs, 4, 5)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
