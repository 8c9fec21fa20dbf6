from collections import Counter
from math import log

import pytest

from aerostar.llm import language_model
from aerostar.llm.tokens import encoder, rank_file

#: Made-up texts, odd ones included.
TEXTS = ["the plane leaves at noon", "the plane leaves at night", "the plane leaves at noon today", "", None, "zebra", "\U0001f600 the plane"]


@pytest.mark.parametrize("most_frequent", [0, 3, 1_000_000])
def test_scores_equal_counting_by_hand(spark, monkeypatch, most_frequent):
    monkeypatch.setattr(language_model, "MOST_FREQUENT", most_frequent)
    ranks = rank_file("byte_bpe_50k.tiktoken")
    grams = [[tuple(ids[k : k + 3]) for k in range(len(ids) - 2)] for t in TEXTS for ids in [[-1, -1, *encoder(ranks).encode_ordinary(t or "")]]]
    every = [g for own in grams for g in own]
    n3, n12, n23 = Counter(every), Counter(g[:2] for g in every), Counter(g[1:] for g in every)
    n2, n3rd = Counter(g[1] for g in every), Counter(g[2] for g in every)

    def score(g):
        if n3[g] > 1:
            return log((n3[g] - 1) / (n12[g[:2]] - 1))
        if n23[g[1:]] > 1:
            return log(0.4 * (n23[g[1:]] - 1) / (n2[g[1]] - 1))
        return log(0.16 * max(n3rd[g[2]] - 1, 0.5) / len(every))

    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, gram int")
    got = {r["doc_id"]: r for r in language_model.score_documents(docs, ranks).collect()}
    assert len(got) == len(TEXTS)
    for k, own in enumerate(grams):
        assert got[k]["n_tokens"] == len(own)
        assert got[k]["score"] == (pytest.approx(sum(map(score, own)) / len(own)) if own else None)
