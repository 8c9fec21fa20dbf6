import random
from fractions import Fraction

import numpy as np
import pytest

from aerostar.llm.ngram_join import _Levels, _parities, similar_documents


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _expected(docs, percent, width):
    sets = {d: _shingles(t, width) for d, t in docs}
    component = {d: d for d in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    return {(d, len(sets[d]), component[d]) for d in sets}


def _documents(seed):
    """Made-up texts: originals, edited copies of copies, exact copies, shared passages and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 3)))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n\t", "one", "One", "two words", "TWO  words", "x" * 50_000, "a b c " * 4000]
    for _ in range(25):
        text = [word() for _ in range(rng.randint(5, 120))] + passage * rng.randint(0, 1)
        for _ in range(rng.choice([1, 1, 2, 14])):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = word()
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("percent", "width"), [(90, 3), (80, 5)])
def test_components_equal_those_of_all_pairs(spark, percent, width):
    docs = _documents(percent)
    df = spark.createDataFrame([(d, t, "x", 0) for d, t in docs], "doc_id long, text string, region string, node int")
    got = similar_documents(df, percent / 100, width).collect()
    assert len(got) == len(docs)
    assert {tuple(r) for r in got} == _expected(docs, percent, width)


def test_repeated_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    text, other = "a b c d e f g", "h i j k l m n"
    rows = [(5, text), (5, text), (7, text), (5, other), (9, other), (None, text), (11, None)]
    got = sorted(map(tuple, similar_documents(spark.createDataFrame(rows, schema), 0.9, 3).collect()), key=str)
    assert [r for r in got if r[0] is not None] == [(11, 0, 11), (5, 5, 5), (5, 5, 5), (5, 5, 5), (7, 5, 5), (9, 5, 5)]
    assert similar_documents(spark.createDataFrame([], schema), 0.9, 3).collect() == []


def test_parity_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    for size in (0, 1, 40, 3000):
        common, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (size, size // 9, 3))
        x, y = (_parities(np.append(common, own)).view(np.uint64) for own in (a, b))
        assert np.bitwise_count(x ^ y).sum() <= len(a) + len(b)


@pytest.mark.parametrize("percent", [90, 80])
def test_similar_sets_share_a_key_and_quoted_passages_hardly_any(percent):
    rng = np.random.default_rng(percent)
    levels, quoted, every = _Levels(Fraction(percent, 100)), 0, 0
    for size in (1, 2, 5, 9, 10, 11, 40, 41, 300, 2000):
        for _ in range(20):
            common, own, other = (np.unique(rng.integers(0, 2**64, n, dtype=np.uint64)) for n in (size, size // 3, size))
            spare = size * (100 - percent) // percent  # as many others as a similar pair may have
            cut = rng.integers(0, spare + 1)
            a, b = np.append(common, own[:cut]), np.append(common, other[: spare - cut])
            assert np.intersect1d(levels.keys(np.sort(a)), levels.keys(np.sort(b))).size
            x, y = (levels.keys(np.sort(s)) for s in (np.append(common, own), np.append(common[: size // 3], other)))
            quoted, every = quoted + np.intersect1d(x, y).size, every + len(x)
    assert quoted < every / 50
