import hashlib
from collections import defaultdict

import numpy as np
import pytest

from aerostar.llm import byte_bpe, embeddings, packing, quality, token_counts, warc
from aerostar.llm.tokens import encoder, rank_file

#: Made-up texts, odd ones included.
TEXTS = [None, "", " ", "Hello, world's end!  \n\n x", "<|endoftext|> né 漢字 \U0001f600", "word " * 3000, "word " * 3000, "a b c d e f g"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, None, "s", 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string, ids int")


def test_encoding_equals_the_tokenizer_and_decodes_back(docs):
    ranks = rank_file("byte_bpe_multi_50k.tiktoken")
    for row in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == encoder(ranks).encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_every_token_is_packed_once(docs):
    ranks = rank_file("byte_bpe_50k.tiktoken")
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, ranks).collect():
        documents[r["doc_id"], r["doc_tokens"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {d: n for d, n in documents} == {k: len(encoder(ranks).encode_ordinary(t or "")) + 1 for k, t in enumerate(TEXTS)}
    for pieces in [*documents.values(), *sequences.values()]:
        assert all(start == sum(n for s, n in pieces if s < start) for start, _ in pieces)
    assert all(sum(n for s, n in documents[key]) == key[1] for key in documents)
    assert all((n := sum(n for _, n in s)) <= 2048 and n & (n - 1) == 0 for s in sequences.values())


def test_histogram_answers_for_any_limit(spark):
    lengths = [0, 0, 3, 5, 5, 2000]
    table = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "length long"))
    for r in table.collect():
        assert r["tokens_cut"] == sum(min(n, r["length"]) for n in lengths)
        assert r["documents_from"] == sum(n >= r["length"] for n in lengths)
    assert [r["tokens_cut"] for r in token_counts.at_limits(table, [4]).collect()] == [15]


def test_histogram_of_no_documents_is_empty(spark):
    assert token_counts.length_histogram(spark.createDataFrame([], "length long")).collect() == []


def test_base_rules_of_quality(docs):
    got = {r["doc_id"]: r for r in quality.judge_documents(docs).collect()}
    assert len(got) == len(TEXTS) and not any(r["kept"] for r in got.values())
    assert got[5]["n_repeat_words"] == 3000 and got[7]["n_repeat_words"] == 0 and got[0]["n_words"] == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [v.tolist() for base in rng.normal(size=(30, 64)) for v in base + 0.2 * rng.normal(size=(5, 64))]
    units = np.array([np.array(v) / np.linalg.norm(v) for v in rows])
    links = (units @ units.T >= 0.9).sum(1) - 1
    rows += [None, [0.0] * 64, [float("nan")] * 64, [None] * 64]
    got = {r["vec_id"]: r for r in embeddings.similar_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    assert sum(got[k]["n_links"] for k in range(len(links))) >= 0.99 * links.sum() > 0
    assert all(got[k]["n_links"] <= n for k, n in enumerate(links)) and all(got[k]["kept"] and not got[k]["n_links"] for k in range(150, 154))


def test_archives_are_read_back(spark):
    long = "<p>é</p>" * 400
    pages = spark.createDataFrame([(1, "http://a", long), (2, None, long), (3, "http://c", None), (4, "x y", "short")], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in warc.read_records(warc.write_archives(pages)).collect()}
    assert (got[1]["record_type"], got[1]["refers_to"], got[1]["payload"]) == ("revisit", 2, None)
    assert bytes(got[2]["payload"]) == long.encode() and bytes(got[3]["payload"]) == b"" and bytes(got[4]["payload"]) == b"short"
    assert got[1]["digest"] == hashlib.sha1(long.encode()).hexdigest()
