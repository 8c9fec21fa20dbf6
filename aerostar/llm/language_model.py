"""Stupid-backoff scores of documents under an n-gram model of their own corpus.

N-grams are runs of up to three tokens. Their counts are tables partitioned by a hash of
the n-gram. A trigram's score needs its own count and those of the shorter n-grams inside
it; these are joined once per distinct trigram. Documents are exploded into their
trigrams, joined to the scores and summed.

A few frequent trigrams make up most of any text, and would be hot join keys. Their scores,
of bounded number, go to every task; only the others are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.storage import stored
from aerostar.llm.tokens import encoder

#: Factor for each step to a shorter n-gram.
BACKOFF = 0.4
#: Trigrams whose scores are sent to every task at most (16 bytes each).
MOST_FREQUENT = 1_000_000
#: Tokens that are counted together before their n-grams leave Python.
CHUNK = 2_000_000


def trigrams(ids: list[int]) -> np.ndarray:
    """Each token with the two before it as one number; two marks of the value 0 precede the text."""
    padded = np.zeros(len(ids) + 2, dtype=np.int64)
    padded[2:] = ids
    padded[2:] += 1
    return (padded[:-2] << 40) | (padded[1:-1] << 20) | padded[2:]


def count_trigrams(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``gram`` and ``n`` for every trigram of the corpus; counts are summed within each task first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, held, size = encoder(ranks).encode_ordinary, [], 0
        for batch in batches:
            for text in batch["text"]:
                if text:
                    held.append(trigrams(encode(text)))
                    size += len(held[-1])
                if size >= CHUNK:
                    yield pd.DataFrame(dict(zip(("gram", "n"), np.unique(np.concatenate(held), return_counts=True))))
                    held, size = [], 0
        if held:
            yield pd.DataFrame(dict(zip(("gram", "n"), np.unique(np.concatenate(held), return_counts=True))))

    return docs.select(F.col("text").cast("string").alias("text")).mapInPandas(run, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n"))


def score_trigrams(counts: DataFrame) -> DataFrame:
    """``gram, n, score``: logarithm of the stupid-backoff score of each trigram's last token.

    The occurrence that is being judged is taken out of every count; otherwise each n-gram
    would vouch for itself, and the model would never back off.
    """
    low = (1 << 20) - 1
    parts = counts.select(
        "gram", "n", F.shiftright("gram", 20).alias("context"), F.col("gram").bitwiseAND((1 << 40) - 1).alias("pair"),
        F.shiftright("gram", 20).bitwiseAND(low).alias("middle"), F.col("gram").bitwiseAND(low).alias("last"))
    contexts = parts.groupBy("context").agg(F.sum("n").alias("n_context"))
    pairs = parts.groupBy("pair").agg(F.sum("n").alias("n_pair"))
    middles = parts.groupBy("middle").agg(F.sum("n").alias("n_middle"))
    lasts = parts.groupBy("last").agg(F.sum("n").alias("n_last"))
    total = parts.agg(F.sum("n")).first()[0] or 1
    score = (
        F.when(F.col("n") > 1, F.log((F.col("n") - 1) / (F.col("n_context") - 1)))
        .when(F.col("n_pair") > 1, F.log(BACKOFF * (F.col("n_pair") - 1) / (F.col("n_middle") - 1)))
        .otherwise(F.log(BACKOFF**2 * F.greatest(F.col("n_last") - 1, F.lit(0.5)) / F.lit(total))))
    # Counts of single tokens have at most as many rows as the vocabulary.
    return parts.join(contexts, "context").join(pairs, "pair").join(F.broadcast(middles), "middle").join(F.broadcast(lasts), "last").select(
        "gram", "n", score.alias("score"))


def score_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``score``, the mean logarithmic score of a document's tokens.

    NULL and empty texts have no tokens and a NULL score. Rows that repeat an id are scored
    together, as one document.
    """
    scores = stored(score_trigrams(stored(count_trigrams(docs, ranks), "trigrams")), "trigram-scores")
    # Frequency classes are powers of two, so the histogram that sets the bound has at most 64 rows.
    classes = scores.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).agg(F.count("*").alias("grams")).orderBy(F.desc("power")).collect()
    least, room = 1 << 62, MOST_FREQUENT
    for row in classes:
        room -= row["grams"]
        if room < 0:
            break
        least = 1 << row["power"]
    frequent = scores.where(F.col("n") >= least).select("gram", "score").toArrow().sort_by("gram")
    shared = docs.sparkSession.sparkContext.broadcast((frequent["gram"].to_numpy(), frequent["score"].to_numpy()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks).encode_ordinary
        known, values = shared.value
        for batch in batches:
            docs, grams, counts, sums = [], [], [], []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                own, n = np.unique(trigrams(encode(text) if text else []), return_counts=True)
                at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
                found = known[at] == own if len(known) else np.zeros(len(own), dtype=bool)
                # The first row carries what the frequent trigrams add, and the document's length. Its key
                # is below 0, which no trigram is, and differs between documents.
                docs.append(np.full(1 + (~found).sum(), doc))
                grams += [[-1 - (int(doc) & 0xFFFFFFFF)], own[~found]]
                counts += [[n.sum()], n[~found]]
                sums += [[(values[at[found]] * n[found]).sum()], np.zeros((~found).sum())]
            if docs:
                yield pd.DataFrame({"doc_id": np.concatenate(docs), "gram": np.concatenate(grams).astype(np.int64),
                                    "n": np.concatenate(counts).astype(np.int64), "known": np.concatenate(sums)})

    exploded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        "doc_id is not null").mapInPandas(run, "doc_id long, gram long, n long, known double")
    rare = scores.where(F.col("n") < least).select("gram", "score")
    return (
        exploded.join(rare, "gram", "left").groupBy("doc_id").agg(
            F.sum(F.when(F.col("gram") < 0, F.col("n")).otherwise(0)).alias("n_tokens"),
            F.sum(F.col("known") + F.coalesce(F.col("score") * F.col("n"), F.lit(0.0))).alias("sum"))
        .select("doc_id", "n_tokens", F.when(F.col("n_tokens") > 0, F.col("sum") / F.col("n_tokens")).alias("score")))
