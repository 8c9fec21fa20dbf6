"""Reject documents whose text statistics are robust multivariate outliers.

Each text gives a vector of transformed statistics. Per language and source, the
minimum-covariance-determinant estimate finds the centre and covariance of the most
concentrated part of the documents, which outliers cannot pull towards themselves. A
document far from that centre, by Mahalanobis distance, is rejected.

The estimate runs on all documents: every step aggregates sums on the map side, and
only one row per group leaves the aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.llm.storage import stored
from aerostar.llm.words import WordHashes, mixed

#: Statistics of the vector.
FEATURES = ("word_length", "symbols", "marks", "capitals", "duplicate_lines", "repeated_words")
#: Share of a group's documents that the estimate describes.
CORE = 0.75
#: Concentration steps; the determinant rarely falls further after three.
STEPS = 3
#: Standard deviation that each statistic has at least: many are 0 in most texts, and a
#: repeated line or two is no fault.
LEAST_SPREAD = (0.05, 0.03, 0.04, 0.05, 0.2, 0.1)
#: Words that a text's own statistics must outweigh: short texts vary more by chance.
PRIOR_WORDS = 50.0
#: Documents that a group needs for an estimate of its own; smaller ones use that of their language or of the corpus.
LEAST_GROUP = 200
#: Chance that a normal vector lies beyond the limit, as standard deviations of one variable.
LIMIT_SIGMA = 5.0

_SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
_MARKS = np.frombuffer(b"!?.,;:-\"'()[]{}/\\+=@^_`~", dtype=np.uint8)
_STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated_words(words: list[bytes], hashes: WordHashes) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    own = hashes.of(words)
    windows = mixed(mixed(own[:-2]) * np.uint64(3) + own[1:-1]) * np.uint64(5) + own[2:]
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    covered = np.zeros(len(own), dtype=bool)
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    for k in range(3):
        covered[k : len(windows) + k] |= again
    return int(covered.sum())


def text_statistics(text: bytes | None, hashes: WordHashes) -> tuple:
    """The five base counts of a UTF-8 text, and its vector of transformed statistics."""
    text = text or b""
    words = text.split()
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    n = len(words)
    chars = int(counts[:128].sum() + counts[192:].sum() - counts[32] - counts[9:14].sum())
    symbols = int(counts[_SYMBOLS].sum())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated_lines = len(lines) - len(set(lines))
    repeated = _repeated_words(words, hashes)
    capitals, letters = int(counts[65:91].sum()), int(counts[65:91].sum() + counts[97:123].sum())
    weight = n / (n + PRIOR_WORDS)
    vector = (
        math.log(max(chars, 1) / max(n, 1)),
        weight * math.sqrt(symbols / max(chars, 1)),
        weight * math.sqrt(int(counts[_MARKS].sum()) / max(chars, 1)),
        weight * math.sqrt(capitals / max(letters, 1)),
        weight * math.sqrt(repeated_lines / max(len(lines), 1)),
        weight * math.sqrt(repeated / max(n, 1)))
    return (n, chars, symbols, repeated_lines, repeated), vector


def chi_square_limit(dimensions: int, sigma: float) -> float:
    """Squared distance that a normal vector exceeds as rarely as one variable exceeds ``sigma`` (Wilson-Hilferty)."""
    spread = 2 / (9 * dimensions)
    return dimensions * (1 - spread + sigma * math.sqrt(spread)) ** 3


def _distance() -> Column:
    """Squared Mahalanobis distance of the columns x0, x1, ... from the joined centre and inverse covariance."""
    p = len(FEATURES)
    off = [F.col(f"x{i}") - F.element_at("centre", i + 1) for i in range(p)]
    terms = [(1 if i == j else 2) * F.element_at("inverse", i * p + j + 1) * off[i] * off[j] for i in range(p) for j in range(i, p)]
    return sum(terms[1:], terms[0])


_ESTIMATE = "part string, centre array<double>, inverse array<double>"


def _first_estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and spread by medians and quartiles."""
    for batch in batches:
        rows = []
        for part, *quartiles in batch.itertuples(index=False):
            low, middle, high = np.array([list(q) for q in quartiles]).T
            spread = np.maximum((high - low) * 0.7413, LEAST_SPREAD)
            rows.append((part, middle, np.diag(spread**-2.0).ravel()))
        yield pd.DataFrame(rows, columns=["part", "centre", "inverse"])


def _estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance from a group's number of documents, sums and sums of products."""
    p = len(FEATURES)
    for batch in batches:
        rows = []
        for part, n, *sums in batch.itertuples(index=False):
            centre = np.array(sums[:p]) / n
            products = np.zeros((p, p))
            products[np.triu_indices(p)] = sums[p:]
            products = products + np.triu(products, 1).T
            covariance = products / n - np.outer(centre, centre) + np.diag(np.square(LEAST_SPREAD))
            rows.append((part, centre, np.linalg.inv(covariance).ravel()))
        yield pd.DataFrame(rows, columns=["part", "centre", "inverse"])


def minimum_covariance(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of the most concentrated share of each ``part``'s vectors.

    Starts from medians and repeats concentration steps: keep the documents nearest to the
    centre, and estimate again from those.
    """
    p = len(FEATURES)
    estimate = stored(
        rows.groupBy("part").agg(*(F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(p)))
        .mapInPandas(_first_estimates, _ESTIMATE), "estimate")
    for _ in range(STEPS):
        near = rows.join(estimate, "part").withColumn("distance", _distance())
        limits = near.groupBy("part").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        core = near.join(limits, "part").where("distance <= limit")
        sums = [F.sum(f"x{i}") for i in range(p)] + [F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i in range(p) for j in range(i, p)]
        estimate = stored(
            core.groupBy("part").agg(F.count("*").alias("n"), *(s.alias(f"s{k}") for k, s in enumerate(sums)))
            .mapInPandas(_estimates, _ESTIMATE), "estimate")
    return estimate


def _parts(rows: DataFrame) -> DataFrame:
    """Add ``part``, by whose estimate a document is judged, and ``describes``, the parts whose estimates it enters.

    A part is a language and source. Small ones are judged by their whole language, and those
    of rare languages by the whole corpus, so every estimate that can have enough documents does.
    """
    counts = rows.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"))
    language = Window.partitionBy("lang")
    named = lambda *columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})  # a NULL source is not the whole language
    own, whole = named("lang", "source"), named("lang")
    groups = stored(
        counts.withColumn("of_language", F.sum("n").over(language)).withColumn("least", F.min("n").over(language)).select(
            F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
            F.when(F.col("n") >= LEAST_GROUP, own).when(F.col("of_language") >= LEAST_GROUP, whole).otherwise("all").alias("part"),
            F.when((F.col("of_language") >= LEAST_GROUP) & (F.col("least") < LEAST_GROUP), whole).alias("shared")), "groups")
    everything = F.lit(None if groups.where("part = 'all'").isEmpty() else "all").cast("string")
    groups = groups.withColumn("describes", F.array_distinct(F.array_compact(F.array("part", "shared", everything)))).drop("shared")
    return rows.join(
        groups, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_lang", "of_source")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for each document.

    Returns ``doc_id``, the base counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (under 50 words, or more than
    half of them in repeated three-word windows), ``distance`` (squared Mahalanobis
    distance; NULL if the base rules fail) and ``kept``. NULL and empty texts have no
    words and fail the base rules; a NULL language or source is a group like any other.
    """
    p = len(FEATURES)
    vector = [f"x{i}" for i in range(p)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [text_statistics(text, hashes) for text in batch["text"]]
            frame = pd.DataFrame([counts + values for counts, values in found],
                                 columns=[c.split()[0] for c in _STATISTICS.split(", ")] + vector)
            yield pd.concat([batch[["doc_id", "lang", "source"]].reset_index(drop=True), frame], axis=1)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                        F.col("source").cast("string").alias("source"), F.col("text").cast("binary").alias("text"))
    rows = texts.mapInPandas(
        run, f"doc_id long, lang string, source string, {_STATISTICS}, " + ", ".join(f"{x} double" for x in vector))
    rows = stored(rows.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")), "statistics")
    rows = _parts(rows)
    estimate = minimum_covariance(rows.where("not base_failed").select(F.explode("describes").alias("part"), *vector))
    limit = chi_square_limit(p, LIMIT_SIGMA)
    return (
        rows.join(estimate, "part", "left")
        .withColumn("distance", F.when(~F.col("base_failed"), _distance()))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
                F.coalesce(F.col("distance") <= limit, F.lit(False)).alias("kept")))
