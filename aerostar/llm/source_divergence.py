"""Audit how far the vocabularies of sources lie apart, in whole numbers.

Each language keeps the terms of enough documents. The share of a term in a source is a
smoothed frequency in billionths, and two shares p and q differ by
``(p - q)**2 // (p + q)``. Added up over all terms, this says how unlike two sources are; a
single term's part in the difference from the whole language says what makes a source unlike.

Most terms are rare, so few different counts occur in very many places. The vocabulary of a
language is dealt to blocks, and in each block reordered so that equal counts lie together.
A source is then a short column of runs. For a pair of sources, the boundaries of their
runs are merged, and the difference is worked out once for each common run and multiplied by
its length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar.llm.storage import stored

#: Unit of the shares.
SCALE = 1_000_000_000
#: Counts (terms times sources) of one block of a vocabulary.
CELLS = 2_000_000
#: Different terms that a task counts before it hands them on.
HELD = 500_000

#: ASCII letters in lower case and all bytes of other characters; the rest parts terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_COUNTS = "lang string, source string, term binary, n long, documents long"


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term``, its occurrences ``n`` and the ``documents`` that hold it; NULLs are read as ''."""

    def frame(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> pd.DataFrame:
        return pd.DataFrame(
            [(*group, term, n, documents[term]) for group, (terms, documents) in found.items() for term, n in terms.items()],
            columns=["lang", "source", "term", "n", "documents"]).astype({"n": "int64", "documents": "int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                words = text.translate(_LETTERS).split()
                terms, documents = found[lang, source]
                terms.update(words)
                documents.update(set(words))
            if sum(len(terms) for terms, _ in found.values()) >= HELD:
                yield frame(found)
                found.clear()
        yield frame(found)

    counted = _groups_and_texts(docs).mapInPandas(run, _COUNTS)
    return counted.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _groups_and_texts(docs: DataFrame) -> DataFrame:
    named = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source", "text")}
    return docs.select(named["lang"].alias("lang"), named["source"].alias("source"), named["text"].cast("binary").alias("text"))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """Smoothed shares of the given counts, in billionths; ``total`` is the sum of all smoothed counts."""
    return np.array([1 + SCALE * (n + 2) // total for n in counts.tolist()], dtype=np.int64)


class Column:
    """Run-length encoded shares of one source over a block's terms."""

    def __init__(self, counts: np.ndarray, total: int):
        self.starts = np.flatnonzero(np.append(True, counts[1:] != counts[:-1])[: len(counts)])
        self.shares = shares(counts[self.starts], total)
        self.size = len(counts)

    def differences(self, other: Column) -> tuple[np.ndarray, np.ndarray]:
        """Difference in each run that both columns have in common, and the run's length."""
        starts = np.union1d(self.starts, other.starts)
        p, q = (c.shares[np.searchsorted(c.starts, starts, side="right") - 1] for c in (self, other))
        return (p - q) ** 2 // (p + q), np.diff(np.append(starts, self.size))

    def whole(self) -> np.ndarray:
        """The share of every term."""
        return np.repeat(self.shares, np.diff(np.append(self.starts, self.size)))


def _compare_block(terms: pd.DataFrame, groups: pd.DataFrame, top: int) -> pd.DataFrame:
    """What one block of a language's vocabulary adds to each pair of sources, and its most telling terms."""
    groups = groups.sort_values("source", ignore_index=True)
    sources = groups["source"].tolist()
    rows = [(a, "pair", b, 0) for a in sources for b in sources if a != b] if not len(terms) else []
    if len(terms):
        counts = np.zeros((len(sources), len(terms)), dtype=np.int64)
        of = pd.Index(sources).get_indexer(np.concatenate(terms["sources"].to_numpy()))
        counts[of, np.repeat(np.arange(len(terms)), terms["sources"].map(len))] = np.concatenate(terms["counts"].to_numpy())
        order = np.lexsort(counts)
        counts, names = counts[:, order], terms["term"].to_numpy()[order]
        columns = [Column(own, int(n)) for own, n in zip(counts, groups["total"])]
        language = Column(counts.sum(axis=0), int(groups["lang_total"].iloc[0]))
        for a, column in enumerate(columns):
            for b in range(a):
                value, length = column.differences(columns[b])
                value = int((value * length).sum())
                rows += [(sources[a], "pair", sources[b], value), (sources[b], "pair", sources[a], value)]
            value, length = column.differences(language)
            value = np.repeat(value, length)
            telling = np.flatnonzero((counts[a] > 0) & (column.whole() > language.whole()))
            if len(telling) > top:
                telling = telling[value[telling] >= np.partition(value[telling], -top)[-top]]
            best = nsmallest(top, ((-int(value[k]), names[k].encode()) for k in telling))
            rows += [(sources[a], "term", term.decode(), -less) for less, term in best]
    return pd.DataFrame(rows, columns=["source", "part", "item", "value"]).assign(lang=groups["lang"].iloc[0])


def audit_sources(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare every source of a language with its other sources and with the whole language.

    Returns ``lang, source, part, item, value, rank``. In part ``pair``, ``item`` is another
    source of the language and ``value`` the difference of the two over all kept terms. In part
    ``term``, ``item`` is one of the ``top`` terms by which the source exceeds its language most.
    Ranks count from 1 within a source and part, by falling value and then by item.

    A NULL text, language or source is read as ''. Sources without terms are compared like
    any other, and a language that keeps no term gives differences of 0. Repeated rows count
    as often as they occur; an empty table gives no rows.
    """
    vocabulary = stored(
        term_counts(docs).groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("of"))
        .where(F.col("documents") >= least_documents).select("lang", "term", F.col("of.source").alias("sources"), F.col("of.n").alias("counts")),
        "vocabulary")
    sums = vocabulary.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("of")).groupBy(
        "lang", F.col("of.sources").alias("source")).agg(F.sum("of.counts").alias("n"))
    kept = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = (
        _groups_and_texts(docs).select("lang", "source").distinct()
        .join(sums, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0, ["n", "terms"]))
    of_language = Window.partitionBy("lang")
    groups = stored(groups.select(
        "lang", "source", (F.col("n") + 2 * F.col("terms")).alias("total"), (F.sum("n").over(of_language) + 2 * F.col("terms")).alias("lang_total"),
        F.greatest(F.lit(1), F.ceil(F.col("terms") * F.count("*").over(of_language) / CELLS)).cast("long").alias("blocks")), "sources")
    cuts = groups.select(F.col("lang").alias("of_lang"), F.col("blocks").alias("cuts")).distinct()
    placed = vocabulary.join(cuts, F.col("lang") == F.col("of_lang")).select(
        "lang", F.pmod(F.xxhash64("term"), "cuts").alias("block"), "term", "sources", "counts")
    compared = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = placed.groupBy("lang", "block").cogroup(compared.groupBy("lang", "block")).applyInPandas(
        lambda terms, groups: _compare_block(terms, groups, top), "lang string, source string, part string, item string, value long")
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(ranked)).where((F.col("part") == "pair") | (F.col("rank") <= top)))
