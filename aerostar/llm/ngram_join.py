"""Exact self-join of documents by the Jaccard similarity of their word shingles.

1. The space of all shingles is cut into parts. Sets of a given size that are similar enough
   differ in so few shingles that, with more parts than that, at least one part holds the same
   shingles of both. So a document gets one key per part, the hash of its shingles there, and only
   documents that share a key are compared. A part holds several shingles; texts that merely
   quote the same passages seldom agree in all of them.
2. Documents are connected before they are compared in full: see ``_connect``.

Nothing is sampled or capped: every pair of different sets at or above the
similarity ends in the same component.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar.llm.components import connected_components
from aerostar.llm.storage import sent_if_small, stored
from aerostar.llm.words import WordHashes, mixed, shingle_hashes

#: Parity sketch of a set: each shingle flips one of 256 bits, kept in four numbers. Two sketches
#: differ in no more bits than their sets differ in shingles, so they rule out pairs without error.
SKETCH = ("bits0", "bits1", "bits2", "bits3")


def _ratio(similarity: float) -> Fraction:
    return Fraction(str(similarity))


class _Levels:
    """Ranges of set sizes, each with its number of parts.

    Two similar sets lie in one range or in neighbouring ones; a set that may have partners in the
    range below gets keys there too.
    """

    def __init__(self, t: Fraction):
        p, q = t.numerator, t.denominator
        starts = [1]
        while starts[-1] < 1 << 40:
            starts.append(max(starts[-1] + 1, starts[-1] * q * q // (p * p)))
        self.p, self.q, self.starts = p, q, np.array(starts)
        largest = [s - 1 for s in starts[1:]]
        #: Shingles in which two similar sets that meet in a range differ at most.
        self.differing = [(q - p) * (size + size * q // p) // (q + p) for size in largest]

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Keys of a set of sorted 64-bit hashes."""
        size = len(shingles)
        if not size:
            return np.empty(0, dtype=np.int64)
        level = int(np.searchsorted(self.starts, size, side="right")) - 1
        levels = [level - 1, level] if level and -(-self.p * size // self.q) < self.starts[level] else [level]
        spread = mixed(shingles)
        return np.concatenate([self._keys(shingles, spread, at) for at in levels]).view(np.int64)

    def _keys(self, shingles: np.ndarray, spread: np.ndarray, level: int) -> np.ndarray:
        # Some parts more than needed: a part without shingles, which many sets share, then hardly ever has to count.
        differing = self.differing[level]
        parts = differing + 3 + differing // 8
        place = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        held, sums = place[first], np.add.reduceat(spread, first)
        if len(held) <= differing:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), held)
            held, sums = np.append(held, empty), np.append(sums, np.zeros(len(empty), dtype=np.uint64))
        return mixed(sums + mixed(held + np.uint64(level << 40)))


def _parities(shingles: np.ndarray) -> np.ndarray:
    """Parity sketch of a set of 64-bit hashes, as four numbers."""
    return np.packbits(np.bincount((shingles & np.uint64(255)).astype(np.int64), minlength=256) & 1).view(np.int64)


def _sketches(docs: DataFrame, id_col: str, text_col: str, width: int, t: Fraction) -> DataFrame:
    """Per document: set size, set fingerprint, keys and parity sketch."""
    levels = _Levels(t)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"]):
                own = shingle_hashes(text, width, hashes)
                rows.append((doc, len(own), xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None, levels.keys(own), *_parities(own)))
            yield pd.DataFrame(rows, columns=["doc", "n_shingles", "print", "keys", *SKETCH])

    return docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text")).mapInPandas(
        run, "doc long, n_shingles long, print binary, keys array<long>, " + ", ".join(f"{b} long" for b in SKETCH))


def _sets(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``node`` and ``shingles`` (sorted 64-bit hashes) of the given documents; rows may repeat an id with other texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            own = [shingle_hashes(text, width, hashes).tobytes() for text in batch["text"]]
            keep = [xxhash.xxh3_128_digest(s) == p for s, p in zip(own, batch["print"])]
            yield pd.DataFrame({"node": batch["node"], "shingles": own})[keep]

    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("binary").alias("text"))
    return texts.join(nodes, "node").mapInPandas(run, "node long, shingles binary").dropDuplicates(["node"])


def _similar(pairs: DataFrame, sets: DataFrame, t: Fraction) -> DataFrame:
    """Those of the (a, b) ``pairs`` whose sets are similar enough. All partners of ``a`` meet its set in one row each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(t.denominator * common >= t.numerator * (len(x) + len(y) - common))
            yield batch.loc[keep, ["a", "b"]]

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y").mapInPandas(run, "a long, b long"))


def _grouped(placed: DataFrame, links: DataFrame) -> DataFrame:
    """Add each node's ``group`` under ``links``, and keep the regions in which several groups meet."""
    groups = connected_components(links).select(F.col("node").alias("_node"), "component")
    rows = placed.join(groups, F.col("node") == F.col("_node"), "left").select(*_PLACED, F.coalesce("component", "node").alias("group"))
    mixed = rows.groupBy("pivot").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    return stored(rows.join(mixed.select("pivot", "low"), "pivot"), "regions")


_PLACED = ["pivot", "node", "n_shingles", *SKETCH]


def _may_be_similar(t: Fraction):
    """Whether sizes and parity sketches of a set and of another one (``size``, ``of_bits0`` and so on) allow the similarity."""
    differing = sum(F.bit_count(F.col(b).bitwiseXOR(F.col(f"of_{b}"))) for b in SKETCH)
    return (F.least("n_shingles", "size") * t.denominator >= F.greatest("n_shingles", "size") * t.numerator) & (
        differing * (t.denominator + t.numerator) <= (F.col("n_shingles") + F.col("size")) * (t.denominator - t.numerator))


def _connect(placed: DataFrame, sets: DataFrame, t: Fraction) -> DataFrame:
    """Links that connect documents as all their similar pairs do.

    First each document is compared with one other only: of the first documents of its regions,
    the one that it shares most regions with. Groups of near copies of any size are connected
    after a few rounds, each with at most one comparison per document, and their regions drop
    out. When a round finds few new links or none, documents outside a region's largest group are paired with
    those of other groups, and the pairs that may be similar are compared in full.
    """
    links = placed.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    tried, linked = links, 0
    while True:
        regions = _grouped(placed, links)
        first = regions.where(F.col("group") == F.col("low")).groupBy("pivot").agg(F.min(F.struct("node", "n_shingles", *SKETCH)).alias("first"))
        offers = (regions.where(F.col("group") != F.col("low")).join(first, "pivot")
                  .select("node", "n_shingles", *SKETCH, F.col("first.node").alias("partner"), F.col("first.n_shingles").alias("size"),
                          *(F.col(f"first.{b}").alias(f"of_{b}") for b in SKETCH))
                  .where(_may_be_similar(t)).groupBy("node", "partner").agg(F.count("*").alias("shared"))
                  .select("node", "shared", F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b"))
                  .join(tried, ["a", "b"], "left_anti"))
        pairs = offers.groupBy("node").agg(F.max(F.struct("shared", "a", "b")).alias("best")).select("best.a", "best.b").distinct()
        pairs = stored(pairs, "document-pairs")
        found = stored(_similar(pairs, sets, t), "document-links")
        links, tried = links.union(found), tried.union(pairs)
        new = found.count()
        linked += new
        if new * 20 <= linked:
            break
    sizes = regions.groupBy("pivot", "group").agg(F.count("*").alias("n")).groupBy("pivot").agg(F.max(F.struct("n", "group")).alias("most"))
    regions = regions.join(sizes.select("pivot", F.col("most.group").alias("largest")), "pivot")
    others = regions.where("group != largest").select("pivot", F.col("node").alias("other"), F.col("n_shingles").alias("size"), F.col("group").alias("of"),
                                                        *(F.col(b).alias(f"of_{b}") for b in SKETCH))
    # Two documents that are both outside the largest group meet twice in a region; one meeting counts.
    once = (F.col("group") == F.col("largest")) | (F.col("node") < F.col("other"))
    pairs = (regions.join(others, "pivot").where((F.col("group") != F.col("of")) & once & _may_be_similar(t))
             .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    return links.union(_similar(stored(pairs.join(tried, ["a", "b"], "left_anti"), "document-pairs"), sets, t))


def similar_documents(docs: DataFrame, similarity: float, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of at least ``similarity``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest id that is reachable by links. NULL and empty texts
    have no shingles and no links. Rows with the same id are one document: a link of one
    holds for all. Rows with a NULL id keep a NULL component.
    """
    t = _ratio(similarity)
    sketches = stored(_sketches(docs, id_col, text_col, width, t), "sketches")
    classes = stored(
        sketches.where("print is not null and doc is not null").groupBy("print").agg(F.min("doc").alias("node"), F.count("*").alias("copies")), "copies")
    # One document stands for each set of shingles.
    copied = sent_if_small(classes.where("copies > 1").select("print", "node"))
    items = sketches.where("print is not null and doc is not null").join(copied, "print", "left").where("node is null or doc = node").select(
        F.col("doc").alias("node"), F.xxhash64("print").alias("item"), "n_shingles", *SKETCH, "keys")
    # Most keys belong to one document only, so what documents are compared by follows once those are gone.
    key = Window.partitionBy("pivot")
    met = stored(
        items.select("item", F.explode("keys").alias("pivot")).withColumn("first", F.min("item").over(key)).withColumn("last", F.max("item").over(key))
        .where("first != last").select("pivot", "item"), "documents-keyed")
    placed = stored(met.join(items.drop("keys").dropDuplicates(["item"]), "item").select(*_PLACED), "regions")
    wanted = sketches.join(classes, "print").where("doc = node").select("node", "print").join(placed.select("node").distinct(), "node").distinct()
    # Few documents have possible partners; their ids go to the texts, so that other texts aren't moved.
    wanted = sent_if_small(stored(wanted, "documents-that-meet"))
    links = _connect(placed, stored(_sets(docs, wanted, id_col, text_col, width), "shingle-sets"), t)
    # Rows that repeat an id with another text connect what their texts are linked to.
    repeated = (
        sketches.select("doc", "print").join(classes, "print").groupBy("doc")
        .agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b"))
    links = links.union(repeated.select("doc", "a")).union(repeated.select("doc", "b"))
    found = connected_components(links)
    classes = classes.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("of_print"))
    rows = sketches.select("doc", "n_shingles", "print").join(classes, "print", "left")
    return rows.select(F.col("doc").alias("doc_id"), "n_shingles", F.coalesce("of_print", "doc").alias("component_id"))
