"""Pack documents into training sequences together with lexically related ones.

Documents are encoded once and dealt to shards by a rare trait of their vocabulary, so
that related texts tend to meet. Each shard has an inverted index with BM25 weights, whose
terms are pairs of neighbouring tokens. A seed document asks the index for its best
matches that are still unused, and these fill up its window one after another. What does
not fit is the seed of the next window, so that windows are full to the last token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.storage import stored
from aerostar.llm.tokens import encoder

WINDOW = 2048
#: Documents and tokens of one shard of the index at most.
SHARD_DOCUMENTS, SHARD_TOKENS = 2048, 8_000_000
#: Terms of a seed that are looked up: those with the highest weight.
QUERY_TERMS = 32
#: Usual BM25 parameters.
K1, B = 1.2, 0.75

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _terms(ids: np.ndarray) -> np.ndarray:
    """Pairs of neighbouring tokens as 32-bit numbers (exact for ids of 16 bits, hashed for others)."""
    return (ids[:-1].astype(np.uint32) << np.uint32(16)) ^ ids[1:]


def _width(ranks: bytes) -> type:
    """Smallest integer type that holds every id of a vocabulary."""
    return np.uint16 if ranks.count(b"\n") < 65_535 else np.uint32


def encoded(docs: DataFrame, ranks: bytes, end_id: int) -> DataFrame:
    """``doc_id``, ``ids`` (as bytes, with ``end_id`` last) and ``trait``, which deals documents to shards."""
    width = _width(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks).encode_ordinary
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*(encode(text) if text else ()), end_id], dtype=width)
                terms = _terms(ids) * np.uint32(0x9E3779B1)
                rows.append((ids.tobytes(), int(terms.min()) if len(terms) else 0))
            yield pd.DataFrame(rows, columns=["ids", "trait"]).assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "ids", "trait"]]

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        run, "doc_id long, ids binary, trait long")


class Index:
    """BM25 over the documents of a shard."""

    def __init__(self, documents: list[np.ndarray]):
        self.size = len(documents)
        # One sorted list of (term, document); its runs give the counts.
        postings = np.sort(np.concatenate([_terms(ids).astype(np.uint64) << np.uint64(16) | np.uint64(k) for k, ids in enumerate(documents)]))
        first = np.flatnonzero(np.append(True, postings[1:] != postings[:-1])[: len(postings)])
        tf = np.diff(np.append(first, len(postings))).astype(np.float32)
        postings = postings[first]
        terms, owners = (postings >> np.uint64(16)).astype(np.uint32), postings.astype(np.uint16)
        first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[: len(terms)])
        frequency = np.diff(np.append(first, len(terms)))
        keep = np.repeat(frequency > 1, frequency)  # a term of one document leads nowhere
        frequency = frequency[frequency > 1]
        self.owners, tf = owners[keep], tf[keep]
        self.starts = np.append(0, np.cumsum(frequency))
        lengths = np.array([len(d) for d in documents], dtype=np.float32)
        norm = (K1 * (1 - B + B * lengths / lengths.mean())).astype(np.float32)
        idf = np.log1p((self.size - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
        self.weights = np.repeat(idf, frequency) * tf * np.float32(K1 + 1) / (tf + norm[self.owners])
        # The same postings by document.
        self.places = np.argsort(self.owners, kind="stable").astype(np.int32)
        self.ends = np.append(0, np.cumsum(np.bincount(self.owners, minlength=self.size)))

    def neighbours(self, document: int) -> np.ndarray:
        """Documents by falling relevance to the given one; those without a common term are left out."""
        own = self.places[self.ends[document] : self.ends[document + 1]]
        if len(own) > QUERY_TERMS:
            own = own[np.argpartition(-self.weights[own], QUERY_TERMS)[:QUERY_TERMS]]
        if not len(own):
            return own
        query = np.searchsorted(self.starts, own, side="right") - 1
        places = np.concatenate([np.arange(self.starts[t], self.starts[t + 1]) for t in query])
        scores = np.bincount(self.owners[places], self.weights[places], minlength=self.size)
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


class _Windows:
    """Cuts what is appended into full windows; keeps the pieces of the open one."""

    def __init__(self, first_id: int):
        self.sequence, self.filled, self.pieces = first_id, 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> bool:
        """Append a whole document; True if that completed a window."""
        start, completed = 0, False
        while start < len(ids):
            length = min(WINDOW - self.filled, len(ids) - start)
            self.pieces.append((doc_id, start, ids[start : start + length], len(ids), self.sequence, self.filled))
            start, self.filled = start + length, self.filled + length
            if self.filled == WINDOW:
                self.sequence, self.filled, completed = self.sequence + 1, 0, True
        return completed

    def close(self) -> None:
        """Cut the last, open window into sequences whose lengths are powers of two: they need no padding."""
        rest = [p for p in self.pieces if p[4] == self.sequence]
        self.pieces = [p for p in self.pieces if p[4] != self.sequence]
        room = position = 0
        for doc_id, start, ids, total, *_ in rest:
            while len(ids):
                if not room:
                    room, position = 1 << (self.filled.bit_length() - 1), 0
                    self.filled -= room
                length = min(room, len(ids))
                self.pieces.append((doc_id, start, ids[:length], total, self.sequence, position))
                start, ids, room, position = start + length, ids[length:], room - length, position + length
                if not room:
                    self.sequence += 1

    def take(self) -> pd.DataFrame:
        rows = [(d, s, len(i), zlib.crc32(i.astype("<u4").tobytes()), t, q, o) for d, s, i, t, q, o in self.pieces]
        self.pieces = []
        return pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")]).astype({"doc_id": "Int64"})


def _pack_shard(shard: list[tuple], windows: _Windows) -> None:
    """Fill windows from a shard: a seed, then its unused neighbours until the window is full."""
    index, unused = Index([ids for _, ids in shard]), np.ones(len(shard), dtype=bool)
    seed = None
    while seed is not None or unused.any():
        if seed is None:
            seed = int(np.argmax(unused))
            unused[seed] = False
            windows.add(*shard[seed])
        related = index.neighbours(seed) if windows.filled else ()
        seed = None
        for found in related:
            if unused[found]:
                unused[found] = False
                if windows.add(*shard[found]):
                    seed = int(found)  # what is left of it opens the next window
                    break


def pack(docs: DataFrame, ranks: bytes, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens.

    Returns one row per piece: ``doc_id``, ``start`` (its document's tokens before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    NULL and empty texts consist of the end token. Sequences are full, except for a few at the
    end of each partition whose lengths are powers of two. The order of documents within a
    partition is fixed by their content, so a task that runs again packs them in the same way.
    """

    width = _width(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = _Windows(TaskContext.get().partitionId() << 40)
        shard: list[tuple] = []
        tokens = 0
        for batch in batches:
            for doc_id, data in zip(batch["doc_id"], batch["ids"]):
                shard.append((None if pd.isna(doc_id) else int(doc_id), np.frombuffer(data, dtype=width)))
                tokens += len(shard[-1][1])
                if len(shard) == SHARD_DOCUMENTS or tokens >= SHARD_TOKENS:
                    _pack_shard(shard, windows)
                    open_ids = windows.sequence
                    ready = _Windows(0)
                    ready.pieces = [p for p in windows.pieces if p[4] != open_ids]
                    windows.pieces = [p for p in windows.pieces if p[4] == open_ids]
                    yield ready.take()
                    shard, tokens = [], 0
        if shard:
            _pack_shard(shard, windows)
        windows.close()
        yield windows.take()

    rows = stored(encoded(docs, ranks, end_id), "encoded")
    return rows.repartitionByRange("trait", "doc_id").sortWithinPartitions("trait", "doc_id", "ids").select("doc_id", "ids").mapInPandas(run, _PIECES)
