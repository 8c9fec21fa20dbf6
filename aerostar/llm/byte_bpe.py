"""Byte-level BPE encoding and decoding.

A text is split into words, and each distinct word is encoded once by the ranked merges of
its bytes; a task remembers the codes of recent words, in bounded memory. Decoding puts the
bytes of all ids one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.tokens import SPLIT, encoder, read_ranks

#: Words whose codes a task remembers.
REMEMBERED = 300_000


class _WordCodes(dict):
    """Ids of a word as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: bytes):
        super().__init__()
        self.merge = encoder(ranks).encode_ordinary  # a word on its own is not split again

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        code = self[word] = np.array(self.merge(word), dtype="<u4").tobytes()
        return code


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of each whole text.

    No string is a special token. NULL and empty texts have no ids.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, split = _WordCodes(ranks), regex.compile(SPLIT)
        for batch in batches:
            ids = [b"".join(map(codes.__getitem__, split.findall(text))) if text else b"" for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInPandas(
        run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; other columns must be ``doc_id`` and ``ids``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = {rank: token for token, rank in read_ranks(ranks).items()}
        for batch in batches:
            decoded = [b"".join(map(pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())) for ids in batch["ids"]]
            yield batch.assign(decoded=decoded)

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, ids binary, decoded binary")
