"""Token ids of a corpus in compressed files that are read document by document.

A file is a row of independent Zstandard frames, each with the same number of ids and a
checksum of its own. Behind them lie a frame with the file's table of documents and the seek
table of the public seekable format, which gives the size of every frame. A reader fetches
the end of a file, looks up where a document lies, and decompresses only the frames that hold it.
"""

from __future__ import annotations

import struct
import unicodedata
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerostar.llm.storage import stored
from aerostar.session import new_run_folder

#: Ids in a frame.
FRAME = 32_768
#: Pieces of text, and words, whose ids a task remembers.
REMEMBERED = 500_000
#: How a lower-cased text is parted into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Up to this character (Latin, Greek and Cyrillic) all versions of Unicode agree on letters and their small forms.
LAST_SHARED = "\u052f"
#: Bytes of files that one task reads.
READ_BYTES = 32 * 1024 * 1024

#: Magic numbers of the seek table: of the skippable frame around it and of its last four bytes.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ENTRY, _FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
_WITH_CHECKSUMS = 0x80
_FILES = "file string, part int, documents long, tokens long, bytes long"


def _visible_bytes() -> dict[int, str]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordIds(dict):
    """Ids of a word, as little-endian unsigned integers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.merge = tokenizer.model.tokenize
        self.type = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.visible = _visible_bytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        written = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.visible)
        ids = [token.id for token in self.merge(written)]
        code = self[word] = np.array(ids, dtype=self.type).tobytes()
        return code


class PieceIds(dict):
    """Ids of a text's pieces between ASCII white space.

    For tokenizers that lower-case a text, part it into the words of ``WORDS`` and drop white
    space. What the tokenizer does before merging costs more than the merging, so it is
    done here once for each different piece, and each different word is merged once. Pieces
    with characters beyond ``LAST_SHARED`` are left to the tokenizer.
    """

    def __init__(self, tokenizer: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.words = WordIds(self.tokenizer)
        self.split = regex.compile(WORDS).findall

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = piece.decode()
        if not text.isascii():
            if max(text) > LAST_SHARED:
                code = self[piece] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.words.type).tobytes()
                return code
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")  # a capital sigma has one small form here, wherever it stands
        text = text.lower()
        code = self[piece] = self.words[text] if text.isalpha() else b"".join(map(self.words.__getitem__, self.split(text)))
        return code


class FrameWriter:
    """Writes documents in ascending order of their ids to one file."""

    def __init__(self, out, width: int):
        self.out, self.width = out, width
        self.compressor = zstandard.ZstdCompressor(write_checksum=True, write_content_size=True)
        self.frames: list[bytes] = []
        self.rest = bytearray()
        self.documents: list[int] = []
        self.lengths: list[int] = []
        self.nameless = self.size = 0

    def _frame(self, content: bytes) -> None:
        data = self.compressor.compress(content)
        self.out.write(data)
        self.size += len(data)
        self.frames.append(_ENTRY.pack(len(data), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.nameless += doc_id is None
        self.documents.append(doc_id or 0)
        self.lengths.append(len(ids) // self.width)
        self.rest += ids
        step = FRAME * self.width
        if len(self.rest) >= step:
            whole = len(self.rest) - len(self.rest) % step
            for start in range(0, whole, step):
                self._frame(bytes(self.rest[start : start + step]))
            del self.rest[:whole]

    def close(self) -> None:
        """Write the open frame, the table of documents and the seek table."""
        if self.rest:
            self._frame(bytes(self.rest))
        self._frame(np.array([self.width, self.nameless, *self.documents, *self.lengths], dtype="<i8").tobytes())
        table = b"".join(self.frames) + _FOOTER.pack(len(self.frames), _WITH_CHECKSUMS, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.size += len(table) + 8


class FrameReader:
    """Reads documents from one file; keeps the frame read last."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        count, _, magic = _FOOTER.unpack(source.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _SEEKABLE:
            raise ValueError("the file has no seek table")
        table = source.read_at(count * _ENTRY.size, size - _FOOTER.size - count * _ENTRY.size)
        self.frames = np.frombuffer(table, dtype="<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.append(0, np.cumsum(self.frames[:, 0]))
        self.held: tuple[int, bytes] = (-1, b"")
        self.width, self.nameless, *rest = np.frombuffer(self.frame(count - 1), dtype="<i8").tolist()
        self.documents, self.lengths = rest[: len(rest) // 2], rest[len(rest) // 2 :]

    def frame(self, k: int) -> bytes:
        """Content of a frame, compared with its checksum."""
        if self.held[0] != k:
            size, _, checksum = self.frames[k].tolist()
            content = zstandard.ZstdDecompressor().decompress(self.source.read_at(size, int(self.starts[k])))
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {k} is damaged")
            self.held = k, content
        return self.held[1]

    def ids(self, start: int, length: int) -> bytes:
        """``length`` ids from ``start`` on, as little-endian unsigned 32-bit integers."""
        found, end = [], start + length
        while start < end:
            k, offset = divmod(start, FRAME)
            stop = min(end, (k + 1) * FRAME)
            found.append(self.frame(k)[offset * self.width : (offset + stop - start) * self.width])
            start = stop
        return np.frombuffer(b"".join(found), dtype=f"<u{self.width}").astype("<u4").tobytes()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_token_files(docs: DataFrame, tokenizer: bytes, end_id: int, folder: str | None = None) -> DataFrame:
    """Write the ids of every text, each closed by ``end_id``, in ascending order of ``doc_id``.

    ``tokenizer`` is the content of a tokenizer's JSON file. Returns one stored row per file:
    ``file``, ``start`` (ids in all files before it), ``documents``, ``tokens`` and ``bytes``.
    NULL and empty texts consist of the end id; rows without a doc_id come first; rows that
    repeat one are ordered by their text. An empty table gives no files. A task that runs again
    writes a new file, and only files of tasks that succeeded are named.
    """
    folder = folder or f"{new_run_folder(docs.sparkSession, 'tokens')}/files"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, writer = PieceIds(tokenizer), None
        end = np.array([end_id], dtype=codes.words.type).tobytes()
        store, path = _open(folder)
        name = f"{uuid.uuid4().hex}.ids.zst"
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if writer is None:
                    store.create_dir(path, recursive=True)
                    writer = FrameWriter(store.open_output_stream(f"{path}/{name}", compression=None), codes.words.type.itemsize)
                writer.add(None if doc_id is None else int(doc_id), b"".join(map(codes.__getitem__, (text or b"").split())) + end)
        if writer is not None:
            writer.close()
            writer.out.close()
            yield pd.DataFrame({"file": [f"{folder}/{name}"], "part": TaskContext.get().partitionId(), "documents": len(writer.documents),
                                "tokens": sum(writer.lengths), "bytes": writer.size})

    place = [F.col("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    ordered = texts.repartitionByRange(*place).sortWithinPartitions(*place)
    # As text, because pandas would turn ids beside a NULL into floating-point numbers.
    files = stored(ordered.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(run, _FILES), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).drop("part")


def list_documents(files: DataFrame) -> DataFrame:
    """``doc_id, file, at`` (ids before it in the file), ``start`` (ids before it in all files), ``n_tokens`` of each document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, first in zip(batch["file"], batch["start"]):
                store, path = _open(file)
                with store.open_input_file(path) as source:
                    reader = FrameReader(source)
                at = np.append(0, np.cumsum(reader.lengths))[:-1].astype(np.int64)
                ids = pd.array(reader.documents, "Int64")
                ids[: reader.nameless] = pd.NA
                yield pd.DataFrame({"doc_id": ids, "file": file, "at": at, "start": at + first, "n_tokens": reader.lengths})

    return files.select("file", "start").mapInPandas(run, "doc_id long, file string, at long, start long, n_tokens long")


def read_documents(places: DataFrame, tasks: int) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (unsigned, little-endian, 32 bits) of the documents listed in ``places``.

    ``places`` holds rows of ``list_documents``, all or a selection, and ``tasks`` is the number of
    tasks that share the reading. Frames without a listed document are not read.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened = source = reader = None
        for batch in batches:
            ids = []
            for file, at, length in zip(batch["file"], batch["at"], batch["n_tokens"]):
                if file != opened:
                    if source:
                        source.close()
                    store, path = _open(file)
                    source, opened = store.open_input_file(path), file
                    reader = FrameReader(source)
                ids.append(reader.ids(at, length))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "start": batch["start"], "ids": ids})
        if source:
            source.close()

    read = places.repartitionByRange(tasks, "start").sortWithinPartitions("start").withColumn(
        "doc_id", F.col("doc_id").cast("string")).mapInPandas(run, "doc_id string, start long, ids binary")
    return read.withColumn("doc_id", F.col("doc_id").cast("long"))


def reading_tasks(files: DataFrame) -> int:
    """Tasks that reading all the files takes, by their size."""
    return 1 + int(files.agg(F.sum("bytes")).first()[0] or 0) // READ_BYTES
