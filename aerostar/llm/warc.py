"""WARC archives with an index that is written first-hand.

Writing a record yields its index row: archive file, offset, length, URL, digest.
Reading takes index rows instead of archives: rows are sorted by file and offset,
neighbouring ranges are joined into one read, and records are parsed from those bytes.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.storage import stored
from aerostar.session import new_run_folder

#: Payloads below this size are stored again rather than referred to.
LEAST_REVISIT = 1000
#: Bytes between two selected records that are read along, and bytes of one read.
GAP, MOST_READ = 64 * 1024, 8 * 1024 * 1024
_DATE = "1970-01-01T00:00:00Z"
_INDEX = "page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, file string, offset long, length long"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member that holds one record; a revisit has no block of its own."""
    revisit = refers_to is not None
    block = b"" if revisit else payload
    target = " ".join((url or "").split())
    head = [
        "WARC/1.0", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {_DATE}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of one record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a record for each row of ``page_id, url, html``; returns the stored index.

    Of rows with equal payloads of at least 1000 bytes, the one with the largest page_id
    becomes a response and the others revisits that refer to it. NULL html is an empty
    payload. Every task writes its own archive under a new name, and the index, written as
    a table, names only archives of tasks that succeeded; a task that runs again leaves
    at most a file that no row mentions.
    """
    folder = folder or f"{new_run_folder(pages.sparkSession, 'warc')}/archives"
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Only payloads that several pages share are looked up; a page needs no partner to be written.
    shared = stored(
        rows.where(F.length("payload") >= LEAST_REVISIT).groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.min("page_id").alias("other")).where("response != other").drop("other"),
        "shared-payloads")
    rows = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("page_id") != F.col("response"), F.col("response")).alias("refers_to"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                index = []
                for page_id, url, payload, digest, refers_to in zip(*(batch[c] for c in batch.columns)):
                    page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                    out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                    member = _record(page_id, url, payload, digest, refers_to)
                    out.write(member)
                    index.append((page_id, url, "response" if refers_to is None else "revisit", refers_to, digest,
                                  len(payload), name, offset, len(member)))
                    offset += len(member)
                frame = pd.DataFrame(index, columns=[c.split()[0] for c in _INDEX.split(", ")])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})
        finally:
            if out:
                out.close()

    index = stored(rows.mapInPandas(run, _INDEX), "warc-index")
    return index.withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))


def read_records(selected: DataFrame) -> DataFrame:
    """Read the records of the given index rows back from their archives.

    Returns ``page_id, url, record_type, refers_to, digest`` as the record's header states
    them, and ``payload`` (NULL for a revisit). Ranges are sorted, and those close to each
    other are fetched by one read of bounded size.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = source = opened = None
        for batch in batches:
            rows, buffer, start = [], b"", 0
            files, offsets, lengths = (batch[c].tolist() for c in ("file", "offset", "length"))
            for k, (file, offset, length) in enumerate(zip(files, offsets, lengths)):
                if file != opened:
                    if source:
                        source.close()
                    store, path = _open(file)
                    source, opened, buffer = store.open_input_file(path), file, b""
                if offset < start or offset + length > start + len(buffer):
                    end, j = offset + length, k + 1
                    while j < len(files) and files[j] == file and offsets[j] - end <= GAP and offsets[j] + lengths[j] - offset <= MOST_READ:
                        end, j = max(end, offsets[j] + lengths[j]), j + 1
                    buffer, start = source.read_at(end - offset, offset), offset
                fields, block = parse_record(buffer[offset - start : offset - start + length])
                number = lambda name: int(fields[name][len("<urn:page:") : -1] or -1) if name in fields else None
                revisit = fields["WARC-Type"] == "revisit"
                page_id = fields["WARC-Record-ID"][len("<urn:page:") : -1]
                rows.append((int(page_id) if page_id else None, fields["WARC-Target-URI"], fields["WARC-Type"], number("WARC-Refers-To"),
                             fields["WARC-Payload-Digest"].removeprefix("sha1:"), None if revisit else block))
            yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "digest", "payload"]).astype(
                {"page_id": "Int64", "refers_to": "Int64"})
        if source:
            source.close()

    return (
        selected.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
        .mapInPandas(run, "page_id long, url string, record_type string, refers_to long, digest string, payload binary"))

