"""Delivered CSV files as numbered lines with named text fields.

Each row holds one whole file as text, so a line's number follows from its place in the
file however Spark splits the rows. Quoted fields may hold separators, line breaks and
doubled quotes. Columns are found by the names in the file's first line, in any order.
Everything is a built-in expression; a file is bounded by the size of one value (2 GB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A record: anything but line breaks, and whole quoted parts.
RECORD = r'(?:[^"\n]++|"[^"]*+(?:"|\z))++'
#: White space and byte-order marks around a column's name.
NAME_EDGES = r"(?U)^[\s\x{feff}]+|[\s\x{feff}]+\z"


def _records(text: Column) -> Column:
    """The records of a file, without lines of white space only and without carriage returns at their ends."""
    found = F.regexp_extract_all(text, F.lit(RECORD), F.lit(0))
    return F.transform(F.filter(found, lambda r: r.rlike(r"(?U)[^\s\x{feff}]")), lambda r: F.regexp_replace(r, r"\r\z", ""))


def _fields(record: Column, separator: str) -> Column:
    """The fields of a record, unquoted."""
    pattern = f'{separator}((?:"[^"]*+(?:"|\\z))++|[^{separator}]*+)'
    found = F.regexp_extract_all(F.concat(F.lit(separator), record), F.lit(pattern), F.lit(1))
    quoted = lambda f: F.replace(F.regexp_replace(f, r'^"|"\z', ""), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda f: F.when(f.startswith('"'), quoted(f)).otherwise(f))


def read_lines(files: DataFrame, text_col: str, separator: str, columns: list[str]) -> DataFrame:
    """One row per data line: ``batch_id, received_at, line_no`` (from 1) and ``columns`` as text.

    A column that the header doesn't name, and a field that a line lacks, is NULL. A NULL
    or empty file, and one with a header only, has no lines.
    """
    with_records = files.where(F.col(text_col).isNotNull()).select("batch_id", "received_at", _records(F.col(text_col)).alias("_records"))
    header = F.transform(_fields(F.get("_records", F.lit(0)), separator), lambda name: F.regexp_replace(name, NAME_EDGES, ""))
    places = with_records.withColumn("_header", header).select(
        "batch_id", "received_at", F.posexplode("_records").alias("_no", "_record"),
        F.array(*(F.array_position("_header", F.lit(c)) for c in columns)).alias("_places"))
    lines = places.where("_no > 0").withColumn("_fields", _fields(F.col("_record"), separator))
    return lines.select(
        "batch_id", F.col("_no").cast("int").alias("line_no"), "received_at",
        *(F.get("_fields", (F.get("_places", F.lit(k)) - 1).cast("int")).alias(c) for k, c in enumerate(columns)))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """CSV files below ``path`` as ``file``, ``received_at`` (time of last change) and ``text``, one row each."""
    found = spark.read.text(path, wholetext=True)
    return found.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("received_at"),
                        F.col("value").alias("text"))
