"""Dense surrogate keys in a global order, without funnelling rows through one task.

A window ``row_number()`` with no partition clause moves every row to a single
task. Instead, rows are range-partitioned on the ordering columns and sorted
within each partition; the partition layout is pinned with a reliable
checkpoint; per-partition row counts (one small row per partition and group)
give each partition its starting offset; and each row's key is that offset
plus its position inside the partition. Every step is distributed, and a hot
group is split over many partitions because the ordering columns are unique.

Several independent sequences (for example one per dimension) can be numbered
in the same pass by naming a ``group_col``: each group counts from its own
start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.session import materialize

_PART = "_numbering_part"
_MONO = "_numbering_mono"
_GROUP = "_numbering_group"
_OFFSET = "_numbering_offset"
_FIRST = "_numbering_first"
_ALL = "all"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def assign_dense_keys_grouped(
    df: DataFrame,
    group_col: str | None,
    order_cols: list[str],
    key_name: str,
    starts: dict | None = None,
    partitions: int | None = None,
) -> tuple[DataFrame, dict]:
    """Add ``key_name`` numbering rows 1, 2, ... per group in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely within a group and hold no
    NULLs, so every key is the same however the input is split. ``starts``
    maps a group to the largest key already used (default 0). Returns the
    keyed DataFrame and the row count per group, read from the per-partition
    sizes at no extra pass.
    """
    starts = starts or {}
    n = _partitions(df, partitions)
    grouped = df.withColumn(_GROUP, F.col(group_col).cast("string") if group_col else F.lit(_ALL))
    order = [_GROUP, *order_cols]
    ranged = grouped.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(
        ranged.select(
            "*",
            F.spark_partition_id().alias(_PART),
            F.monotonically_increasing_id().alias(_MONO),
        )
    )
    # One row per (partition, group): bounded by partitions x groups.
    sizes = (
        tagged.groupBy(_PART, _GROUP)
        .agg(F.count(F.lit(1)).alias("rows"), F.min(_MONO).alias("first"))
        .collect()
    )
    running: dict = {}
    offsets = []
    for row in sorted(sizes, key=lambda r: r[_PART]):
        g = row[_GROUP]
        before = running.get(g, 0)
        offsets.append((row[_PART], g, int(starts.get(g, 0)) + before, row["first"]))
        running[g] = before + row["rows"]
    spark = df.sparkSession
    schema = f"{_PART} int, {_GROUP} string, {_OFFSET} long, {_FIRST} long"
    offset_df = spark.createDataFrame(offsets, schema) if offsets else spark.createDataFrame([], schema)
    keyed = (
        tagged.join(F.broadcast(offset_df), [_PART, _GROUP])
        .withColumn(key_name, F.col(_OFFSET) + (F.col(_MONO) - F.col(_FIRST)) + F.lit(1))
        .drop(_PART, _MONO, _OFFSET, _FIRST, _GROUP)
    )
    return keyed, running


def assign_dense_keys(
    df: DataFrame,
    order_cols: list[str],
    key_name: str,
    start: int = 0,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add ``key_name`` = start + 1, start + 2, ... in ascending ``order_cols`` order.

    Returns the keyed DataFrame and its row count.
    """
    keyed, counts = assign_dense_keys_grouped(df, None, order_cols, key_name, {_ALL: start}, partitions)
    return keyed, sum(counts.values())
