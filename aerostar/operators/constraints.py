"""Table constraints checked as Spark jobs that return their violations.

Parquet tables do not enforce NOT NULL, widths, primary keys or foreign keys,
so each constraint is a job over the data: one aggregate pass for NULLs and
widths, a grouped count for keys, a join of distinct keys for references. The results
are small tables (one row per checked column or key).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: lines where it is NULL, and the total line count (one pass)."""
    aggs = [F.count(F.lit(1)).alias("_lines")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return counts.selectExpr(
        f"stack({len(columns)}, {stack}) as (column_name, null_lines)", "_lines as lines"
    ).select("column_name", F.col("null_lines").cast("bigint"), F.col("lines").cast("bigint"))


def check_max_length(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Per width-limited column: values longer than the width and the longest value."""
    aggs = []
    for i, (c, w) in enumerate(widths.items()):
        aggs.append(F.count_if(F.length(F.col(c)) > w).alias(f"_t{i}"))
        aggs.append(F.max(F.length(F.col(c))).alias(f"_m{i}"))
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {w}, _t{i}, _m{i}" for i, (c, w) in enumerate(widths.items()))
    return counts.selectExpr(
        f"stack({len(widths)}, {stack}) as (column_name, width, too_long, max_length)"
    ).select(
        "column_name",
        F.col("width").cast("int"),
        F.col("too_long").cast("bigint"),
        F.col("max_length").cast("int"),
    )


def check_key(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Row count, NULL keys and distinct non-null keys that occur more than once.

    The grouped count is pre-aggregated on the map side, so a key that repeats
    a third of the table still shuffles one row per task.
    """
    k = df.select(key.alias("_k"))
    totals = k.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_k").isNull()).alias("null_keys"))
    repeats = (
        k.where(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("repeated_keys"))
    )
    return totals.crossJoin(repeats).select(
        F.lit(name).alias("key_name"),
        F.col("rows").cast("bigint"),
        F.col("null_keys").cast("bigint"),
        F.col("repeated_keys").cast("bigint"),
    )


def check_keys(checks: list[tuple[DataFrame, Column, str]]) -> DataFrame:
    """``check_key`` for several (table, key expression, name) triples, as one table."""
    return _union_all([check_key(df, key, name) for df, key, name in checks])


def check_foreign_keys(fact: DataFrame, references: dict[str, str], keys: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: NULL references, and references to no dimension member (orphans).

    ``references`` maps each foreign key to its dimension, and ``keys`` each dimension to a
    table of its keys in one column. The facts are read once: their keys are counted, and only
    the distinct ones are compared with the dimensions.
    """
    used = (
        fact.select(F.explode(F.array(*(
            F.struct(F.lit(fk).alias("fk_column"), F.lit(table).alias("dim"), F.col(fk).alias("key")) for fk, table in references.items()))).alias("_r"))
        .select("_r.*").groupBy("fk_column", "dim", "key").agg(F.count(F.lit(1)).alias("n")))
    members = _union_all([table.toDF("key").distinct().select(F.lit(dim).alias("dim"), "key", F.lit(True).alias("found")) for dim, table in keys.items()])
    counted = used.join(members, ["dim", "key"], "left").groupBy("fk_column").agg(
        F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("null_refs"),
        F.sum(F.when(F.col("key").isNotNull() & F.col("found").isNull(), F.col("n"))).alias("orphans"))
    every = fact.sparkSession.createDataFrame([(fk,) for fk in references], "fk_column string")
    return every.join(counted, "fk_column", "left").fillna(0)
