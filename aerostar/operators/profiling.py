"""Data profiles as small result tables: shapes, distinct counts, NULLs, value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Per column: NULL values and the row count, from one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("_lines")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return df.agg(*aggs).selectExpr(
        f"'{label}' as table_name",
        f"stack({len(columns)}, {stack}) as (column_name, nulls)",
        "_lines as lines",
    ).select("table_name", "column_name", F.col("nulls").cast("bigint"), F.col("lines").cast("bigint"))


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact number of distinct non-null values per column.

    Each column is reduced with its own grouped aggregate (map-side
    pre-aggregated), then the per-column counts are stacked.
    """
    frames = [
        df.select(F.col(c).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .select(F.lit(c).alias("column_name"), F.col("distinct_values").cast("bigint"))
        for c in columns
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def value_counts(df: DataFrame, column: str, value_name: str, count_name: str) -> DataFrame:
    """Frequency of each non-null value of ``column``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(value_name))
        .agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
        .orderBy(F.desc(count_name), value_name)
    )
