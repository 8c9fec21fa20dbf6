"""Look values up in a dimension by match key, a natural key compared case-blind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Column of a dimension that holds each member's match key.
MATCH = "_match"


def lookup(lines: DataFrame, dim: DataFrame, line_match: Column, take: list[tuple[str, str]]) -> DataFrame:
    """Left-join dimension values onto lines; unmatched or NULL keys give NULL.

    ``take`` lists (dimension column, output name) pairs. Spark broadcasts a dimension that
    is stored and small, and splits hot keys of a larger one (adaptive skew joins).
    """
    right = dim.select(F.col(MATCH).alias("_lk"), *[F.col(src).alias(dst) for src, dst in take])
    return lines.join(right, line_match == F.col("_lk"), "left").drop("_lk")
