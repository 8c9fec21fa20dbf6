"""Ad-hoc SQL over the star: each table becomes a temporary view under its own name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerostar.plans.star import Star


def register_views(star: Star) -> list[str]:
    """Register ``fact_flight`` and the ten dimensions as temporary views."""
    names = []
    star.fact.createOrReplaceTempView("fact_flight")
    names.append("fact_flight")
    for table in star.dims:
        star.dim(table).createOrReplaceTempView(table)
        names.append(table)
    return names


def run_sql(star: Star, sql: str) -> DataFrame:
    """Register the views and run ``sql``; Catalyst plans it like any DataFrame query."""
    register_views(star)
    return star.fact.sparkSession.sql(sql)
