"""A star over accepted lines for reports that need no surrogate keys.

Its keys are the match keys of natural values. A dimension is built when a report first asks
for it, so a report over one dimension costs one dimension; airports and dates need no table,
because their match keys are their values. The lines need only hold the fields that a report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.functions import calendar_attributes
from aerostar.plans.star import (
    FACT_COLUMNS, FOREIGN_KEYS, KEYS, SIMPLE_DIMS, RoleDimSpec, Star, first_places, line_columns, line_match, member_frame, with_first_values)
from aerostar.session import written

_SPECS = {spec.table: spec for spec in SIMPLE_DIMS}


def fields_of(*names: str) -> list[str]:
    """Line fields behind dimension tables; any other name is a field itself."""
    found = []
    for name in names:
        spec = _SPECS.get(name)
        found += [name] if spec is None else [*line_columns(spec), *(field for _, field in getattr(spec, "attributes", ()))]
    return list(dict.fromkeys(found))


class LineStar(Star):
    """Accepted lines as facts, and their dimensions on demand (``dims`` holds those built so far)."""

    def __init__(self, lines: DataFrame):
        keys = {}
        for spec in SIMPLE_DIMS:
            names = [fk for _, fk in spec.roles] if isinstance(spec, RoleDimSpec) else [spec.fact_key]
            keys |= {fk: line_match(spec, column) for fk, column in zip(names, line_columns(spec)) if column in lines.columns}
        if "ticket_price_usd_est" in lines.columns:
            keys["price_usd"] = F.col("ticket_price_usd_est")
        columns = [c for c in FACT_COLUMNS if c in keys or c in lines.columns]
        super().__init__(fact=lines.select(*(keys.get(c, F.col(c)).alias(c) for c in columns)), dims={})
        self.lines = lines

    def dim(self, table: str) -> DataFrame:
        if table not in self.dims:
            spec = _SPECS[table]
            found = with_first_values(first_places(self.lines, [spec]), self.lines, [spec])
            self.dims[table] = written(member_frame(spec, found.withColumn("_key", F.col("_match"))).select(*spec.stored_columns), table)
        return self.dims[table]

    def join_dim(self, facts: DataFrame, table: str, fk: str, columns: dict[str, str], how: str = "inner") -> DataFrame:
        spec = _SPECS[table]
        if not isinstance(spec, RoleDimSpec) or fk not in FOREIGN_KEYS:
            return super().join_dim(facts, table, fk, columns, how)
        values = {KEYS[table]: F.col(fk), spec.natural: F.col(fk)}
        if spec.kind == "date":
            day = F.to_date(F.col(fk))
            values |= {spec.natural: day} | dict(zip(("year", "month", "day", "quarter"), calendar_attributes(day)))
        kept = facts.where(F.col(fk).isNotNull()) if how == "inner" else facts
        return kept.select("*", *(values[source].alias(name) for source, name in columns.items()))
