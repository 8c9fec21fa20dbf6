"""Warehouse loads: full, incremental, one-fact-per-record and append-all.

A full load stages, aligns and validates the delivered lines, writes the
staging and quarantine tables, builds the ten dimensions and the fact table,
checks required values, widths, keys and references, then writes dimensions before
facts (so a crash between the two leaves only unused members) and finally an audit.

Other loads add to a warehouse and keep stored members and facts untouched: new members
and facts get keys after the stored maxima. A load first writes down these maxima and its
deliveries. If it stops, the next load finishes it from that record: every key is a function
of the deliveries and the maxima, so it gives each line the same key again and writes only
what is missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostar.functions import match_key
from aerostar.operators import constraints
from aerostar.plans.lines import Lines
from aerostar.plans.star import (
    FACT_COLUMNS,
    FOREIGN_KEYS,
    KEYS,
    RESOLVED_COLUMNS,
    SIMPLE_DIMS,
    Star,
    build_members,
    resolve_lines,
)
from aerostar.session import folder_exists, materialize
from aerostar.sources.schema import STAR_TABLES, create_star_schema, table_schema

INCREMENTAL_COLUMNS = RESOLVED_COLUMNS + ["airline_key", "passenger_key"]


class LoadCheckError(RuntimeError):
    """Raised when keys or references of a built star are broken; nothing is written."""


def star_checks(star: Star) -> tuple[DataFrame, DataFrame]:
    """Key and reference checks of a built star: (primary keys, foreign keys)."""
    keys = [(star.fact, F.col("fact_key"), "fact_flight.fact_key")]
    for spec in SIMPLE_DIMS:
        dim = star.dim(spec.table)
        keys.append((dim, F.col(spec.key), f"{spec.table}.{spec.key}"))
        keys.append((dim, F.upper(F.col(spec.natural).cast("string")), f"{spec.table}.{spec.natural}"))
    return constraints.check_keys(keys), foreign_key_report(star)


def foreign_key_report(star: Star) -> DataFrame:
    """Per fact foreign key: NULL references and orphans (references to no member)."""
    return constraints.check_foreign_keys(star.fact, FOREIGN_KEYS, {table: star.dim(table).select(key) for table, key in KEYS.items()})


def declared_checks(star: Star) -> DataFrame:
    """Per declared rule of the star tables, the rows that break it: ``table_name, column_name, rule, violations``."""
    out = None
    for table, columns in STAR_TABLES.items():
        df = star.fact if table == "fact_flight" else star.dim(table)
        missing = constraints.check_not_null(df, [name for name, _, required, _ in columns if required]).select(
            F.lit(table).alias("table_name"), "column_name", F.lit("required").alias("rule"), F.col("null_lines").alias("violations"))
        out = missing if out is None else out.unionByName(missing)
        if widths := {name: width for name, _, _, width in columns if width}:
            out = out.unionByName(constraints.check_max_length(df, widths).select(
                F.lit(table).alias("table_name"), "column_name", F.lit("width").alias("rule"), F.col("too_long").alias("violations")))
    return out


def assert_star_valid(star: Star) -> None:
    """Raise ``LoadCheckError`` when a key repeats or a reference points nowhere."""
    pk, fk = star_checks(star)
    bad_pk = pk.where((F.col("null_keys") > 0) | (F.col("repeated_keys") > 0)).collect()
    bad_fk = fk.where(F.col("orphans") > 0).collect()
    if bad_pk or bad_fk:
        raise LoadCheckError(f"key violations: {bad_pk}; reference violations: {bad_fk}")


def write_star(star: Star, warehouse_dir: str, mode: str = "append") -> None:
    """Write the ten dimensions, then the fact table."""
    for spec in SIMPLE_DIMS:
        star.dim(spec.table).write.mode(mode).parquet(f"{warehouse_dir}/{spec.table}")
    star.resolved.select(*FACT_COLUMNS, "batch_id").write.mode(mode).parquet(f"{warehouse_dir}/fact_flight")


def audit_counts(lines: Lines, star: Star) -> DataFrame:
    """Per-table counts of what one load read, rejected and wrote."""
    v = lines.validated
    line_counts = v.agg(
        F.count_if(F.col("has_flight")).alias("flight_lines"),
        F.count_if(F.col("has_passenger")).alias("passenger_lines"),
        F.count(F.lit(1)).alias("aligned_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
    )
    items = ["flight_lines", "passenger_lines", "aligned_lines", "rejected_lines"]
    stack = ", ".join(f"'{c}', {c}" for c in items)
    read_side = line_counts.selectExpr(f"stack({len(items)}, {stack}) as (item, count)")
    written = [(spec.table, int(star.dims[spec.table].new_rows)) for spec in SIMPLE_DIMS]
    written.append(("fact_flight", int(star.fact_rows)))
    spark = v.sparkSession
    write_side = spark.createDataFrame(written, "item string, count bigint")
    return read_side.select("item", F.col("count").cast("bigint")).unionByName(write_side)


def load_warehouse(lines: Lines, warehouse_dir: str) -> DataFrame:
    """Full load into an empty warehouse; returns the facts with natural values.

    Writes, in order: staging and quarantine tables, the results of all checks (``load_checks``),
    the ten dimensions, ``fact_flight`` and the load audit. Broken keys and references stop the
    load before a star table is written; missing required values and values that are too
    wide are reported only, because one bad name shouldn't keep a delivery out.
    """
    spark = lines.validated.sparkSession
    create_star_schema(spark, warehouse_dir)
    lines.validated.write.mode("overwrite").parquet(f"{warehouse_dir}/staging_aligned")
    lines.rejected.write.mode("overwrite").parquet(f"{warehouse_dir}/quarantine")
    star = resolve_lines(lines.accepted)
    declared_checks(star).write.mode("overwrite").parquet(f"{warehouse_dir}/load_checks")
    assert_star_valid(star)
    write_star(star, warehouse_dir)
    audit_counts(lines, star).write.mode("overwrite").parquet(f"{warehouse_dir}/load_audit")
    return star.resolved.select(*RESOLVED_COLUMNS)


# Which accepted lines become facts, given the facts that are stored -------------------------


def every_line(accepted: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """All accepted lines, even if stored already."""
    return accepted


def not_yet_stored(accepted: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Accepted lines without those that are stored: of a delivery's lines with one record_id, as many as it has facts, first lines first."""
    stored = stored_facts.groupBy("batch_id", "record_id").agg(F.count(F.lit(1)).alias("_stored"))
    copy = F.row_number().over(Window.partitionBy("batch_id", "record_id").orderBy("line_no"))
    return (accepted.withColumn("_copy", copy).join(stored, ["batch_id", "record_id"], "left")
            .where("_stored is null or _copy > _stored").select(accepted.columns))


def first_line_per_record(accepted: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Each record's first accepted line in delivery order, unless a fact of that record is stored."""
    firsts = accepted.groupBy("record_id").agg(F.min("line_order").alias("line_order")).join(
        stored_facts.select("record_id").distinct(), "record_id", "left_anti")
    return accepted.join(firsts.select("line_order"), "line_order", "left_semi")


def upsert_members(lines: Lines, spec, stored: DataFrame) -> DataFrame:
    """Whole resulting dimension: stored rows unchanged plus new first-line members."""
    return build_members(lines.accepted, (spec,), {spec.table: stored})[spec.table].table


# Loads into a warehouse that holds earlier ones ---------------------------------------------


def _stored_table(spark: SparkSession, warehouse_dir: str, table: str, schema) -> DataFrame:
    """A warehouse table as it is stored now; empty if it doesn't exist yet."""
    path = f"{warehouse_dir}/{table}"
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _fact_schema():
    return table_schema("fact_flight").add("batch_id", "long")


def stored_facts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The fact table of a warehouse with the delivery of each fact; empty if there is none yet."""
    return _stored_table(spark, warehouse_dir, "fact_flight", _fact_schema())


def _known_members(spark: SparkSession, warehouse_dir: str, elsewhere: dict[str, DataFrame], most: dict[str, int]) -> dict[str, DataFrame]:
    """Members stored before a load began: those of the warehouse, and those stored elsewhere that it lacks."""
    known = {}
    for spec in SIMPLE_DIMS:
        table = _stored_table(spark, warehouse_dir, spec.table, table_schema(spec.table))
        if spec.table in most:
            table = table.where(F.col(spec.key) <= most[spec.table])
        if spec.table in elsewhere:
            name = match_key(F.col(spec.natural)).alias("_name")
            lacking = (elsewhere[spec.table].select(*spec.stored_columns).join(table.select(spec.key), spec.key, "left_anti")
                       .withColumn("_name", name).join(table.select(name), "_name", "left_anti").drop("_name"))
            table = table.unionByName(lacking)
        known[spec.table] = materialize(table)
    return known


def _start_load(accepted: DataFrame, folder: str, known: dict[str, DataFrame], facts: DataFrame) -> None:
    """Write down the largest keys before a load and the deliveries that it covers."""
    largest = [(table, int(members.agg(F.max(KEYS[table])).first()[0] or 0)) for table, members in known.items()]
    largest.append(("fact_flight", int(facts.agg(F.max("fact_key")).first()[0] or 0)))
    accepted.select("batch_id").distinct().write.mode("overwrite").parquet(f"{folder}/deliveries")
    accepted.sparkSession.createDataFrame(largest, "table_name string, largest_key bigint").write.mode("overwrite").parquet(f"{folder}/largest_keys")


def load_into_warehouse(
    lines: Lines,
    warehouse_dir: str,
    members: dict[str, DataFrame],
    facts_elsewhere: DataFrame,
    choose: Callable[[DataFrame, DataFrame], DataFrame] = not_yet_stored,
) -> DataFrame:
    """Add accepted lines to the warehouse in ``warehouse_dir``; returns the facts added, with natural values.

    ``members`` and ``facts_elsewhere`` are what earlier loads stored elsewhere. ``choose`` picks the
    lines that become facts, given those stored. All accepted lines name members. A load that was
    stopped is finished first, by the deliveries and largest keys in its record. The facts
    carry ``batch_id``; those of a warehouse written without it cannot be told apart, so such
    a warehouse is refused.
    """
    spark = lines.validated.sparkSession
    number, added = 1, None
    while folder_exists(spark, f"{warehouse_dir}/loads/{number}/finished/_SUCCESS"):
        number += 1
    record = f"{warehouse_dir}/loads/{number}"
    if folder_exists(spark, f"{record}/largest_keys/_SUCCESS"):
        covered = lines.accepted.join(spark.read.parquet(f"{record}/deliveries"), "batch_id", "left_semi").select(lines.accepted.columns)
        added = _run_load(covered, warehouse_dir, record, members, facts_elsewhere, choose)
        if choose is every_line:  # its lines are stored now; only other deliveries are new
            rest = lines.accepted.join(spark.read.parquet(f"{record}/deliveries"), "batch_id", "left_anti").select(lines.accepted.columns)
            lines = Lines(lines.flights, lines.passengers, rest)
        record = f"{warehouse_dir}/loads/{number + 1}"
    new = _run_load(lines.accepted, warehouse_dir, record, members, facts_elsewhere, choose)
    return new if added is None else added.unionByName(new)


def _run_load(accepted: DataFrame, warehouse_dir: str, record: str, members: dict[str, DataFrame], facts_elsewhere: DataFrame,
              choose: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """One load, new or resumed; ``record`` is the folder that tells how it began."""
    spark = accepted.sparkSession
    present = stored_facts(spark, warehouse_dir)
    if not present.where("batch_id is null").isEmpty():
        raise LoadCheckError(f"facts in {warehouse_dir} have no batch_id, so repeated lines can't be recognised")
    identity = ["fact_key", "batch_id", "record_id"]
    resumed = folder_exists(spark, f"{record}/largest_keys/_SUCCESS")
    if not resumed:
        _start_load(accepted, record, _known_members(spark, warehouse_dir, members, {}), present.select(identity).unionByName(facts_elsewhere.select(identity)))
    largest = {r["table_name"]: r["largest_key"] for r in spark.read.parquet(f"{record}/largest_keys").collect()}
    known = _known_members(spark, warehouse_dir, members, largest)
    before = present.where(F.col("fact_key") <= largest["fact_flight"]).select(identity).unionByName(facts_elsewhere.select(identity))
    star = resolve_lines(materialize(choose(accepted, before)), known, largest["fact_flight"], naming=accepted)
    for spec in SIMPLE_DIMS:
        written = _stored_table(spark, warehouse_dir, spec.table, table_schema(spec.table)).select(spec.key)
        missing = materialize(star.dim(spec.table).join(written, spec.key, "left_anti").select(*spec.stored_columns))
        missing.write.mode("append").parquet(f"{warehouse_dir}/{spec.table}")
    facts = star.resolved
    if resumed:
        facts = materialize(facts.join(present.select("fact_key"), "fact_key", "left_anti"))
    facts.select(*_fact_schema().names).write.mode("append").parquet(f"{warehouse_dir}/fact_flight")
    spark.range(1).write.mode("overwrite").parquet(f"{record}/finished")
    return star.resolved.select(*INCREMENTAL_COLUMNS)
