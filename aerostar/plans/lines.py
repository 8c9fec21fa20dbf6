"""Prepared lines: the staged, aligned and validated input of every load and report.

``prepare_lines`` stages both delivered tables, aligns them, attaches each
line's rejection reason and stores the result as a table, so the many jobs
that read it (ten dimensions, facts, checks, profiles) do not clean the raw
text again. Each line gets its place in delivery order as one number,
``line_order``, so that first and last lines are found by hashed minima and maxima.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostar.functions import parse_documented
from aerostar.plans import staging
from aerostar.session import written
from aerostar.sources.delivered import read_flight_rows, read_passenger_rows


@dataclass
class Lines:
    """Staged flight and passenger lines and the validated aligned lines."""

    flights: DataFrame
    passengers: DataFrame
    validated: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return staging.accepted(self.validated)

    @property
    def rejected(self) -> DataFrame:
        return staging.rejected(self.validated)

    @property
    def aligned(self) -> DataFrame:
        return self.validated.select(*staging.ALIGNED_COLUMNS)


#: Line numbers that ``line_order`` leaves room for in each delivery.
LINES_PER_DELIVERY = 1 << 32


def in_delivery_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``line_order``, which sorts lines by ``(received_at, batch_id, line_no)``.

    ``deliveries`` has a ``batch_id`` and the ``received_at`` that its lines share. The
    deliveries, one row each, are numbered and joined to the lines.
    """
    each = deliveries.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
    place = F.row_number().over(Window.orderBy("received_at", "batch_id"))
    numbered = written(each.select(F.col("batch_id").alias("_delivery"), place.cast("bigint").alias("_place")), "deliveries")
    return lines.join(numbered, F.col("batch_id") == F.col("_delivery"), "left").withColumn(
        "line_order", F.col("_place") * LINES_PER_DELIVERY + F.col("line_no")).drop("_delivery", "_place")


def lines_from_frames(
    flight_rows: DataFrame,
    passenger_rows: DataFrame,
    read_datetime: Callable[[Column], Column] = parse_documented,
    pin: bool = True,
    fields: list[str] | None = None,
) -> Lines:
    """Stage, align and validate two delivered-line DataFrames.

    With ``pin``, the result is stored and its lines have a ``line_order``. Of the delivered
    fields, only ``fields`` are stored if they are given; all are still checked.
    """
    flights = staging.stage_flight_lines(flight_rows, read_datetime)
    passengers = staging.stage_passenger_lines(passenger_rows, read_datetime)
    validated = staging.validate(staging.align_staged(flights, passengers))
    if pin:
        times = flight_rows.select("batch_id", "received_at").union(passenger_rows.select("batch_id", "received_at"))
        validated = in_delivery_order(validated, times)
        if fields is not None:
            validated = validated.select(*staging.DELIVERY_ORDER, "line_order", "reason", *fields)
        validated = written(validated, "lines")
    return Lines(flights, passengers, validated)


def prepare_lines(
    spark: SparkSession,
    tables_dir: str,
    read_datetime: Callable[[Column], Column] = parse_documented,
    pin: bool = True,
    fields: list[str] | None = None,
) -> Lines:
    """Stage, align and validate the delivered tables found in ``tables_dir``.

    ``pin`` stores the aligned lines, which pays when they are read more than once; a job
    that names the ``fields`` it uses stores no others.
    """
    return lines_from_frames(
        read_flight_rows(spark, tables_dir), read_passenger_rows(spark, tables_dir), read_datetime, pin, fields
    )
