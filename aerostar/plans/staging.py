"""Stage, align and validate delivered flight and passenger lines.

Each delivery brings a flights file and a passengers file; line i of one
belongs to line i of the other, so the pair is found by (batch_id, line_no).
A delivery that was ingested twice repeats every line identically, so lines
are reduced to one per (batch_id, line_no). They are cleaned before, so that a job moves
only the typed fields that it uses.

Staged tables keep audit columns beside the typed fields: ``received_at``
(delivery time, which orders the load), ``raw_record_id`` and ``raw_ticket_price``
(both as delivered) and ``bad_number`` (a passenger number that held
text but could not be read), and whether a text is wider than declared. The published column lists below leave them out.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.functions import (
    clean_text,
    failed_parse,
    parse_decimal,
    parse_decimal_comma,
    parse_documented,
    parse_int,
    parse_long,
    parse_truncated_int,
    recode_gender,
)
from aerostar.session import split_large_stages

LINE_KEY = ["batch_id", "line_no"]
_SORTED_KEY = ["line_id", *LINE_KEY]
DELIVERY_ORDER = ["received_at", "batch_id", "line_no"]

FLIGHT_FIELDS = [
    "record_id", "airline_code", "airline_name", "flight_number", "origin_airport",
    "destination_airport", "departure_datetime", "arrival_datetime", "duration_min",
    "status", "delay_min", "aircraft_type", "cabin_class", "seat",
]
PASSENGER_FIELDS = [
    "passenger_id", "passenger_gender", "passenger_age", "passenger_nationality",
    "booking_datetime", "sales_channel", "payment_method", "ticket_price", "currency",
    "ticket_price_usd_est", "bags_total", "bags_checked",
]
FLIGHT_COLUMNS = LINE_KEY + FLIGHT_FIELDS
PASSENGER_COLUMNS = LINE_KEY + PASSENGER_FIELDS
ALIGNED_COLUMNS = LINE_KEY + FLIGHT_FIELDS + PASSENGER_FIELDS

# Declared widths of the warehouse's text columns, in characters.
WIDTHS = {
    "airline_code": 5,
    "airline_name": 100,
    "origin_airport": 5,
    "destination_airport": 5,
    "flight_number": 20,
    "seat": 10,
    "status": 20,
    "aircraft_type": 20,
    "cabin_class": 30,
    "passenger_id": 50,
    "passenger_gender": 2,
    "passenger_nationality": 5,
    "sales_channel": 50,
    "payment_method": 50,
    "currency": 5,
}

# Fields that are stored, or audited, with the blanks that they were delivered with.
_AS_DELIVERED = ("record_id", "flight_number", "seat", "passenger_nationality", "ticket_price")

QUARANTINE_COLUMNS = ["batch_id", "line_no", "reason", "raw_record_id"]


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no); copies of a repeated delivery are identical.

    Copies are rare, so lines are not searched for them before they are moved: that would sort every line twice.
    They are sorted by ``line_id`` first, one number that nearly always tells two lines apart, so that
    sorting seldom compares whole rows.
    """
    if raw.isStreaming:
        return raw.dropDuplicates(LINE_KEY)
    keyed = raw.withColumn("line_id", F.shiftleft(F.col("batch_id").cast("bigint"), 32).bitwiseXOR(F.col("line_no").cast("bigint")))
    copy = F.row_number().over(Window.partitionBy(*_SORTED_KEY).orderBy("line_no"))
    return keyed.repartition(*_SORTED_KEY).withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def _too_long(fields: list[str]) -> Column:
    """Whether the cleaned text of any of ``fields`` is wider than declared."""
    return reduce(or_, (F.coalesce(F.length(F.col(f)) > WIDTHS[f], F.lit(False)) for f in fields if f in WIDTHS))


def _stripped(raw: DataFrame, fields: list[str]) -> DataFrame:
    """Delivered lines with the text of ``fields`` cleaned once, before it is parsed; ``raw_*`` columns keep it as delivered."""
    split_large_stages(raw.sparkSession)
    return raw.select("batch_id", "line_no", "received_at", *(clean_text(F.col(f)).alias(f) for f in fields),
                      *(F.col(f).alias(f"raw_{f}") for f in fields if f in _AS_DELIVERED))


def clean_flight_fields(read_datetime: Callable[[Column], Column] = parse_documented) -> list[Column]:
    """Typed flight columns from the cleaned text of delivered lines."""
    c = F.col
    return [
        c("batch_id").cast("bigint").alias("batch_id"),
        c("line_no").cast("int").alias("line_no"),
        c("received_at"),
        c("raw_record_id"),
        parse_long(c("record_id"), cleaned=True).alias("record_id"),
        c("airline_code"),
        F.upper(c("airline_name")).alias("airline_name"),
        F.when(c("flight_number").isNotNull(), c("raw_flight_number")).alias("flight_number"),
        F.upper(c("origin_airport")).alias("origin_airport"),
        F.upper(c("destination_airport")).alias("destination_airport"),
        read_datetime(c("departure_datetime"), cleaned=True).alias("departure_datetime"),
        read_datetime(c("arrival_datetime"), cleaned=True).alias("arrival_datetime"),
        parse_decimal(c("duration_min"), cleaned=True).alias("duration_min"),
        c("status"),
        parse_decimal(c("delay_min"), cleaned=True).alias("delay_min"),
        c("aircraft_type"),
        c("cabin_class"),
        F.when(c("seat").isNotNull(), c("raw_seat")).alias("seat"),
    ]


def clean_passenger_fields(read_datetime: Callable[[Column], Column] = parse_documented) -> list[Column]:
    """Typed passenger columns from the cleaned text of delivered lines, plus the ``bad_number`` flag."""
    c = F.col
    usd = parse_decimal(c("ticket_price_usd_est"), cleaned=True)
    bags_total = parse_int(c("bags_total"), cleaned=True)
    bags_checked = parse_int(c("bags_checked"), cleaned=True)
    bad_number = (
        failed_parse(c("ticket_price_usd_est"), usd, cleaned=True)
        | failed_parse(c("bags_total"), bags_total, cleaned=True)
        | failed_parse(c("bags_checked"), bags_checked, cleaned=True)
    )
    return [
        c("batch_id").cast("bigint").alias("batch_id"),
        c("line_no").cast("int").alias("line_no"),
        c("received_at"),
        c("passenger_id"),
        recode_gender(c("passenger_gender")).alias("passenger_gender"),
        parse_truncated_int(c("passenger_age"), cleaned=True).alias("passenger_age"),
        F.when(c("passenger_nationality").isNotNull(), c("raw_passenger_nationality")).alias("passenger_nationality"),
        read_datetime(c("booking_datetime"), cleaned=True).alias("booking_datetime"),
        c("sales_channel"),
        c("payment_method"),
        parse_decimal_comma(c("ticket_price"), cleaned=True).alias("ticket_price"),
        c("raw_ticket_price"),
        c("currency"),
        usd.alias("ticket_price_usd_est"),
        bags_total.alias("bags_total"),
        bags_checked.alias("bags_checked"),
        bad_number.alias("bad_number"),
    ]


def typed_flight_lines(flight_rows: DataFrame, read_datetime: Callable[[Column], Column] = parse_documented) -> DataFrame:
    """Flight lines with typed fields and the audit columns, copies of repeated deliveries included."""
    typed = _stripped(flight_rows, FLIGHT_FIELDS).select(*clean_flight_fields(read_datetime))
    return typed.withColumn("flight_too_long", _too_long(FLIGHT_FIELDS))


def stage_flight_lines(
    flight_rows: DataFrame, read_datetime: Callable[[Column], Column] = parse_documented
) -> DataFrame:
    """Distinct flight lines with typed fields and the audit columns."""
    return distinct_lines(typed_flight_lines(flight_rows, read_datetime))


def stage_passenger_lines(
    passenger_rows: DataFrame, read_datetime: Callable[[Column], Column] = parse_documented
) -> DataFrame:
    """Distinct passenger lines with typed fields and the audit columns."""
    typed = _stripped(passenger_rows, PASSENGER_FIELDS).select(*clean_passenger_fields(read_datetime))
    return distinct_lines(typed.withColumn("passenger_too_long", _too_long(PASSENGER_FIELDS)))


def align_staged(flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Pair staged flight and passenger lines of the same delivery and position.

    A full outer join on (batch_id, line_no): lines present on one side only
    keep NULLs for the other side. Both inputs are already hash-partitioned and sorted on
    the line key by their de-duplication, so the join adds no further shuffle or sort.
    """
    f = flights.withColumnRenamed("received_at", "_f_received").withColumn("has_flight", F.lit(True))
    p = passengers.withColumnRenamed("received_at", "_p_received").withColumn("has_passenger", F.lit(True))
    joined = f.join(p, _SORTED_KEY, "full")
    return joined.select(
        *LINE_KEY,
        F.coalesce("_f_received", "_p_received").alias("received_at"),
        F.coalesce("has_flight", F.lit(False)).alias("has_flight"),
        F.coalesce("has_passenger", F.lit(False)).alias("has_passenger"),
        *[c for c in joined.columns if c not in _SORTED_KEY + ["_f_received", "_p_received", "has_flight", "has_passenger"]],
    )


def rejection_reason() -> Column:
    """The first validation rule an aligned line breaks, or NULL when it is accepted.

    Rules, in order: no flight line; record id missing or not an integer; a
    passenger number (USD estimate, bags) held text that is not a number; a
    cleaned text value longer than its declared width.
    """
    return (
        F.when(~F.col("has_flight"), F.lit("no_flight_line"))
        .when(F.col("record_id").isNull(), F.lit("bad_record_id"))
        .when(F.coalesce(F.col("bad_number"), F.lit(False)), F.lit("bad_number"))
        .when(F.col("flight_too_long") | F.coalesce(F.col("passenger_too_long"), F.lit(False)), F.lit("too_long"))
    )


def validate(aligned: DataFrame) -> DataFrame:
    """Aligned lines with a ``reason`` column (NULL for accepted lines)."""
    return aligned.withColumn("reason", rejection_reason())


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
