"""Tickets and passengers over time: corrections, histories, cohorts and overlaps.

All functions take accepted lines as ``prepare_lines`` gives them. Whatever is compared
within a record or passenger is first reduced to one row per delivery, month or minute, so
the agency id that holds a tenth of all lines stays small where its rows meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostar.functions import match_key
from aerostar.plans import staging
from aerostar.session import folder_exists, written

_VALUES = [c for c in staging.ALIGNED_COLUMNS if c != "record_id"]
TICKET_COLUMNS = ["record_id", *_VALUES, "versions", "first_status"]
_FIRST = ["first_received_at", "first_batch_id", "first_line_no"]


# Corrections ----------------------------------------------------------------------------


def as_tickets(accepted: DataFrame) -> DataFrame:
    """Each accepted line as a ticket of one version."""
    return accepted.select(
        "record_id", *_VALUES, "received_at", F.lit(1).cast("bigint").alias("versions"), F.col("status").alias("first_status"),
        *(F.col(c).alias(f"first_{c}") for c in staging.DELIVERY_ORDER))


def latest_tickets(tickets: DataFrame) -> DataFrame:
    """One ticket per record: the values of its last version, the first version's status, all versions counted.

    The result can be merged again with later versions, in any order.
    """
    last = F.max_by(F.struct(*_VALUES, "received_at"), F.struct(*staging.DELIVERY_ORDER)).alias("_last")
    first = F.min_by(F.struct("first_status", *_FIRST), F.struct(*_FIRST)).alias("_first")
    return tickets.groupBy("record_id").agg(last, first, F.sum("versions").alias("versions")).select(
        "record_id", "_last.*", "versions", "_first.*")


def merge_into_tickets(accepted: DataFrame, folder: str) -> DataFrame:
    """Merge deliveries into the ticket table stored in ``folder`` and return the new state.

    Every merge writes the table and the list of merged deliveries under a new version; the
    list comes last and makes the version valid, so a merge that was stopped can be run
    again. Deliveries that were merged before are skipped.
    """
    spark = accepted.sparkSession
    version, tickets = latest_version(spark, folder), as_tickets(accepted)
    done = accepted.select("batch_id").distinct()
    if version:
        before = spark.read.parquet(f"{folder}/deliveries/version={version}").select("batch_id")
        tickets = tickets.join(before, "batch_id", "left_anti")
        tickets = spark.read.parquet(f"{folder}/tickets/version={version}").select(*tickets.columns).unionByName(tickets)
        done = done.union(before).distinct()
    version += 1
    latest_tickets(tickets).write.mode("overwrite").parquet(f"{folder}/tickets/version={version}")
    done.write.mode("overwrite").parquet(f"{folder}/deliveries/version={version}")
    return spark.read.parquet(f"{folder}/tickets/version={version}")


def latest_version(spark: SparkSession, folder: str) -> int:
    """Number of the last complete version in ``folder``; 0 if there is none."""
    version = 0
    while folder_exists(spark, f"{folder}/deliveries/version={version + 1}/_SUCCESS"):
        version += 1
    return version


# Passengers -----------------------------------------------------------------------------


def passenger_history(accepted: DataFrame) -> DataFrame:
    """Dated versions of each passenger's gender, age and nationality.

    The state in a delivery is that of the passenger's last line there. A version starts
    where the state differs from the one in the passenger's previous delivery.
    """
    state = F.struct(F.col("passenger_gender").alias("gender"), F.col("passenger_age").alias("age"),
                     match_key(F.col("passenger_nationality")).alias("nationality"))
    states = (accepted.where(F.col("passenger_id").isNotNull())
              .groupBy(match_key(F.col("passenger_id")).alias("passenger_id"), "received_at", "batch_id")
              .agg(F.max_by(state, "line_no").alias("state")))
    order = Window.partitionBy("passenger_id").orderBy("received_at", "batch_id")
    before = F.lag("state").over(order)
    starts = states.withColumn("_new", before.isNull() | ~before.eqNullSafe(F.col("state"))).where("_new")
    return starts.select(
        "passenger_id", F.row_number().over(order).alias("version"), "batch_id", F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(order).alias("valid_to"), "state.*")


def passenger_retention(accepted: DataFrame) -> DataFrame:
    """Share of each cohort (passengers by the month of their first booking) that booked again in later months."""
    months = (accepted.where(F.col("passenger_id").isNotNull() & F.col("booking_datetime").isNotNull())
              .select(match_key(F.col("passenger_id")).alias("passenger"), F.trunc(F.to_date("booking_datetime"), "month").alias("month")).distinct())
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("passenger")))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counted = cohorts.groupBy("cohort_month", later.cast("int").alias("months_later")).agg(F.count(F.lit(1)).alias("passengers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("passengers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("share", F.col("passengers") / size)


def overlapping_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets that overlap others of the same passenger, and how many.

    Others overlap a ticket if they depart before it arrives, but not those that arrive before
    it departs. Both are counts of a passenger's events up to a moment. Events are counted by minute,
    added up within days and then over the days, so no pairs are formed.
    """
    flown = tickets.where(
        F.col("passenger_id").isNotNull() & (F.col("arrival_datetime") > F.col("departure_datetime"))
        & ~F.coalesce(F.upper("status") == "CANCELLED", F.lit(False))).select(
        "record_id", match_key(F.col("passenger_id")).alias("passenger_id"), "departure_datetime", "arrival_datetime")
    events = (flown.select("passenger_id", F.explode(F.array(
        F.struct(F.col("departure_datetime").alias("at"), F.lit(1).alias("departs"), F.lit(0).alias("arrives")),
        F.struct(F.col("arrival_datetime").alias("at"), F.lit(0).alias("departs"), F.lit(1).alias("arrives")))).alias("e"))
        .groupBy("passenger_id", F.col("e.at").alias("at"), F.to_date("e.at").alias("day"))
        .agg(F.sum("e.departs").alias("departs"), F.sum("e.arrives").alias("arrives")))
    earlier = Window.partitionBy("passenger_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("passenger_id", "day").agg(F.sum("departs").alias("d"), F.sum("arrives").alias("a")).select(
        "passenger_id", "day", F.coalesce(F.sum("d").over(earlier), F.lit(0)).alias("d"), F.coalesce(F.sum("a").over(earlier), F.lit(0)).alias("a"))
    so_far = Window.partitionBy("passenger_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moments = events.join(days, ["passenger_id", "day"]).select(
        "passenger_id", "at", (F.col("d") + F.sum("departs").over(so_far) - F.col("departs")).alias("departed_before"),
        (F.col("a") + F.sum("arrives").over(so_far)).alias("arrived"))
    moments = written(moments, "ticket-moments")
    at_arrival = moments.select("passenger_id", F.col("at").alias("arrival_datetime"), "departed_before")
    at_departure = moments.select("passenger_id", F.col("at").alias("departure_datetime"), "arrived")
    return (flown.join(at_arrival, ["passenger_id", "arrival_datetime"]).join(at_departure, ["passenger_id", "departure_datetime"])
            .withColumn("overlaps", F.col("departed_before") - F.col("arrived") - 1).where("overlaps > 0")
            .select("record_id", "passenger_id", "departure_datetime", "arrival_datetime", "overlaps"))


# Figures over time ------------------------------------------------------------------------


def monthly_figures_as_known(accepted: DataFrame) -> DataFrame:
    """Tickets and cancellations of each departure month as they stood at the end of every delivery month.

    Per record and delivery month, the last line counts from that month until the record's next
    correction. Only the changes are added up; their running sum gives every month's state.
    """
    month = lambda c: F.trunc(F.to_date(c), "month")
    version = F.max_by(F.struct(month("departure_datetime").alias("departure_month"),
                                F.coalesce(F.upper("status") == "CANCELLED", F.lit(False)).cast("int").alias("cancelled")), "line_order")
    known = accepted.groupBy("record_id", month("received_at").alias("from")).agg(version.alias("v")).withColumn(
        "until", F.lead("from").over(Window.partitionBy("record_id").orderBy("from")))
    change = lambda at, sign: F.struct(F.col(at).alias("as_of_month"), F.lit(sign).alias("n"))
    changes = (known.select("v.*", F.explode(F.array(change("from", 1), change("until", -1))).alias("c"))
               .where("c.as_of_month is not null and departure_month is not null")
               .groupBy("departure_month", "c.as_of_month").agg(F.sum("c.n").alias("tickets"), F.sum(F.col("c.n") * F.col("cancelled")).alias("cancelled")))
    last = accepted.agg(month(F.max("received_at"))).first()[0]
    grid = changes.groupBy("departure_month").agg(F.min("as_of_month").alias("as_of_month")).select(
        "departure_month", F.explode(F.sequence("as_of_month", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("as_of_month"))
    so_far = Window.partitionBy("departure_month").orderBy("as_of_month")
    return (grid.join(changes, ["departure_month", "as_of_month"], "left")
            .select("as_of_month", "departure_month", *(F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in ("tickets", "cancelled")))
            .where("tickets > 0"))

