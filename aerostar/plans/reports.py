"""The fifteen warehouse reports.

Every report is a star join (fact to one or two dimensions, inner, so facts
whose key is NULL drop out), an aggregate and a sort. Dimensions are stored
tables whose size Spark knows, so small ones are broadcast and the fact table
isn't shuffled for them; the aggregates are partial on the map side and
shuffle only one row per group and task.

Means and sums are computed on exact decimals and rounded half away from
zero, so results do not depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.functions import case_blind_group
from aerostar.plans.star import Star

EXACT = "decimal(30,8)"


def _exact(exact, plain, c: Column, places: int) -> Column:
    """Aggregate of ``c`` as decimals; as doubles for a group with values or a total too large for them."""
    decimals = c.try_cast(EXACT)
    return F.coalesce(F.when(F.count(decimals) == F.count(c), F.round(exact(decimals), places).cast("double")), plain(c.cast("double")))


def exact_avg(c: Column, places: int = 2) -> Column:
    """Mean of the non-null values, rounded half away from zero from the exact value."""
    return _exact(F.try_avg, F.avg, c, places)


def exact_sum(c: Column, places: int = 2) -> Column:
    """Sum of the non-null values (NULL if none), rounded from the exact value."""
    return _exact(F.try_sum, F.sum, c, places)


def _count() -> Column:
    return F.count(F.lit(1))


def flights_by_airline(star: Star) -> DataFrame:
    """Flights per airline name; codes that share a name are counted together."""
    f = star.join_dim(star.fact, "dim_airline", "airline_key", {"airline_name": "airline_name"})
    return (f.groupBy("airline_name").agg(_count().alias("flights"))
            .orderBy(F.desc("flights"), "airline_name"))


def top_destinations(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` destination airports with the most flights, ties by code."""
    f = star.join_dim(star.fact, "dim_airport", "destination_airport_key", {"airport_code": "destination"})
    return (f.groupBy("destination").agg(_count().alias("flights"))
            .orderBy(F.desc("flights"), "destination").limit(k))


def passengers_by_gender(star: Star) -> DataFrame:
    """Tickets per passenger gender (fact rows, not people); NULL gender is a group."""
    f = star.join_dim(star.fact, "dim_passenger", "passenger_key", {"gender": "gender"})
    return (f.groupBy("gender").agg(_count().alias("passengers"))
            .orderBy(F.desc("passengers"), "gender"))


def flights_by_status(star: Star) -> DataFrame:
    """Flights per status member."""
    f = star.join_dim(star.fact, "dim_status", "status_key", {"status": "status"})
    return f.groupBy("status").agg(_count().alias("flights")).orderBy(F.desc("flights"), "status")


def avg_delay_by_airline(star: Star) -> DataFrame:
    """Mean of positive delays per airline name, whatever the flight status."""
    late = star.fact.where(F.col("delay_min") > 0)
    f = star.join_dim(late, "dim_airline", "airline_key", {"airline_name": "airline_name"})
    return (f.groupBy("airline_name").agg(exact_avg(F.col("delay_min")).alias("avg_delay_min"))
            .orderBy(F.desc("avg_delay_min"), "airline_name"))


def revenue_by_currency(star: Star) -> DataFrame:
    """Ticket revenue per original currency and the number of tickets (NULL prices counted)."""
    f = star.join_dim(star.fact, "dim_currency", "currency_key", {"currency": "currency"})
    return (f.groupBy("currency")
            .agg(exact_sum(F.col("ticket_price")).alias("revenue"), _count().alias("tickets"))
            .orderBy(F.desc_nulls_last("revenue"), "currency"))


def payment_method_usage(star: Star) -> DataFrame:
    """Uses of every payment method."""
    f = star.join_dim(star.fact, "dim_payment", "payment_key", {"payment_method": "payment_method"})
    return (f.groupBy("payment_method").agg(_count().alias("uses"))
            .orderBy(F.desc("uses"), "payment_method"))


def top_routes(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` most frequent directed routes, ties by origin then destination."""
    f = star.join_dim(star.fact, "dim_airport", "origin_airport_key", {"airport_code": "origin"})
    f = star.join_dim(f, "dim_airport", "destination_airport_key", {"airport_code": "destination"})
    return (f.groupBy("origin", "destination").agg(_count().alias("flights"))
            .orderBy(F.desc("flights"), "origin", "destination").limit(k))


def flights_by_month(star: Star) -> DataFrame:
    """Flights per departure year and month, in calendar order."""
    f = star.join_dim(star.fact, "dim_date", "departure_date_key", {"year": "year", "month": "month"})
    return f.groupBy("year", "month").agg(_count().alias("flights")).orderBy("year", "month")


def bookings_by_channel(star: Star) -> DataFrame:
    """Bookings per sales channel; bookings without a channel are left out."""
    f = star.join_dim(star.fact, "dim_channel", "channel_key", {"sales_channel": "sales_channel"})
    return (f.groupBy("sales_channel").agg(_count().alias("bookings"))
            .orderBy(F.desc("bookings"), "sales_channel"))


def avg_price_by_cabin(star: Star) -> DataFrame:
    """Mean USD ticket price per cabin class."""
    f = star.join_dim(star.fact, "dim_cabin", "cabin_key", {"cabin_class": "cabin_class"})
    return (f.groupBy("cabin_class").agg(exact_avg(F.col("price_usd")).alias("avg_price_usd"))
            .orderBy(F.desc_nulls_last("avg_price_usd"), "cabin_class"))


def passengers_by_nationality(star: Star) -> DataFrame:
    """Tickets per nationality as a case-blind database groups it; NULL excluded."""
    f = star.join_dim(star.fact, "dim_passenger", "passenger_key", {"nationality": "nationality"})
    f = f.where(F.col("nationality").isNotNull()).withColumn("nationality", case_blind_group(F.col("nationality")))
    return (f.groupBy("nationality").agg(_count().alias("passengers"))
            .orderBy(F.desc("passengers"), "nationality"))


def avg_bags_by_channel(star: Star) -> DataFrame:
    """Mean total bags per sales channel."""
    f = star.join_dim(star.fact, "dim_channel", "channel_key", {"sales_channel": "sales_channel"})
    return (f.groupBy("sales_channel").agg(exact_avg(F.col("bags_total")).alias("avg_bags"))
            .orderBy(F.desc_nulls_last("avg_bags"), "sales_channel"))


def cancellations_by_airline(star: Star) -> DataFrame:
    """Cancelled flights per airline name; airlines with none are absent."""
    cancelled = star.dim("dim_status").where(F.upper("status") == "CANCELLED").select(F.col("status_key").alias("_sk"))
    f = star.fact.join(cancelled, F.col("status_key") == F.col("_sk"), "left_semi")
    f = star.join_dim(f, "dim_airline", "airline_key", {"airline_name": "airline_name"})
    return (f.groupBy("airline_name").agg(_count().alias("cancellations"))
            .orderBy(F.desc("cancellations"), "airline_name"))


def flights_by_aircraft(star: Star) -> DataFrame:
    """Flights for every aircraft type."""
    f = star.join_dim(star.fact, "dim_aircraft", "aircraft_key", {"aircraft_type": "aircraft_type"})
    return (f.groupBy("aircraft_type").agg(_count().alias("flights"))
            .orderBy(F.desc("flights"), "aircraft_type"))


REPORTS = {
    "flights_by_airline": flights_by_airline,
    "top_destinations": top_destinations,
    "passengers_by_gender": passengers_by_gender,
    "flights_by_status": flights_by_status,
    "avg_delay_by_airline": avg_delay_by_airline,
    "revenue_by_currency": revenue_by_currency,
    "payment_method_usage": payment_method_usage,
    "top_routes": top_routes,
    "flights_by_month": flights_by_month,
    "bookings_by_channel": bookings_by_channel,
    "avg_price_by_cabin": avg_price_by_cabin,
    "passengers_by_nationality": passengers_by_nationality,
    "avg_bags_by_channel": avg_bags_by_channel,
    "cancellations_by_airline": cancellations_by_airline,
    "flights_by_aircraft": flights_by_aircraft,
}


def report_lines(star: Star) -> DataFrame:
    """All fifteen reports in one table: ``report, label_1, label_2, value, tickets``.

    Labels are a report's key columns as text, ``value`` is its first measure, and
    ``tickets`` the second one of the revenue report.
    """
    out = None
    for name, report in REPORTS.items():
        result = report(star)
        keys = [c for c in result.columns if c in _LABELS]
        value = next(c for c in result.columns if c not in (*keys, "tickets"))
        row = result.select(
            F.lit(name).alias("report"), F.col(keys[0]).cast("string").alias("label_1"),
            (F.col(keys[1]) if len(keys) > 1 else F.lit(None)).cast("string").alias("label_2"), F.col(value).cast("double").alias("value"),
            (F.col("tickets") if "tickets" in result.columns else F.lit(None)).cast("bigint").alias("tickets"))
        out = row if out is None else out.unionByName(row)
    return out


_LABELS = {
    "airline_name", "destination", "gender", "status", "currency", "payment_method", "origin", "year", "month",
    "sales_channel", "cabin_class", "nationality", "aircraft_type"}
