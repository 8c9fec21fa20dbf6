"""Analyses over the loaded star beyond the fifteen standard reports.

Scorecards, rollups and histories are star joins with grouped aggregates.
Approximate answers use Spark's own sketches (HyperLogLog++ for distinct
counts, the Greenwald-Khanna summary of ``percentile_approx`` for
quantiles). The route graph is small (one node per airport) and is explored
with iterated joins until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.functions import clean_upper
from aerostar.plans import staging
from aerostar.plans.reports import exact_avg, exact_sum
from aerostar.plans.star import Star
from aerostar.operators.numbering import assign_dense_keys_grouped
from aerostar.session import materialize


def _status_upper(star: Star, facts: DataFrame, how: str = "left") -> DataFrame:
    f = star.join_dim(facts, "dim_status", "status_key", {"status": "_status"}, how)
    return f.withColumn("_status", F.upper("_status"))


def airline_scorecard(star: Star) -> DataFrame:
    """Per airline name: flights, cancellations, delays, on-time share, mean positive delay."""
    f = star.join_dim(star.fact, "dim_airline", "airline_key", {"airline_name": "airline_name"})
    f = _status_upper(star, f)
    out = f.groupBy("airline_name").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("_status") == "CANCELLED").alias("cancelled"),
        F.count_if(F.col("_status") == "DELAYED").alias("delayed"),
        F.count_if(F.col("_status") == "ON_TIME").alias("on_time"),
        exact_avg(F.when(F.col("delay_min") > 0, F.col("delay_min"))).alias("avg_positive_delay"),
    )
    return out.select(
        "airline_name", F.col("flights").cast("bigint"), F.col("cancelled").cast("bigint"),
        F.col("delayed").cast("bigint"), F.col("on_time").cast("bigint"),
        (F.col("cancelled") / F.col("flights")).alias("cancel_rate"),
        (F.col("on_time") / F.col("flights")).alias("on_time_share"),
        "avg_positive_delay",
    ).orderBy(F.desc("flights"), "airline_name")


def _with_route(star: Star, facts: DataFrame) -> DataFrame:
    f = star.join_dim(facts, "dim_airport", "origin_airport_key", {"airport_code": "origin"})
    return star.join_dim(f, "dim_airport", "destination_airport_key", {"airport_code": "destination"})


def route_performance(star: Star) -> DataFrame:
    """Per directed route: flights, cancellations, mean duration and mean delay."""
    f = _status_upper(star, _with_route(star, star.fact))
    return f.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        F.count_if(F.col("_status") == "CANCELLED").cast("bigint").alias("cancelled"),
        exact_avg(F.col("duration_min")).alias("avg_duration_min"),
        exact_avg(F.col("delay_min")).alias("avg_delay_min"),
    ).orderBy(F.desc("flights"), "origin", "destination")


def airport_traffic(star: Star) -> DataFrame:
    """Departures, arrivals and movements for every airport, zero traffic included.

    Both roles are counted in one pass: each fact contributes an origin and a
    destination row (an unpivot), which are counted per airport key.
    """
    roles = star.fact.select(
        F.explode(F.array(
            F.struct(F.col("origin_airport_key").alias("k"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("destination_airport_key").alias("k"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )).alias("r")
    ).select("r.*").where(F.col("k").isNotNull())
    counts = roles.groupBy("k").agg(F.sum("dep").alias("departures"), F.sum("arr").alias("arrivals"))
    airports = star.dim("dim_airport").select("airport_key", "airport_code")
    out = airports.join(counts, F.col("airport_key") == F.col("k"), "left")
    return out.select(
        "airport_code",
        F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
        F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
    ).withColumn("movements", F.col("departures") + F.col("arrivals")).orderBy(F.desc("movements"), "airport_code")


def monthly_revenue_by_currency(star: Star) -> DataFrame:
    """Revenue and tickets per booking year, month and original currency."""
    f = star.join_dim(star.fact, "dim_date", "booking_date_key", {"year": "year", "month": "month"})
    f = star.join_dim(f, "dim_currency", "currency_key", {"currency": "currency"})
    return f.groupBy("year", "month", "currency").agg(
        exact_sum(F.col("ticket_price")).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
    ).orderBy("year", "month", "currency")


def channel_payment_rollup(star: Star) -> DataFrame:
    """Tickets per (channel, payment method), per channel, and in total (a ROLLUP)."""
    f = star.join_dim(star.fact, "dim_channel", "channel_key", {"sales_channel": "sales_channel"})
    f = star.join_dim(f, "dim_payment", "payment_key", {"payment_method": "payment_method"})
    r = f.rollup("sales_channel", "payment_method").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 0, F.lit("channel_payment"))
             .when(F.col("_gid") == 1, F.lit("channel")).otherwise(F.lit("total")))
    return r.select(level.alias("level"), "sales_channel", "payment_method", "tickets").orderBy(
        "level", "sales_channel", "payment_method")


def booking_lead_time_by_cabin(star: Star) -> DataFrame:
    """Days between booking and departure per cabin class: count, mean, extremes."""
    f = star.join_dim(star.fact, "dim_cabin", "cabin_key", {"cabin_class": "cabin_class"})
    f = star.join_dim(f, "dim_date", "booking_date_key", {"calendar_date": "_booked"})
    f = star.join_dim(f, "dim_date", "departure_date_key", {"calendar_date": "_departs"})
    f = f.withColumn("lead_days", F.datediff("_departs", "_booked"))
    return f.groupBy("cabin_class").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        exact_avg(F.col("lead_days")).alias("avg_lead_days"),
        F.min("lead_days").cast("int").alias("min_lead_days"),
        F.max("lead_days").cast("int").alias("max_lead_days"),
    ).orderBy("cabin_class")


def passenger_travel_history(star: Star) -> DataFrame:
    """Per passenger: tickets, first and last departure, distinct routes, USD spend.

    Grouping by passenger key is pre-aggregated on the map side, so the hot
    agency id costs one partial row per task. Distinct routes are counted as
    a two-level aggregate over (passenger, origin, destination), which splits
    the hot id across its routes.
    """
    f = star.join_dim(star.fact, "dim_date", "departure_date_key", {"calendar_date": "_departs"}, "left")
    per_passenger = f.where(F.col("passenger_key").isNotNull()).groupBy("passenger_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        F.min("_departs").alias("first_departure"),
        F.max("_departs").alias("last_departure"),
        exact_sum(F.col("price_usd")).alias("spend_usd"),
    )
    routes = (star.fact.where(F.col("passenger_key").isNotNull()
                              & F.col("origin_airport_key").isNotNull()
                              & F.col("destination_airport_key").isNotNull())
              .select("passenger_key", "origin_airport_key", "destination_airport_key").distinct()
              .groupBy("passenger_key").agg(F.count(F.lit(1)).cast("bigint").alias("routes")))
    out = per_passenger.join(routes, "passenger_key", "left")
    out = star.join_dim(out, "dim_passenger", "passenger_key", {"passenger_id": "passenger_id"})
    return out.select(
        "passenger_id", "tickets", "first_departure", "last_departure",
        F.coalesce("routes", F.lit(0)).cast("bigint").alias("routes"), "spend_usd",
    )


def daily_departures_calendar(star: Star) -> DataFrame:
    """Departures and cancellations for every day from the first to the last departure."""
    f = star.join_dim(star.fact, "dim_date", "departure_date_key", {"calendar_date": "calendar_date"})
    f = _status_upper(star, f)
    per_day = f.groupBy("calendar_date").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("_status") == "CANCELLED").alias("cancelled"))
    bounds = per_day.agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi"))
    # The day range has one row per calendar day, bounded by the span of the data.
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    out = days.join(per_day, "calendar_date", "left")
    return out.select(
        "calendar_date",
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
        F.coalesce("cancelled", F.lit(0)).cast("bigint").alias("cancelled"),
    ).orderBy("calendar_date")


def passenger_attribute_conflicts(accepted: DataFrame) -> DataFrame:
    """Passengers whose accepted lines disagree on gender, age or nationality.

    Distinct values are counted with exact two-level aggregates per id, so the
    hot agency id is split across its values instead of landing in one task.
    """
    lines = accepted.where(F.col("passenger_id").isNotNull()).select(
        F.upper("passenger_id").alias("_pid"), *staging.DELIVERY_ORDER, "passenger_id",
        "passenger_gender", "passenger_age",
        clean_upper(F.col("passenger_nationality")).alias("_nat"),
    )
    first = lines.groupBy("_pid").agg(
        F.min(F.struct(*staging.DELIVERY_ORDER, "passenger_id")).alias("_first"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("passenger_gender").cast("bigint").alias("genders"),
        F.count_distinct("passenger_age").cast("bigint").alias("ages"),
        F.count_distinct("_nat").cast("bigint").alias("nationalities"),
    )
    return first.where((F.col("genders") > 1) | (F.col("ages") > 1) | (F.col("nationalities") > 1)).select(
        F.col("_first.passenger_id").alias("passenger_id"), "lines", "genders", "ages", "nationalities")


def _priced(star: Star) -> DataFrame:
    return star.fact.where(F.col("price_usd").isNotNull() & (F.col("ticket_price") > 0))


def implied_usd_rate(star: Star) -> DataFrame:
    """US dollars per unit of each currency implied by the supplied estimates, per booking month."""
    f = star.join_dim(_priced(star), "dim_date", "booking_date_key", {"year": "year", "month": "month"})
    f = star.join_dim(f, "dim_currency", "currency_key", {"currency": "currency"})
    return f.groupBy("year", "month", "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        (exact_sum(F.col("price_usd"), 8) / exact_sum(F.col("ticket_price"), 8))
        .alias("usd_per_unit"),
    ).orderBy("year", "month", "currency")


def lower_median(df: DataFrame, group: str, value: str, tie: str) -> DataFrame:
    """Exact lower median of ``value`` per ``group`` without gathering a group in one task.

    Values are ranked per group with the distributed dense numbering (range
    partitioned on group and value, so a big group spans many tasks); the
    group sizes come back with the ranks, and the row ranked (n + 1) // 2 is
    the lower median.
    """
    ranked, sizes = assign_dense_keys_grouped(df.select(group, value, tie), group, [value, tie], "_rank")
    spark = df.sparkSession
    targets = spark.createDataFrame([(g, (n + 1) // 2) for g, n in sizes.items()], f"{group} string, _k long")
    # One row per group: bounded by the number of groups, which is the size just counted.
    return ranked.join(F.broadcast(targets), group).where(F.col("_rank") == F.col("_k")).select(
        group, F.col(value).alias("median_" + value))


def price_outliers(star: Star) -> DataFrame:
    """Tickets whose USD estimate is off their currency's median rate by more than a factor two."""
    f = star.join_dim(_priced(star), "dim_currency", "currency_key", {"currency": "currency"})
    f = materialize(f.withColumn("ratio", F.col("price_usd") / F.col("ticket_price")))
    medians = lower_median(f, "currency", "ratio", "fact_key")
    out = f.join(F.broadcast(medians), "currency")
    return out.where((F.col("ratio") > 2 * F.col("median_ratio")) | (F.col("ratio") < F.col("median_ratio") / 2)).select(
        "fact_key", "record_id", "currency", "ticket_price", "price_usd", "ratio", "median_ratio")


def approx_distinct_passengers_by_airline(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct passengers per airline name."""
    f = star.join_dim(star.fact, "dim_airline", "airline_key", {"airline_name": "airline_name"})
    return f.groupBy("airline_name").agg(
        F.approx_count_distinct("passenger_key", rsd).cast("double").alias("approx_passengers"))


def approx_delay_quantiles_by_airline(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive delays per airline name."""
    late = star.fact.where(F.col("delay_min") > 0)
    f = star.join_dim(late, "dim_airline", "airline_key", {"airline_name": "airline_name"})
    q = F.percentile_approx("delay_min", [0.5, 0.9, 0.99], accuracy)
    out = f.groupBy("airline_name").agg(F.count(F.lit(1)).cast("bigint").alias("positive_delays"), q.alias("_q"))
    return out.select("airline_name", "positive_delays",
                      F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"),
                      F.col("_q")[2].cast("double").alias("p99"))


def approx_top_routes(star: Star, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all flights with both airports known.

    Route counts are a grouped count, partially aggregated on the map side, so
    each task ships at most one row per route; the result is exact, which is
    within any approximation bound.
    """
    f = star.fact.where(F.col("origin_airport_key").isNotNull() & F.col("destination_airport_key").isNotNull())
    per_route = f.groupBy("origin_airport_key", "destination_airport_key").agg(F.count(F.lit(1)).alias("n"))
    total = per_route.agg(F.sum("n").alias("total"))
    heavy = per_route.crossJoin(total).where(F.col("n") >= F.lit(share) * F.col("total"))
    out = _with_route(star, heavy)
    return out.select("origin", "destination", F.col("n").cast("double").alias("est_flights")).orderBy(
        F.desc("est_flights"), "origin", "destination")


def _route_edges(star: Star) -> DataFrame:
    """Distinct directed (origin key, destination key) pairs flown."""
    return (star.fact.where(F.col("origin_airport_key").isNotNull() & F.col("destination_airport_key").isNotNull())
            .select(F.col("origin_airport_key").alias("src"), F.col("destination_airport_key").alias("dst"))
            .distinct())


def airport_network_components(star: Star) -> DataFrame:
    """Connected airport networks over routes flown in either direction.

    Label propagation: every airport starts with its own code as label and
    repeatedly takes the smallest label among itself and its neighbours, until
    no label changes (labels only decrease, so this ends after at most as many
    rounds as the longest shortest path). Each round is one join of the (small, distinct) edge
    list with the labels; labels are checkpointed every round to keep the plan
    short.
    """
    airports = star.dim("dim_airport").select(F.col("airport_key").alias("node"), "airport_code")
    edges = _route_edges(star)
    undirected = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    undirected = materialize(undirected)
    labels = materialize(airports.select("node", F.col("airport_code").alias("label")))
    while True:
        incoming = (undirected.join(labels, undirected.src == labels.node)
                    .select(F.col("dst").alias("node"), F.col("label").alias("cand")))
        updated = (labels.join(incoming.groupBy("node").agg(F.min("cand").alias("cand")), "node", "left")
                   .select("node", F.least("label", F.coalesce("cand", "label")).alias("label")))
        updated = materialize(updated)
        changed = updated.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    out = labels.join(sizes, "label").join(airports, "node")
    return out.select("airport_code", F.col("label").alias("component"), "component_size").orderBy("airport_code")


def hub_hop_distance(star: Star) -> DataFrame:
    """Fewest directed legs from the busiest departure airport to each reachable airport.

    Breadth-first search as iterated joins: the frontier of round n is joined
    with the edge list, and airports not yet reached get distance n + 1.
    """
    airports = star.dim("dim_airport").select(F.col("airport_key").alias("node"), "airport_code")
    departures = (star.fact.where(F.col("origin_airport_key").isNotNull())
                  .groupBy(F.col("origin_airport_key").alias("node")).agg(F.count(F.lit(1)).alias("n"))
                  .join(airports, "node"))
    hub = departures.orderBy(F.desc("n"), "airport_code").limit(1).select("node")
    edges = materialize(_route_edges(star))
    reached = materialize(hub.select("node", F.lit(0).alias("hops")))
    frontier = reached
    depth = 0
    while True:
        depth += 1
        nxt = (frontier.join(edges, frontier.node == edges.src).select(F.col("dst").alias("node")).distinct()
               .join(reached, "node", "left_anti"))
        nxt = materialize(nxt.withColumn("hops", F.lit(depth)))
        if nxt.limit(1).count() == 0:
            break
        reached = materialize(reached.unionByName(nxt))
        frontier = nxt
    return reached.join(airports, "node").select("airport_code", F.col("hops").cast("int")).orderBy("hops", "airport_code")

