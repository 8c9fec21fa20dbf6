"""A six-line delivery, made up for the test, with the expected star and reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerostar.functions import parse_day_first
from aerostar.operators import constraints
from aerostar.operators.numbering import assign_dense_keys
from aerostar.plans import analytics, reports
from aerostar.plans.line_star import LineStar
from aerostar.plans.lines import lines_from_frames
from aerostar.plans.star import SIMPLE_DIMS, first_places, resolve_lines

RECEIVED = dt.datetime(2025, 12, 31, 12, 0)

FLIGHTS = [
    ("1", "IB", "Iberia", "IB100", "mad", "JFK", "03/04/2025 10:00", "03/04/2025 18:00", "480", "ON_TIME", "0", "A320", "ECONOMY", "12A"),
    ("2", "IB", " IBERIA ", "IB101", "MAD", "jfk", "03-04-2025 11:30 PM", "03-05-2025 07:30 AM", "480", "DELAYED", "45", "A320", "BUSINESS", "2C"),
    ("3", "AA", "American", "AA200", "JFK", "GUA", "03-25-2025 12:05 AM", None, None, "CANCELLED", None, "B737", "ECONOMY", None),
    ("4", "AA", "American Air", "AA201", "JFK", "MAD", "25/03/2025 09:00", "25/03/2025 16:00", "420", "DELAYED", "10", "B737", "ECONOMY", "30F"),
    ("5", "AX", "american", "AX300", "gua", "JFK", "31/12/2025 23:00", "01/01/2026 03:00", "240", "DIVERTED", "15", "B737", "FIRST", "1A"),
    ("6", None, "Ghost", "ZZ400", "GUA", "MEX", "not a date", None, "90", "ON_TIME", "-5", "A320", "ECONOMY", "9B"),
]
PASSENGERS = [
    ("P1", "Masculino", None, "GT", "01/03/2025 08:00", "WEB", "TARJETA", "77,60", "EUR", "84.00", "1", "1"),
    ("P2", "f", "29", "NA", "01/03/2025 09:00", "web", "PAYPAL", "500.00", "USD", "500.00", "2", "1"),
    ("P1", "M", "41", "MX", "02-20-2025 01:15 PM", None, "TARJETA", "120.40", "EUR", "130.00", "0", "0"),
    ("P3", "NoBinario", "35", "MX", "20/02/2025 10:00", "APP", "EFECTIVO", "1.234,50", "GTQ", "160.00", "3", "2"),
    ("P4", None, "52", "gt", "15/11/2025 10:00", "APP", "TARJETA", "900", "USD", "900.00", None, None),
    ("P5", "femenino", "23", "US", "15/11/2025 11:00", "AGENCIA", "PAYPAL", "200,00", "MXN", "11.00", "1", "0"),
]
FLIGHT_SCHEMA = ("batch_id bigint, line_no int, received_at timestamp_ntz, record_id string, airline_code string, "
                 "airline_name string, flight_number string, origin_airport string, destination_airport string, "
                 "departure_datetime string, arrival_datetime string, duration_min string, status string, "
                 "delay_min string, aircraft_type string, cabin_class string, seat string")
PASSENGER_SCHEMA = ("batch_id bigint, line_no int, received_at timestamp_ntz, passenger_id string, "
                    "passenger_gender string, passenger_age string, passenger_nationality string, "
                    "booking_datetime string, sales_channel string, payment_method string, ticket_price string, "
                    "currency string, ticket_price_usd_est string, bags_total string, bags_checked string")


def _frames(spark):
    f = spark.createDataFrame([(1, i + 1, RECEIVED, *r) for i, r in enumerate(FLIGHTS)], FLIGHT_SCHEMA)
    p = spark.createDataFrame([(1, i + 1, RECEIVED, *r) for i, r in enumerate(PASSENGERS)], PASSENGER_SCHEMA)
    return f, p


@pytest.fixture(scope="module")
def star(spark):
    f, p = _frames(spark)
    return resolve_lines(lines_from_frames(f, p).accepted)


@pytest.fixture(scope="module")
def lines(spark):
    return lines_from_frames(*_frames(spark))


@pytest.fixture(scope="module")
def line_star(lines):
    return LineStar(lines.accepted)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_dimensions(star):
    assert rows(star.dim("dim_airline").orderBy("airline_key"), "airline_key", "airline_code", "airline_name") == [
        (1, "IB", "IBERIA"), (2, "AA", "AMERICAN"), (3, "AX", "AMERICAN")]
    assert rows(star.dim("dim_airport").orderBy("airport_key"), "airport_code") == [
        ("MAD",), ("JFK",), ("GUA",), ("MEX",)]
    assert rows(star.dim("dim_channel").orderBy("channel_key"), "sales_channel") == [("WEB",), ("APP",), ("AGENCIA",)]
    assert rows(star.dim("dim_passenger").orderBy("passenger_key"), "passenger_id", "gender", "age", "nationality") == [
        ("P1", "M", None, "GT"), ("P2", "F", 29, None), ("P3", "X", 35, "MX"), ("P4", None, 52, "gt"),
        ("P5", "F", 23, "US")]
    assert star.dim("dim_date").count() == 9
    assert star.fact.count() == 6


def test_date_dimension_day_first(spark):
    f, p = _frames(spark)
    day_first = resolve_lines(lines_from_frames(f, p, parse_day_first).accepted)
    assert day_first.dim("dim_date").count() == 8
    assert rows(reports.flights_by_month(day_first), "year", "month", "flights") == [
        (2025, 3, 2), (2025, 4, 2), (2025, 12, 1)]


def test_fact_keys_follow_delivery_order(star):
    assert [r["fact_key"] for r in star.fact.orderBy("record_id").collect()] == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("kind", ["star", "line_star"])
def test_reports(kind, request):
    star = request.getfixturevalue(kind)

    def as_set(df, *cols):
        return set(rows(df, *cols))

    assert as_set(reports.flights_by_airline(star), "airline_name", "flights") == {("AMERICAN", 3), ("IBERIA", 2)}
    assert rows(reports.top_destinations(star), "destination", "flights") == [
        ("JFK", 3), ("GUA", 1), ("MAD", 1), ("MEX", 1)]
    assert as_set(reports.passengers_by_gender(star), "gender", "passengers") == {
        ("F", 2), ("M", 2), (None, 1), ("X", 1)}
    assert as_set(reports.flights_by_status(star), "status", "flights") == {
        ("DELAYED", 2), ("ON_TIME", 2), ("CANCELLED", 1), ("DIVERTED", 1)}
    assert as_set(reports.avg_delay_by_airline(star), "airline_name", "avg_delay_min") == {
        ("IBERIA", 45.0), ("AMERICAN", 12.5)}
    assert as_set(reports.revenue_by_currency(star), "currency", "revenue", "tickets") == {
        ("USD", 1400.0, 2), ("MXN", 200.0, 1), ("EUR", 198.0, 2), ("GTQ", None, 1)}
    assert as_set(reports.payment_method_usage(star), "payment_method", "uses") == {
        ("TARJETA", 3), ("PAYPAL", 2), ("EFECTIVO", 1)}
    assert rows(reports.top_routes(star), "origin", "destination", "flights") == [
        ("MAD", "JFK", 2), ("GUA", "JFK", 1), ("GUA", "MEX", 1), ("JFK", "GUA", 1), ("JFK", "MAD", 1)]
    assert rows(reports.flights_by_month(star), "year", "month", "flights") == [
        (2025, 3, 3), (2025, 4, 1), (2025, 12, 1)]
    assert as_set(reports.bookings_by_channel(star), "sales_channel", "bookings") == {
        ("APP", 2), ("WEB", 2), ("AGENCIA", 1)}
    assert as_set(reports.avg_price_by_cabin(star), "cabin_class", "avg_price_usd") == {
        ("FIRST", 900.0), ("BUSINESS", 500.0), ("ECONOMY", 96.25)}
    assert as_set(reports.passengers_by_nationality(star), "nationality", "passengers") == {
        ("GT", 3), ("MX", 1), ("US", 1)}
    assert as_set(reports.avg_bags_by_channel(star), "sales_channel", "avg_bags") == {
        ("APP", 3.0), ("WEB", 1.5), ("AGENCIA", 1.0)}
    assert as_set(reports.cancellations_by_airline(star), "airline_name", "cancellations") == {("AMERICAN", 1)}
    assert as_set(reports.flights_by_aircraft(star), "aircraft_type", "flights") == {("A320", 3), ("B737", 3)}


def test_a_report_builds_only_its_own_dimension(lines):
    star = LineStar(lines.accepted)
    plan = reports.flights_by_airline(star)._jdf.queryExecution().toString()
    assert set(star.dims) == {"dim_airline"} and "BroadcastHashJoin" in plan
    reports.top_routes(star), reports.flights_by_month(star)
    assert set(star.dims) == {"dim_airline"}


def test_first_lines_are_found_by_hashing(lines):
    assert "SortAggregate" not in first_places(lines.accepted, SIMPLE_DIMS)._jdf.queryExecution().toString()


def test_all_reports_in_one_table(line_star):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.report_lines(line_star).collect()}
    assert got["flights_by_month", "2025", "3"] == (3.0, None) and got["top_routes", "MAD", "JFK"] == (2.0, None)
    assert got["revenue_by_currency", "EUR", None] == (198.0, 2) and got["passengers_by_gender", None, None] == (1.0, None)
    assert len({report for report, *_ in got}) == 15


def test_scorecard_and_routes(line_star):
    assert set(map(tuple, analytics.airline_scorecard(line_star).collect())) == {
        ("AMERICAN", 3, 1, 1, 0, 1 / 3, 0.0, 12.5), ("IBERIA", 2, 0, 1, 1, 0.0, 0.5, 45.0)}
    assert set(map(tuple, analytics.route_performance(line_star).collect())) == {
        ("MAD", "JFK", 2, 0, 480.0, 22.5), ("JFK", "GUA", 1, 1, None, None), ("JFK", "MAD", 1, 0, 420.0, 10.0),
        ("GUA", "JFK", 1, 0, 240.0, 15.0), ("GUA", "MEX", 1, 0, 90.0, -5.0)}
    assert set(map(tuple, analytics.airport_traffic(line_star).collect())) == {("MAD", 2, 1, 3), ("JFK", 2, 3, 5), ("GUA", 2, 1, 3), ("MEX", 0, 1, 1)}
    assert rows(analytics.approx_top_routes(line_star), "origin", "destination", "est_flights")[0] == ("MAD", "JFK", 2.0)


def test_revenue_channels_and_lead_times(line_star):
    assert rows(analytics.monthly_revenue_by_currency(line_star), "year", "month", "currency", "revenue", "tickets") == [
        (2025, 2, "EUR", 120.4, 1), (2025, 2, "GTQ", None, 1), (2025, 3, "EUR", 77.6, 1), (2025, 3, "USD", 500.0, 1),
        (2025, 11, "MXN", 200.0, 1), (2025, 11, "USD", 900.0, 1)]
    rollup = set(map(tuple, analytics.channel_payment_rollup(line_star).collect()))
    assert len(rollup) == 9 and {("channel", "WEB", None, 2), ("channel", "AGENCIA", None, 1), ("total", None, None, 5)} < rollup
    assert rows(analytics.booking_lead_time_by_cabin(line_star), "cabin_class", "tickets", "avg_lead_days", "min_lead_days", "max_lead_days") == [
        ("BUSINESS", 1, 3.0, 3, 3), ("ECONOMY", 3, 33.0, 33, 33), ("FIRST", 1, 46.0, 46, 46)]
    rates = {(r["month"], r["currency"]): r["usd_per_unit"] for r in analytics.implied_usd_rate(line_star).collect()}
    assert rates[3, "EUR"] == pytest.approx(84 / 77.6) and rates[11, "MXN"] == pytest.approx(11 / 200) and len(rates) == 5


def test_passenger_analyses(lines, line_star):
    day = dt.date
    assert set(map(tuple, analytics.passenger_travel_history(line_star).collect())) == {
        ("P1", 2, day(2025, 3, 25), day(2025, 4, 3), 2, 214.0), ("P2", 1, day(2025, 3, 4), day(2025, 3, 4), 1, 500.0),
        ("P3", 1, day(2025, 3, 25), day(2025, 3, 25), 1, 160.0), ("P4", 1, day(2025, 12, 31), day(2025, 12, 31), 1, 900.0),
        ("P5", 1, None, None, 1, 11.0)}
    assert [tuple(r) for r in analytics.passenger_attribute_conflicts(lines.accepted).collect()] == [("P1", 2, 1, 1, 2)]
    assert set(map(tuple, analytics.approx_distinct_passengers_by_airline(line_star).collect())) == {("AMERICAN", 3.0), ("IBERIA", 2.0)}
    assert set(map(tuple, analytics.approx_delay_quantiles_by_airline(line_star).collect())) == {
        ("AMERICAN", 2, 10.0, 15.0, 15.0), ("IBERIA", 1, 45.0, 45.0, 45.0)}


def test_calendar_and_airport_network(line_star):
    days = {r["calendar_date"]: (r["flights"], r["cancelled"]) for r in analytics.daily_departures_calendar(line_star).collect()}
    assert len(days) == 303 and days[dt.date(2025, 3, 25)] == (2, 1) and days[dt.date(2025, 3, 5)] == (0, 0)
    assert {tuple(r) for r in analytics.airport_network_components(line_star).collect()} == {(a, "GUA", 4) for a in ("GUA", "JFK", "MAD", "MEX")}
    assert rows(analytics.hub_hop_distance(line_star), "airport_code", "hops") == [("GUA", 0), ("JFK", 1), ("MEX", 1), ("MAD", 2)]


def test_prices_far_from_the_usual_rate(spark):
    """Three made-up tickets in dollars, one of them read a thousand times too small."""
    f, p = _frames(spark)
    prices = F.when(F.col("line_no") == 2, "1,500").otherwise("500")
    lines = lines_from_frames(f, p.withColumn("currency", F.lit("USD")).withColumn("ticket_price", prices).withColumn(
        "ticket_price_usd_est", F.when(F.col("line_no") == 2, "1500").otherwise("500"))).accepted
    got = analytics.price_outliers(LineStar(assign_dense_keys(lines, ["line_order"], "fact_key")[0])).collect()
    assert [tuple(r) for r in got] == [(2, 2, "USD", 1.5, 1500.0, 1000.0, 1.0)]


def test_sums_and_means_go_on_beyond_decimals(spark):
    prices = spark.createDataFrame([("a", 0.125), ("a", 1.0), ("b", 1e25), ("b", 1.0), ("c", None)], "g string, v double")
    got = prices.groupBy("g").agg(reports.exact_sum(F.col("v")).alias("total"), reports.exact_avg(F.col("v")).alias("mean"))
    assert sorted(rows(got, "g", "total", "mean")) == [("a", 1.13, 0.56), ("b", 1e25, 5e24), ("c", None, None)]


def test_required_values_and_widths(spark):
    """Lines without a required value, and one wider than declared, are counted."""
    f, p = _frames(spark)
    long_seat = f.withColumn("seat", F.when(F.col("line_no") == 1, F.lit("x" * 500)).otherwise(F.col("seat")))
    lines = lines_from_frames(long_seat, p, pin=False).validated
    missing = constraints.check_not_null(lines, ["airline_code", "airline_name"])
    assert rows(missing, "column_name", "null_lines", "lines") == [("airline_code", 1, 6), ("airline_name", 0, 6)]
    wide = constraints.check_max_length(lines, {"seat": 10, "airline_code": 10})
    assert rows(wide, "column_name", "too_long", "max_length") == [("seat", 1, 500), ("airline_code", 0, 2)]
