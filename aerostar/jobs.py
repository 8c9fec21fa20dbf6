"""Runnable jobs: each takes a SparkSession and the folder of delivered tables.

Every job reads the delivered tables (``flight_rows``, ``passenger_rows``)
and, where it says so, the state stored by earlier loads
(``airline_members``, ``passenger_members``, ``stored_facts``) from
``tables_dir``, and returns its result as a DataFrame. Jobs that write tables
write them under a fresh folder of the shared root named by
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.functions import parse_day_first, parse_documented
from aerostar.operators import constraints, profiling
from aerostar.operators.numbering import assign_dense_keys
from aerostar.plans import analytics, load, maintenance, reports, staging, tickets
from aerostar.plans.lines import lines_from_frames, prepare_lines
from aerostar.plans.line_star import LineStar, fields_of
from aerostar.plans.star import (
    AIRLINE,
    DATE,
    PASSENGER,
    RESOLVED_COLUMNS,
    SIMPLE_DIMS,
    Star,
    build_members,
    read_star,
    resolve_lines,
)
from aerostar.plans.withdrawal import most_rejected_delivery, withdraw_delivery as _withdraw_delivery
from aerostar.session import new_run_folder, written
from aerostar.sources import csv_files, delivered
from aerostar.sources.schema import create_star_schema as _create_star_schema


def _star(spark: SparkSession, tables_dir: str) -> Star:
    """All ten dimensions and the fact table, with surrogate keys."""
    return resolve_lines(prepare_lines(spark, tables_dir).accepted)


def _line_star(spark: SparkSession, tables_dir: str, *used: str, day_first: bool = False, numbered: bool = False) -> LineStar:
    """A star for reports, which builds a dimension when it is used; with ``numbered``, facts have a ``fact_key``.

    ``used`` names the dimensions and line fields that the report needs; without any, all are kept.
    """
    lines = prepare_lines(spark, tables_dir, parse_day_first if day_first else parse_documented, fields=fields_of(*used) if used else None)
    return LineStar(assign_dense_keys(lines.accepted, ["line_order"], "fact_key")[0] if numbered else lines.accepted)


# Staging -------------------------------------------------------------------


def stage_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight staging table, one row per delivered (batch_id, line_no)."""
    staged = staging.stage_flight_lines(delivered.read_flight_rows(spark, tables_dir))
    return written(staged, "staging-flights").select(*staging.FLIGHT_COLUMNS)


def stage_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed passenger staging table, one row per delivered (batch_id, line_no)."""
    staged = staging.stage_passenger_lines(delivered.read_passenger_rows(spark, tables_dir))
    return written(staged, "staging-passengers").select(*staging.PASSENGER_COLUMNS)


def align_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight and passenger lines paired by delivery and position, unmatched lines kept."""
    lines = prepare_lines(spark, tables_dir, pin=False)
    return written(lines.validated, "staging-aligned").select(*staging.ALIGNED_COLUMNS)


def ingest_csv_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned staging table of deliveries that came as CSV files."""
    files = delivered.read_csv_deliveries(spark, tables_dir)
    flights = csv_files.read_lines(files, "flights_csv", ",", staging.FLIGHT_FIELDS)
    passengers = csv_files.read_lines(files, "passengers_csv", ";", staging.PASSENGER_FIELDS)
    return written(lines_from_frames(flights, passengers, pin=False).aligned, "staging-aligned")


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected aligned lines with the first rule each breaks."""
    return written(prepare_lines(spark, tables_dir, pin=False).rejected, "quarantine")


# Dimensions and facts --------------------------------------------------------


def _dimension(spark: SparkSession, tables_dir: str, spec, day_first: bool = False) -> DataFrame:
    lines = prepare_lines(spark, tables_dir, parse_day_first if day_first else parse_documented, fields=fields_of(spec.table))
    member = build_members(lines.accepted, (spec,))[spec.table]
    return written(member.table, spec.table)


def _spec(table: str):
    return next(s for s in SIMPLE_DIMS if s.table == table)


def dim_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One member per airline code, named by the code's first accepted line."""
    return _dimension(spark, tables_dir, _spec("dim_airline"))


def dim_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports of both roles: origins first, then destination-only codes."""
    return _dimension(spark, tables_dir, _spec("dim_airport"))


def dim_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One member per passenger id with attributes from its first accepted line."""
    return _dimension(spark, tables_dir, _spec("dim_passenger"))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every departure, arrival or booking date, datetimes read as documented."""
    return _dimension(spark, tables_dir, DATE)


def dim_date_day_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension with every ambiguous datetime read day first."""
    return _dimension(spark, tables_dir, DATE, day_first=True)


def dim_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales channels matched without regard to case."""
    return _dimension(spark, tables_dir, _spec("dim_channel"))


def dim_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment methods matched without regard to case."""
    return _dimension(spark, tables_dir, _spec("dim_payment"))


def dim_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight statuses matched without regard to case."""
    return _dimension(spark, tables_dir, _spec("dim_status"))


def dim_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft types matched without regard to case."""
    return _dimension(spark, tables_dir, _spec("dim_aircraft"))


def dim_cabin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cabin classes matched without regard to case."""
    return _dimension(spark, tables_dir, _spec("dim_cabin"))


def dim_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currencies matched without regard to case."""
    return _dimension(spark, tables_dir, _spec("dim_currency"))


def fact_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact per accepted line with thirteen keys, degenerate columns and measures."""
    return _star(spark, tables_dir).fact


# Loads --------------------------------------------------------------------------


def create_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the eleven star tables in a fresh warehouse folder; list their columns."""
    return _create_star_schema(spark, new_run_folder(spark, "warehouse"))


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load into a fresh, empty warehouse; facts with their natural values."""
    warehouse = new_run_folder(spark, "warehouse")
    loaded = load.load_warehouse(prepare_lines(spark, tables_dir), warehouse)
    return written(loaded, "loaded-facts")


def _stored(spark: SparkSession, tables_dir: str):
    return (
        delivered.read_airline_members(spark, tables_dir),
        delivered.read_passenger_members(spark, tables_dir),
        delivered.read_stored_facts(spark, tables_dir),
    )


def _load_more(spark: SparkSession, tables_dir: str, warehouse_dir: str, choose) -> DataFrame:
    airlines, passengers, facts = _stored(spark, tables_dir)
    members = {AIRLINE.table: airlines, PASSENGER.table: passengers}
    return load.load_into_warehouse(prepare_lines(spark, tables_dir), warehouse_dir, members, facts, choose)


def load_new_deliveries(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Facts added by an incremental load over the stored warehouse state.

    A load into the same ``warehouse_dir`` continues there; without one, a fresh folder is used.
    """
    return _load_more(spark, tables_dir, warehouse_dir or new_run_folder(spark, "incremental"), load.not_yet_stored)


def load_append_all(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Facts added when every accepted line is appended again, members reused."""
    return _load_more(spark, tables_dir, warehouse_dir or new_run_folder(spark, "append-all"), load.every_line)


def load_unique_records(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Facts kept when only the first line of each unstored record_id is loaded."""
    warehouse = warehouse_dir or new_run_folder(spark, "unique-records")
    added = load.load_into_warehouse(prepare_lines(spark, tables_dir), warehouse, {}, delivered.read_stored_facts(spark, tables_dir),
                                     load.first_line_per_record)
    return added.select(*RESOLVED_COLUMNS)


def stored_warehouse_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add all deliveries to the stored warehouse, then answer the fifteen reports from its tables alone."""
    warehouse = new_run_folder(spark, "warehouse")
    load_append_all(spark, tables_dir, warehouse)
    return reports.report_lines(read_star(spark, warehouse))


def withdraw_delivery(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Passengers deleted or changed when a delivery (by default the one with most rejected lines) is taken out."""
    lines, warehouse = prepare_lines(spark, tables_dir), new_run_folder(spark, "warehouse")
    load.load_warehouse(lines, warehouse)
    withdrawn = batch_id if batch_id is not None else most_rejected_delivery(lines.validated)
    return _withdraw_delivery(lines.accepted, warehouse, new_run_folder(spark, "warehouse"), -1 if withdrawn is None else withdrawn)


def upsert_airline_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored airline dimension plus airlines first seen in the accepted lines."""
    merged = load.upsert_members(prepare_lines(spark, tables_dir, fields=fields_of(AIRLINE.table)), AIRLINE,
                                 delivered.read_airline_members(spark, tables_dir))
    return written(merged, "dim_airline")


def upsert_passenger_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored passenger dimension plus passengers first seen in the accepted lines."""
    merged = load.upsert_members(prepare_lines(spark, tables_dir, fields=fields_of(PASSENGER.table)), PASSENGER,
                                 delivered.read_passenger_members(spark, tables_dir))
    return written(merged, "dim_passenger")


# Checks and profiles --------------------------------------------------------------

NOT_NULL_COLUMNS = [
    "record_id", "airline_code", "airline_name", "origin_airport", "destination_airport",
    "departure_datetime", "status", "aircraft_type", "cabin_class", "passenger_id",
    "sales_channel", "payment_method", "currency",
]


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned lines lacking each required or key value."""
    return constraints.check_not_null(prepare_lines(spark, tables_dir, pin=False).validated, NOT_NULL_COLUMNS)


def check_max_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned lines longer than each width-limited column's declared width."""
    return constraints.check_max_length(prepare_lines(spark, tables_dir, pin=False).validated, staging.WIDTHS)


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence and uniqueness of the stored tables' surrogate and natural keys."""
    airlines, passengers, facts = _stored(spark, tables_dir)
    from aerostar.functions import match_key

    return constraints.check_keys([
        (airlines, F.col("airline_key"), "airline_members.airline_key"),
        (airlines, match_key(F.col("airline_code")), "airline_members.airline_code"),
        (passengers, F.col("passenger_key"), "passenger_members.passenger_key"),
        (passengers, match_key(F.col("passenger_id")), "passenger_members.passenger_id"),
        (facts, F.col("fact_key"), "stored_facts.fact_key"),
    ])


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and dangling references per foreign key of a freshly loaded fact table."""
    return load.foreign_key_report(_star(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-table counts of what one full load read, rejected and wrote."""
    warehouse = new_run_folder(spark, "warehouse")
    load.load_warehouse(prepare_lines(spark, tables_dir), warehouse)
    return spark.read.parquet(f"{warehouse}/load_audit")


def profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines, data fields and raw copies of both inputs and the aligned table."""
    return maintenance.profile_shape(
        delivered.read_flight_rows(spark, tables_dir), delivered.read_passenger_rows(spark, tables_dir)
    )


def profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct cleaned airline names and airport codes over delivered flight lines."""
    flights = staging.stage_flight_lines(delivered.read_flight_rows(spark, tables_dir))
    return profiling.distinct_counts(flights, ["airline_name", "origin_airport", "destination_airport"])


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs after cleaning for every staged column."""
    flights = staging.stage_flight_lines(delivered.read_flight_rows(spark, tables_dir))
    passengers = staging.stage_passenger_lines(delivered.read_passenger_rows(spark, tables_dir))
    return profiling.null_counts(flights, staging.FLIGHT_FIELDS, "flights").unionByName(
        profiling.null_counts(passengers, staging.PASSENGER_FIELDS, "passengers"))


def profile_gender_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each cleaned gender over delivered passenger lines."""
    passengers = staging.stage_passenger_lines(delivered.read_passenger_rows(spark, tables_dir))
    return profiling.value_counts(passengers, "passenger_gender", "gender", "lines")


# Reports ---------------------------------------------------------------------------


def flights_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per airline name."""
    return reports.flights_by_airline(_line_star(spark, tables_dir, "dim_airline"))


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five destinations with the most flights."""
    return reports.top_destinations(_line_star(spark, tables_dir, "destination_airport"))


def passengers_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per passenger gender."""
    return reports.passengers_by_gender(_line_star(spark, tables_dir, "dim_passenger"))


def flights_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per status."""
    return reports.flights_by_status(_line_star(spark, tables_dir, "dim_status"))


def avg_delay_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean positive delay per airline name."""
    return reports.avg_delay_by_airline(_line_star(spark, tables_dir, "dim_airline", "delay_min"))


def revenue_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and tickets per original currency."""
    return reports.revenue_by_currency(_line_star(spark, tables_dir, "dim_currency", "ticket_price"))


def payment_method_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses of every payment method."""
    return reports.payment_method_usage(_line_star(spark, tables_dir, "dim_payment"))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most frequent directed routes."""
    return reports.top_routes(_line_star(spark, tables_dir, "dim_airport"))


def flights_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per departure year and month (documented datetime formats)."""
    return reports.flights_by_month(_line_star(spark, tables_dir, "departure_datetime"))


def flights_by_month_day_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per departure year and month with datetimes read day first."""
    return reports.flights_by_month(_line_star(spark, tables_dir, "departure_datetime", day_first=True))


def bookings_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per sales channel."""
    return reports.bookings_by_channel(_line_star(spark, tables_dir, "dim_channel"))


def avg_price_by_cabin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean USD price per cabin class."""
    return reports.avg_price_by_cabin(_line_star(spark, tables_dir, "dim_cabin", "ticket_price_usd_est"))


def passengers_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per nationality, grouped case-blind."""
    return reports.passengers_by_nationality(_line_star(spark, tables_dir, "dim_passenger"))


def avg_bags_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean bags per sales channel."""
    return reports.avg_bags_by_channel(_line_star(spark, tables_dir, "dim_channel", "bags_total"))


def cancellations_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights per airline name."""
    return reports.cancellations_by_airline(_line_star(spark, tables_dir, "dim_status", "dim_airline"))


def flights_by_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per aircraft type."""
    return reports.flights_by_aircraft(_line_star(spark, tables_dir, "dim_aircraft"))


def run_report_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load once, run all fifteen reports, save each, and list what was saved."""
    star = _line_star(spark, tables_dir)
    folder = new_run_folder(spark, "reports")
    saved = []
    for name, report in reports.REPORTS.items():
        result = report(star)
        result.write.mode("overwrite").parquet(f"{folder}/{name}")
        saved.append(spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("report"), F.lit(f"{folder}/{name}").alias("path"),
                             F.col("rows").cast("bigint")))
    out = saved[0]
    for s in saved[1:]:
        out = out.unionByName(s)
    return out


# Analyses -----------------------------------------------------------------------------


def airline_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, cancellations, delays and on-time share per airline name."""
    return analytics.airline_scorecard(_line_star(spark, tables_dir, "dim_airline", "dim_status", "delay_min"))


def route_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, cancellations, mean duration and delay per directed route."""
    return analytics.route_performance(_line_star(spark, tables_dir, "dim_airport", "dim_status", "duration_min", "delay_min"))


def airport_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and movements for every airport."""
    return analytics.airport_traffic(_line_star(spark, tables_dir, "dim_airport"))


def monthly_revenue_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and tickets per booking month and currency."""
    return analytics.monthly_revenue_by_currency(_line_star(spark, tables_dir, "booking_datetime", "dim_currency", "ticket_price"))


def channel_payment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets by channel and payment method with subtotals and a total."""
    return analytics.channel_payment_rollup(_line_star(spark, tables_dir, "dim_channel", "dim_payment"))


def booking_lead_time_by_cabin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking lead time in days per cabin class."""
    return analytics.booking_lead_time_by_cabin(_line_star(spark, tables_dir, "dim_cabin", "booking_datetime", "departure_datetime"))


def passenger_travel_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, first and last departure, routes and spend per passenger."""
    return analytics.passenger_travel_history(_line_star(spark, tables_dir, "dim_passenger", "dim_airport", "departure_datetime", "ticket_price_usd_est"))


def daily_departures_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and cancellations for every day of the flown period."""
    return analytics.daily_departures_calendar(_line_star(spark, tables_dir, "departure_datetime", "dim_status"))


def passenger_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers whose accepted lines disagree on gender, age or nationality."""
    return analytics.passenger_attribute_conflicts(prepare_lines(spark, tables_dir, pin=False).accepted)


def implied_usd_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US dollars per currency unit implied by the supplied estimates, per booking month."""
    return analytics.implied_usd_rate(_line_star(spark, tables_dir, "booking_datetime", "dim_currency", "ticket_price", "ticket_price_usd_est"))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose USD estimate is off the currency's median rate by over a factor two."""
    return analytics.price_outliers(_line_star(spark, tables_dir, "record_id", "dim_currency", "ticket_price", "ticket_price_usd_est", numbered=True))


def approx_distinct_passengers_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct passengers per airline name."""
    return analytics.approx_distinct_passengers_by_airline(_line_star(spark, tables_dir, "dim_airline", "passenger_id"))


def approx_delay_quantiles_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate delay percentiles per airline name."""
    return analytics.approx_delay_quantiles_by_airline(_line_star(spark, tables_dir, "dim_airline", "delay_min"))


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes carrying at least one percent of all flights."""
    return analytics.approx_top_routes(_line_star(spark, tables_dir, "dim_airport"))


def airport_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected airport networks over flown routes."""
    return analytics.airport_network_components(_line_star(spark, tables_dir, "dim_airport"))


def hub_hop_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest legs from the busiest departure airport to every reachable airport."""
    return analytics.hub_hop_distance(_line_star(spark, tables_dir, "dim_airport"))


# Tickets and passengers over time --------------------------------------------------------


def merge_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ticket per record: its latest correction, with the number of versions and the first status."""
    merged = tickets.merge_into_tickets(prepare_lines(spark, tables_dir).accepted, new_run_folder(spark, "tickets"))
    return merged.select(*tickets.TICKET_COLUMNS)


def passenger_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of every passenger's gender, age and nationality."""
    return written(tickets.passenger_history(prepare_lines(spark, tables_dir, pin=False).accepted), "passenger-history")


def passenger_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the passengers who first booked in a month, how many booked again in each later month."""
    return tickets.passenger_retention(prepare_lines(spark, tables_dir, pin=False).accepted)


def overlapping_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets that put one passenger on two flights at once."""
    latest = written(tickets.latest_tickets(tickets.as_tickets(prepare_lines(spark, tables_dir, pin=False).accepted)), "tickets")
    return tickets.overlapping_tickets(latest)


def monthly_figures_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and cancellations per departure month as they stood after every delivery month."""
    return tickets.monthly_figures_as_known(prepare_lines(spark, tables_dir).accepted)


# Operations -----------------------------------------------------------------------------


def delivery_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: lines, repeated ingestion, unmatched, late and rejected lines."""
    flights = delivered.read_flight_rows(spark, tables_dir)
    passengers = delivered.read_passenger_rows(spark, tables_dir)
    lines = prepare_lines(spark, tables_dir)
    return maintenance.delivery_quality(flights, passengers, lines.validated)


def delivery_retry_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines to request again for deliveries whose files differ in length."""
    return maintenance.delivery_retry_plan(delivered.read_flight_rows(spark, tables_dir), delivered.read_passenger_rows(spark, tables_dir))


def check_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which reading of ambiguous dates each delivery's flight times bear out."""
    return maintenance.check_date_order(delivered.read_flight_rows(spark, tables_dir))


def repair_ticket_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices with thousands separators, repaired; also writes a warehouse whose facts have them."""
    accepted = prepare_lines(spark, tables_dir).accepted
    repairs = written(maintenance.repaired_prices(accepted), "repaired-prices")
    load.write_star(resolve_lines(maintenance.with_repaired_prices(accepted, repairs)), new_run_folder(spark, "warehouse"))
    return repairs


def repair_duplicate_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts a rerun wrote twice; also writes the repaired fact table."""
    facts = delivered.read_stored_facts(spark, tables_dir)
    duplicates = written(maintenance.repair_duplicate_facts(facts), "duplicate-facts")
    maintenance.delete_facts(facts, duplicates).write.parquet(new_run_folder(spark, "stored_facts"))
    return duplicates


def load_progress_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each delivery the stored warehouse already holds."""
    accepted = prepare_lines(spark, tables_dir).accepted
    return maintenance.load_progress_by_delivery(accepted, delivered.read_stored_facts(spark, tables_dir))


def adhoc_warehouse_sql(spark: SparkSession, tables_dir: str, sql: str | None = None) -> DataFrame:
    """Run analyst SQL over the loaded star, exposed as temporary views by table name.

    Without ``sql``, runs a sample question: flights and mean delay per
    airline and cabin class.
    """
    star = _star(spark, tables_dir)
    from aerostar.plans.warehouse_sql import register_views

    register_views(star)
    return spark.sql(sql or SAMPLE_SQL)


SAMPLE_SQL = """
SELECT a.airline_name, c.cabin_class, COUNT(*) AS flights, AVG(f.delay_min) AS avg_delay_min
FROM fact_flight f
JOIN dim_airline a ON f.airline_key = a.airline_key
JOIN dim_cabin c ON f.cabin_key = c.cabin_key
GROUP BY a.airline_name, c.cabin_class
"""


# Streams -----------------------------------------------------------------------------------
# Each stream job treats ``tables_dir`` as the landing folder of delivered files, runs until
# every file present has been processed, and returns the table it maintains.


def _stream_paths(spark: SparkSession, tables_dir: str, label: str):
    from aerostar.streaming.deliveries import StreamPaths

    root = new_run_folder(spark, label)
    return StreamPaths(landing=tables_dir, output=f"{root}/tables", checkpoint=f"{root}/checkpoints")


def stream_align_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned staging table kept current by a stream over landed deliveries."""
    from aerostar.streaming import deliveries

    paths = _stream_paths(spark, tables_dir, "stream-align")
    deliveries.run_align_stream(spark, paths)
    return deliveries.read_deliveries(spark, paths, "aligned").select(*staging.ALIGNED_COLUMNS)


def stream_load_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with natural values appended by a stream over landed deliveries."""
    from aerostar.streaming import deliveries

    paths = _stream_paths(spark, tables_dir, "stream-load")
    deliveries.run_load_stream(spark, paths)
    return deliveries.read_deliveries(spark, paths, "facts").select(*RESOLVED_COLUMNS)


def stream_passenger_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger dimension upserted by a stream over landed deliveries."""
    from aerostar.streaming import deliveries

    paths = _stream_paths(spark, tables_dir, "stream-passengers")
    deliveries.run_load_stream(spark, paths)
    return deliveries.read_members(spark, paths, PASSENGER.table).select(*PASSENGER.stored_columns)


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flight lines per cleaned status, counted as deliveries land."""
    from aerostar.streaming import deliveries

    paths = _stream_paths(spark, tables_dir, "stream-status")
    deliveries.run_status_counts(spark, paths)
    return deliveries.status_counts(spark, paths)


def stream_hourly_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per booking hour with a three-day watermark."""
    from aerostar.streaming import deliveries

    paths = _stream_paths(spark, tables_dir, "stream-hourly")
    deliveries.run_hourly_bookings(spark, paths)
    return deliveries.hourly_bookings(spark, paths)


def stream_late_line_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per flight line received more than thirty days after departure."""
    from aerostar.streaming import deliveries

    paths = _stream_paths(spark, tables_dir, "stream-late")
    deliveries.run_late_alerts(spark, paths)
    return deliveries.late_alerts(spark, paths)


# Models -----------------------------------------------------------------------------------


def predict_cancellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of cancellation for held-out lines, learned from pre-departure attributes."""
    from aerostar.plans import models

    return models.predict_cancellation(prepare_lines(spark, tables_dir, fields=models.FIELDS).accepted)


def predict_delay_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes for held-out delayed lines, learned from pre-departure attributes."""
    from aerostar.plans import models

    return models.predict_delay_minutes(prepare_lines(spark, tables_dir, fields=models.FIELDS).accepted)


def passenger_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers clustered by travel behaviour into a few segments."""
    from aerostar.plans import models

    return models.passenger_segments(_line_star(spark, tables_dir, "dim_passenger", "dim_cabin", "booking_datetime", "departure_datetime", "ticket_price_usd_est"))


def jdbc_round_trip(spark: SparkSession, tables_dir: str, url: str | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Write the loaded star tables to a database in batches and read them back.

    Without ``url``, uses an in-memory Derby database that lives inside this
    Spark process (no server, no port), which suits a local check.
    """
    import uuid

    from aerostar.sources.jdbc import round_trip

    star = _star(spark, tables_dir)
    url = url or f"jdbc:derby:memory:aerostar_{uuid.uuid4().hex[:8]};create=true"
    properties = properties or {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    tables = {spec.table: (star.dim(spec.table), spec.key) for spec in SIMPLE_DIMS}
    tables["fact_flight"] = (star.fact, "fact_key")
    return round_trip(tables, url, properties)
