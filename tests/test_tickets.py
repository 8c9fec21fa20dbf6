"""Corrections, histories and figures over time, on made-up deliveries small enough to work out by hand."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from aerostar.plans import tickets
from aerostar.plans.lines import lines_from_frames
from tests.test_golden import FLIGHT_SCHEMA, PASSENGER_SCHEMA

DAY = dt.date
TIMES = {1: dt.datetime(2025, 1, 10), 2: dt.datetime(2025, 1, 20), 3: dt.datetime(2025, 4, 2)}
#: batch, line, record, departure, arrival, status, passenger, gender, age, nationality, booking, price
LINES = [
    (1, 1, 1, "01/02/2025 10:00", "01/02/2025 12:00", "ON_TIME", "p1", "M", "30", "GT", "05/01/2025 10:00", "12,345"),
    (1, 2, 2, "01/02/2025 11:00", "01/02/2025 13:00", None, "P1 ", "M", "31", " gt", "06/01/2025 10:00", "77,60"),
    (1, 3, 3, "01/02/2025 12:00", "01/02/2025 14:00", "ON_TIME", "P1", "M", "31", "GT", "06/01/2025 10:00", "1.234,50"),
    (1, 4, 4, "01/03/2025 12:00", "01/03/2025 14:00", "ON_TIME", "P2", None, None, None, "06/12/2024 10:00", "1234,50"),
    (2, 1, 1, "01/02/2025 10:00", None, "Cancelled", "P1", "M", "40", "GT", "07/03/2025 10:00", "0,123"),
    (2, 2, 5, "01/03/2025 13:59", "01/03/2025 15:00", "ON_TIME", "P2", None, None, None, "06/12/2024 10:00", "1,234,567.8"),
    (3, 1, 4, "01/02/2025 12:00", "01/02/2025 14:00", "DELAYED", "P1", "M", "31", "GT", "07/03/2025 10:00", "12.34"),
    (3, 2, 6, None, None, "ON_TIME", None, None, None, None, None, None),
]


def _lines(spark, rows=LINES):
    flights = [(b, n, TIMES[b], str(record), "AA", "A", "1", "X", "Y", departs, arrives, None, status, None, None, None, None)
               for b, n, record, departs, arrives, status, *_ in rows]
    passengers = [(b, n, TIMES[b], pid, gender, age, nation, booked, None, None, price, "USD", None, None, None)
                  for b, n, *_, pid, gender, age, nation, booked, price in rows]
    return lines_from_frames(spark.createDataFrame(flights, FLIGHT_SCHEMA), spark.createDataFrame(passengers, PASSENGER_SCHEMA))


@pytest.fixture(scope="module")
def accepted(spark):
    return _lines(spark).accepted


def _set(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_corrections_replace_earlier_lines_in_any_order_of_merging(spark, accepted):
    whole = _set(tickets.merge_into_tickets(accepted, tempfile.mkdtemp(prefix="run-", dir="/tmp")), *tickets.TICKET_COLUMNS)
    short = {(*r[:3], r[tickets.TICKET_COLUMNS.index("status")], *r[-2:]) for r in whole}
    assert short == {(1, 2, 1, "Cancelled", 2, "ON_TIME"), (2, 1, 2, None, 1, None), (3, 1, 3, "ON_TIME", 1, "ON_TIME"),
                     (4, 3, 1, "DELAYED", 2, "ON_TIME"), (5, 2, 2, "ON_TIME", 1, "ON_TIME"), (6, 3, 2, "ON_TIME", 1, "ON_TIME")}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for batch in (3, 1, 2, 1):  # out of order, and one of them again
        merged = tickets.merge_into_tickets(accepted.where(F.col("batch_id") == batch), folder)
    assert _set(merged, *tickets.TICKET_COLUMNS) == whole


def test_passenger_versions(accepted):
    p1 = ("M", 31, "GT")
    assert _set(tickets.passenger_history(accepted)) == {
        ("P1", 1, 1, TIMES[1], TIMES[2], *p1), ("P1", 2, 2, TIMES[2], TIMES[3], "M", 40, "GT"), ("P1", 3, 3, TIMES[3], None, *p1),
        ("P2", 1, 1, TIMES[1], None, None, None, None)}


def test_cohorts(accepted):
    assert _set(tickets.passenger_retention(accepted)) == {
        (DAY(2025, 1, 1), 0, 1, 1.0), (DAY(2025, 1, 1), 2, 1, 1.0), (DAY(2024, 12, 1), 0, 1, 1.0)}


def test_overlaps_equal_comparing_all_pairs(spark, accepted):
    latest = tickets.latest_tickets(tickets.as_tickets(accepted))
    # Tickets 3 and 4 end as the same flight of P1; both touch 2, and 1 was cancelled.
    assert _set(tickets.overlapping_tickets(latest), "record_id", "overlaps") == {(2, 2), (3, 2), (4, 2)}
    rng = random.Random(4)
    start = dt.datetime(2025, 1, 1)
    departures = [start + dt.timedelta(hours=rng.randint(0, 90)) for _ in range(90)]
    flights = [(k, rng.choice("ab"), at, at + dt.timedelta(hours=rng.randint(-1, 20)), None) for k, at in enumerate(departures)]
    got = _set(tickets.overlapping_tickets(spark.createDataFrame(
        flights, "record_id long, passenger_id string, departure_datetime timestamp_ntz, arrival_datetime timestamp_ntz, status string")), "record_id", "overlaps")
    flown = [f for f in flights if f[2] < f[3]]
    counts = {x[0]: sum(x is not y and x[1] == y[1] and x[2] < y[3] and y[2] < x[3] for y in flown) for x in flown}
    assert got == {(k, n) for k, n in counts.items() if n}


def test_figures_as_known(accepted):
    month = lambda k: DAY(2025, k, 1)
    assert _set(tickets.monthly_figures_as_known(accepted)) == {
        *((month(k), month(2), 3, 1) for k in (1, 2, 3)), *((month(k), month(3), 2, 0) for k in (1, 2, 3)),
        (month(4), month(2), 4, 1), (month(4), month(3), 1, 0)}
