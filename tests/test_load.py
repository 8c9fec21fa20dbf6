"""Loads into a stored warehouse: repeated, stopped and resumed ones, and a delivery taken out."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from aerostar.plans import load
from aerostar.plans.lines import lines_from_frames
from aerostar.plans.star import SIMPLE_DIMS, read_star
from aerostar.plans.withdrawal import most_rejected_delivery, withdraw_delivery
from tests.test_golden import FLIGHT_SCHEMA, FLIGHTS, PASSENGER_SCHEMA, PASSENGERS

NO_FACTS = "fact_key bigint, record_id bigint, batch_id bigint"


@pytest.fixture(scope="module")
def lines(spark):
    """Three made-up deliveries; the second arrived first, and the third repeats records as corrections."""
    flights, passengers = [], []
    for batch, day in ((1, 5), (2, 3), (3, 9)):
        for k, (flight, passenger) in enumerate(zip(FLIGHTS, PASSENGERS), 1):
            record = str(k if batch == 3 else 10 * batch + k)
            key = (batch, k, dt.datetime(2026, 1, day))
            flights.append((*key, record if (batch, k) != (2, 6) else "x", *flight[1:]))
            passengers.append((*key, f"{passenger[0]}{batch if k == 2 else ''}", *passenger[1:]))
    flights.append((3, 7, dt.datetime(2026, 1, 9), *FLIGHTS[0]))  # a record twice in one delivery
    return lines_from_frames(spark.createDataFrame(flights, FLIGHT_SCHEMA), spark.createDataFrame(passengers, PASSENGER_SCHEMA))


def _folder():
    return tempfile.mkdtemp(prefix="run-warehouse-", dir="/tmp")


def _tables(spark, folder):
    star = read_star(spark, folder)
    tables = {spec.table: {tuple(r) for r in star.dim(spec.table).collect()} for spec in SIMPLE_DIMS}
    return tables | {"fact_flight": sorted(map(tuple, load.stored_facts(spark, folder).collect()), key=str)}


@pytest.mark.parametrize("choose", [load.not_yet_stored, load.every_line, load.first_line_per_record])
def test_a_stopped_load_ends_like_an_uninterrupted_one(spark, lines, choose):
    nothing = spark.createDataFrame([], NO_FACTS)
    whole, stopped = _folder(), _folder()
    load.load_into_warehouse(lines, whole, {}, nothing, choose)
    expected = _tables(spark, whole)
    assert len(expected["fact_flight"]) == {load.first_line_per_record: 17}.get(choose, 18)
    # What a load leaves that stopped among its facts: its record, all members, every other fact.
    for name in ("loads/1/deliveries", "loads/1/largest_keys", *(spec.table for spec in SIMPLE_DIMS)):
        spark.read.parquet(f"{whole}/{name}").write.parquet(f"{stopped}/{name}")
    load.stored_facts(spark, whole).where("fact_key % 2 = 0").write.parquet(f"{stopped}/fact_flight")
    load.load_into_warehouse(lines, stopped, {}, nothing, choose)
    assert _tables(spark, stopped) == expected
    if choose is not load.every_line:
        assert load.load_into_warehouse(lines, whole, {}, nothing, choose).count() == 0
        assert _tables(spark, whole) == expected


def test_lines_are_stored_as_often_as_they_have_facts(spark, lines):
    stored = spark.createDataFrame([(70, 1, 3), (71, 11, 1)], NO_FACTS)
    members = {"dim_airline": spark.createDataFrame([(40, "ib", "OLD NAME")], "airline_key bigint, airline_code string, airline_name string")}
    added = load.load_into_warehouse(lines, _folder(), members, stored).collect()
    assert sorted(r["fact_key"] for r in added) == list(range(72, 88))
    assert [r["line_no"] for r in added if (r["batch_id"], r["record_id"]) == (3, 1)] == [7]
    assert {(r["airline_key"], r["airline_code"], r["airline_name"]) for r in added if r["flight_number"] == "IB101"} == {(40, "ib", "OLD NAME")}


def test_full_load_reports_what_breaks_the_declared_rules(spark, lines):
    nameless = F.when(F.col("airline_code") != "AX", F.col("airline_name"))
    damaged = lines.validated.withColumn("airline_name", nameless).withColumn("seat", F.when(F.col("line_no") == 1, F.lit("x" * 11)).otherwise(F.col("seat")))
    folder = _folder()
    load.load_warehouse(type(lines)(lines.flights, lines.passengers, damaged), folder)
    broken = spark.read.parquet(f"{folder}/load_checks").where("violations > 0")
    assert {tuple(r) for r in broken.collect()} == {("dim_airline", "airline_name", "required", 1), ("fact_flight", "seat", "width", 3)}
    audit = {r["item"]: r["count"] for r in spark.read.parquet(f"{folder}/load_audit").collect()}
    assert (audit["flight_lines"], audit["passenger_lines"], audit["rejected_lines"], audit["fact_flight"], audit["dim_airline"]) == (19, 18, 1, 18, 3)


def test_broken_keys_stop_a_load(spark, lines):
    folder = _folder()
    load.load_warehouse(lines, folder)
    star = read_star(spark, folder)
    star.fact = star.fact.withColumn("airline_key", F.lit(99).cast("bigint"))
    with pytest.raises(load.LoadCheckError, match="airline_key"):
        load.assert_star_valid(star)


def test_withdrawn_delivery_leaves_what_a_load_without_it_gives(spark, lines):
    whole, corrected, without = _folder(), f"{_folder()}/a", _folder()
    load.load_warehouse(lines, whole)
    assert most_rejected_delivery(lines.validated) == 2
    changes = {tuple(r)[1:] for r in withdraw_delivery(lines.accepted, whole, corrected, 2).collect()}
    assert changes == {("P22", "deleted", "F", 29, None)}
    rest = type(lines)(lines.flights, lines.passengers, lines.validated.where("batch_id != 2"))
    load.load_warehouse(rest, without)
    got, expected = _tables(spark, corrected), _tables(spark, without)
    for spec in SIMPLE_DIMS:  # equal but for the keys
        assert {r[1:] for r in got[spec.table]} == {r[1:] for r in expected[spec.table]}
    assert len(got["fact_flight"]) == 13 and set(got["fact_flight"]) < set(_tables(spark, whole)["fact_flight"])
    again = f"{_folder()}/a"
    assert withdraw_delivery(lines.accepted, corrected, again, 2).count() == 0 and _tables(spark, again) == got
