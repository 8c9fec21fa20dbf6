from datetime import datetime

from pyspark.sql import functions as F

from aerostar.functions import (
    clean_upper,
    parse_day_first,
    parse_decimal,
    parse_decimal_comma,
    parse_documented,
    parse_int,
    parse_truncated_int,
    recode_gender,
    strip_edges,
)


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("x")).first()["x"]


def test_upper_strips_tabs_and_no_break_spaces(spark):
    assert _one(spark, clean_upper, "\tjfk ") == "JFK"


def test_missing_tokens_become_null(spark):
    for token in ["", "NA", " N/A ", "None", "NULL", "nan", "-1.#QNAN"]:
        assert _one(spark, clean_upper, token) is None


def test_gender_codes(spark):
    assert _one(spark, recode_gender, " femenino ") == "F"
    assert _one(spark, recode_gender, "NoBinario") == "X"
    assert _one(spark, recode_gender, "otro") == "OTRO"
    assert _one(spark, recode_gender, None) is None


def test_decimal_text(spark):
    assert _one(spark, parse_decimal, "1e3") == 1000.0
    assert _one(spark, parse_decimal, " 3 ") == 3.0
    for bad in ["abc", "nan", "5f", "inf", "1.2.3"]:
        assert _one(spark, parse_decimal, bad) is None


def test_decimal_comma(spark):
    assert _one(spark, parse_decimal_comma, "77,60") == 77.6
    assert _one(spark, parse_decimal_comma, "1,234") == 1.234
    assert _one(spark, parse_decimal_comma, "1.234,50") is None


def test_ages_truncate_toward_zero(spark):
    assert _one(spark, parse_truncated_int, "34.0") == 34
    assert _one(spark, parse_truncated_int, "34.9") == 34
    assert _one(spark, parse_truncated_int, "abc") is None


def test_whole_numbers_only(spark):
    assert _one(spark, parse_int, " 2 ") == 2
    assert _one(spark, parse_int, "2.0") is None


def test_documented_layouts(spark):
    assert _one(spark, parse_documented, "03-04-2025 02:30 PM") == datetime(2025, 3, 4, 14, 30)
    assert _one(spark, parse_documented, "03/04/2025 14:30") == datetime(2025, 4, 3, 14, 30)
    assert _one(spark, parse_documented, "03-25-2025 12:05 AM") == datetime(2025, 3, 25, 0, 5)
    assert _one(spark, parse_documented, "3/4/2025 9:05") == datetime(2025, 4, 3, 9, 5)
    for bad in ["31/02/2025 10:00", "None", "", "not a date", "25/03/2025 24:00", "03-04-2025 00:30 AM"]:
        assert _one(spark, parse_documented, bad) is None


def test_day_first_layouts(spark):
    assert _one(spark, parse_day_first, "03-04-2025 02:30 PM") == datetime(2025, 4, 3, 14, 30)
    assert _one(spark, parse_day_first, "03-25-2025 12:05 AM") == datetime(2025, 3, 25, 0, 5)
    assert _one(spark, parse_day_first, "03/04/2025 14:30") == datetime(2025, 4, 3, 14, 30)
    assert _one(spark, parse_day_first, "31/02/2025 10:00") is None


def test_a_number_beyond_doubles_is_null(spark):
    from pyspark.sql import functions as F

    from aerostar.functions.numbers import parse_decimal

    rows = spark.createDataFrame([("1e999",), ("-1e999",), ("1e25",)], "x string").select(parse_decimal(F.col("x")).alias("x")).collect()
    assert [r["x"] for r in rows] == [None, None, 1e25]


def test_staging_compiles_to_methods_that_the_jvm_compiles(spark):
    """Methods of over 8000 bytes are interpreted; the cleaning of all fields must be split below that."""
    from aerostar.plans import staging

    fields = ", ".join(f"{name} string" for name in staging.FLIGHT_FIELDS)
    rows = spark.createDataFrame([], f"batch_id long, line_no int, received_at timestamp, {fields}")
    staging.stage_flight_lines(rows)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_edges_of_every_kind_are_stripped(spark):
    for text, stripped in [("é ", "é"), ("\u3000a b\x1f", "a b"), ("-", "-"), ("a\u00a0", "a"), (" \t", "")]:
        assert _one(spark, strip_edges, text) == stripped


def test_clock_hours_of_the_dash_layout(spark):
    assert _one(spark, parse_documented, "12-31-2025 12:59 pM") == datetime(2025, 12, 31, 12, 59)
    assert _one(spark, parse_documented, "1-2-2025 3:04 pm") == datetime(2025, 1, 2, 15, 4)
    for bad in ["1-2-2025 13:04 PM", "1-2-2025 11:60 AM", "2025-01-02 03:04:00"]:
        assert _one(spark, parse_documented, bad) is None


def test_lines_are_checked_in_full_but_stored_with_the_fields_in_use(spark):
    """Made-up lines: the seat of the second is wider than declared, and the first was delivered twice."""
    from aerostar.plans import staging
    from aerostar.plans.lines import lines_from_frames

    names = [*staging.LINE_KEY, "received_at", *staging.FLIGHT_FIELDS]
    line = {f: None for f in names} | {"batch_id": 1, "line_no": 1, "received_at": datetime(2025, 1, 1), "record_id": "7", "status": " ON_TIME "}
    rows = [line, line, line | {"line_no": 2, "seat": "12345678901"}]
    schema = "batch_id long, line_no int, received_at timestamp, " + ", ".join(f"{f} string" for f in staging.FLIGHT_FIELDS)
    flights = spark.createDataFrame([tuple(r[f] for f in names) for r in rows], schema)
    passengers = spark.createDataFrame([], "batch_id long, line_no int, received_at timestamp, " + ", ".join(f"{f} string" for f in staging.PASSENGER_FIELDS))
    lines = lines_from_frames(flights, passengers, fields=["status"]).validated
    assert set(lines.columns) == {"batch_id", "line_no", "received_at", "line_order", "reason", "status"}
    assert sorted((r["line_no"], r["status"], r["reason"]) for r in lines.collect()) == [(1, "ON_TIME", None), (2, "ON_TIME", "too_long")]


def test_copies_of_lines_are_dropped_without_aggregating_rows(spark, small_dir):
    """Sorting whole rows to aggregate them took most of the time of large deliveries."""
    from aerostar.plans import staging

    rows = spark.read.parquet(f"{small_dir}/flight_rows.parquet")
    lines = staging.distinct_lines(rows.union(rows))
    assert lines.count() == rows.select("batch_id", "line_no").distinct().count()
    assert "SortAggregate" not in lines._jdf.queryExecution().executedPlan().toString()
