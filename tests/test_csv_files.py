"""CSV files made up for the test: quoted line breaks, other column orders, both line ends, blank lines."""

import datetime as dt
import os

from aerostar.sources.csv_files import read_lines, read_whole_files

COLUMNS = ["record_id", "airline_name", "seat"]
FILES = [
    (1, 'record_id,airline_name,seat\n1,"Air ""One"", Ltd",1A\r\n \t\r\n2,"two\nlines",\n3'),
    (2, '﻿ seat , record_id,other\r\n9C,4,x,more\r\n,5,\r\n'),
    (2, '﻿ seat , record_id,other\r\n9C,4,x,more\r\n,5,\r\n'),
    (3, None), (4, ""), (5, "record_id,seat"), (6, 'record_id,seat\n"",""\n"7","""q"""\n'),
]
EXPECTED = {
    (1, 1, "1", 'Air "One", Ltd', "1A"), (1, 2, "2", "two\nlines", ""), (1, 3, "3", None, None),
    (2, 1, "4", None, "9C"), (2, 2, "5", None, ""), (6, 1, "", None, ""), (6, 2, "7", None, '"q"')}


def test_lines_are_numbered_and_found_by_name(spark):
    files = spark.createDataFrame([(b, dt.datetime(2025, 1, 1), text) for b, text in FILES], "batch_id long, received_at timestamp_ntz, text string")
    for partitions in (1, 5):
        got = read_lines(files.repartition(partitions), "text", ",", COLUMNS)
        assert {tuple(r) for r in got.select("batch_id", "line_no", *COLUMNS).collect()} == EXPECTED


def test_semicolons_and_whole_files(spark, tmp_path):
    for name in ("b", "a"):
        with open(os.path.join(tmp_path, f"{name}.csv"), "w", encoding="utf-8") as out:
            out.write(f'record_id;seat\n{name};"1;2"\n')
    files = read_whole_files(spark, str(tmp_path)).withColumnRenamed("file", "batch_id")
    assert {tuple(r) for r in read_lines(files, "text", ";", ["record_id", "seat"]).select("line_no", "record_id", "seat").collect()} == {
        (1, "a", "1;2"), (1, "b", "1;2")}
