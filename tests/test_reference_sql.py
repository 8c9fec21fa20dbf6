"""Jobs compared with their DuckDB reference SQL on the smallest delivered tables."""

import math

import duckdb
import pytest

from aerostar import jobs
from aerostar.plans.reference_sql import reference_sql

TABLES = ["flight_rows", "passenger_rows", "airline_members", "passenger_members", "stored_facts"]


def _norm(rows):
    def v(x):
        if isinstance(x, float):
            return round(x, 6) if not math.isnan(x) else "nan"
        return x

    return sorted((tuple(v(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, duck, small_dir, name):
    expected = duck.execute(reference_sql()[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, small_dir).collect()]
    assert _norm(got) == _norm(expected)
