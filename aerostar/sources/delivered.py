"""Readers for delivered line tables and for state stored by earlier loads.

Tables live as Parquet datasets named after the table inside one folder.
Only the columns a job needs are selected, so the scan reads no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_ROWS = "flight_rows"
PASSENGER_ROWS = "passenger_rows"
AIRLINE_MEMBERS = "airline_members"
PASSENGER_MEMBERS = "passenger_members"
STORED_FACTS = "stored_facts"
CSV_DELIVERIES = "csv_deliveries"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLIGHT_ROWS)


def read_passenger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PASSENGER_ROWS)


def read_airline_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, AIRLINE_MEMBERS)


def read_passenger_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PASSENGER_MEMBERS)


def read_stored_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORED_FACTS)


def read_csv_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CSV_DELIVERIES)
