"""Declared schemas of the eleven star tables and their creation.

Each column carries its type, whether a value is required and, for text, its
declared width (as column metadata). Parquet does not enforce widths or
NOT NULL, so the load checks them as jobs before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# (column, type, required, width) per table, in stored column order.
STAR_TABLES: dict[str, list[tuple[str, str, bool, int | None]]] = {
    "dim_airline": [("airline_key", "bigint", True, None), ("airline_code", "string", True, 5),
                    ("airline_name", "string", True, 100)],
    "dim_airport": [("airport_key", "bigint", True, None), ("airport_code", "string", True, 5)],
    "dim_passenger": [("passenger_key", "bigint", True, None), ("passenger_id", "string", True, 50),
                      ("gender", "string", False, 2), ("age", "int", False, None),
                      ("nationality", "string", False, 5)],
    "dim_date": [("date_key", "bigint", True, None), ("calendar_date", "date", True, None),
                 ("year", "int", False, None), ("month", "int", False, None),
                 ("day", "int", False, None), ("quarter", "int", False, None)],
    "dim_channel": [("channel_key", "bigint", True, None), ("sales_channel", "string", True, 50)],
    "dim_payment": [("payment_key", "bigint", True, None), ("payment_method", "string", True, 50)],
    "dim_status": [("status_key", "bigint", True, None), ("status", "string", True, 20)],
    "dim_aircraft": [("aircraft_key", "bigint", True, None), ("aircraft_type", "string", True, 20)],
    "dim_cabin": [("cabin_key", "bigint", True, None), ("cabin_class", "string", True, 30)],
    "dim_currency": [("currency_key", "bigint", True, None), ("currency", "string", True, 5)],
    "fact_flight": [
        ("fact_key", "bigint", True, None), ("record_id", "bigint", True, None),
        ("flight_number", "string", False, 20), ("seat", "string", False, 10),
        ("airline_key", "bigint", False, None), ("origin_airport_key", "bigint", False, None),
        ("destination_airport_key", "bigint", False, None), ("passenger_key", "bigint", False, None),
        ("departure_date_key", "bigint", False, None), ("arrival_date_key", "bigint", False, None),
        ("booking_date_key", "bigint", False, None), ("channel_key", "bigint", False, None),
        ("payment_key", "bigint", False, None), ("status_key", "bigint", False, None),
        ("aircraft_key", "bigint", False, None), ("cabin_key", "bigint", False, None),
        ("currency_key", "bigint", False, None), ("duration_min", "double", False, None),
        ("delay_min", "double", False, None), ("ticket_price", "double", False, None),
        ("price_usd", "double", False, None), ("bags_total", "int", False, None),
        ("bags_checked", "int", False, None),
    ],
}

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}


def table_schema(table: str) -> T.StructType:
    """The declared StructType of a star table; widths travel as column metadata."""
    fields = []
    for name, dtype, required, width in STAR_TABLES[table]:
        meta = {"width": width} if width else {}
        # Written files stay nullable so a required-value violation is reported
        # by the checks rather than failing inside a writer task.
        fields.append(T.StructField(name, _TYPES[dtype], True, {**meta, "required": required}))
    return T.StructType(fields)


def create_star_schema(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Create every star table that does not exist yet as an empty Parquet table.

    Existing tables are left as they are (write mode ``ignore``). Returns one
    row per declared column, read back from the stored schemas.
    """
    rows = []
    for table in STAR_TABLES:
        path = f"{warehouse_dir.rstrip('/')}/{table}"
        spark.createDataFrame([], table_schema(table)).write.mode("ignore").parquet(path)
        stored = spark.read.parquet(path).schema
        declared = {name: (required, width) for name, _, required, width in STAR_TABLES[table]}
        for position, field in enumerate(stored.fields, start=1):
            required, width = declared.get(field.name, (False, None))
            rows.append((table, position, field.name, field.dataType.simpleString(), width, required))
    return spark.createDataFrame(
        rows,
        "table_name string, position int, column_name string, data_type string, width int, required boolean",
    )
