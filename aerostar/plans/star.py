"""The flight star schema: ten dimensions and one fact table.

One resolver serves every load mode. Given the accepted lines and any stored members, it

1. finds each dimension's candidate members with the place of their first line (a hashed
   minimum per match key, in one pass for all dimensions);
2. keeps the candidates no stored member matches (a left anti join), numbers them after the
   largest stored key (distributed dense numbering) and fetches the values of their first lines;
3. numbers the facts in delivery order after the largest stored fact key;
4. looks every line's values up in stored and new members. Members are stored as tables, so
   Spark knows their size and chooses how to join; skewed keys are split by adaptive execution.

Airports are one dimension for two roles and dates one for three: members
are numbered first by role, then by first line.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.functions import calendar_attributes, match_key
from aerostar.operators.dimensions import MATCH, lookup
from aerostar.operators.numbering import assign_dense_keys, assign_dense_keys_grouped
from aerostar.session import new_run_folder, written


@dataclass(frozen=True)
class DimSpec:
    """A dimension whose members come from one line column."""

    table: str
    key: str
    natural: str
    source: str
    attributes: tuple[tuple[str, str], ...] = ()  # (stored column, line column)
    fact_key: str = ""

    @property
    def stored_columns(self) -> list[str]:
        return [self.key, self.natural, *[a for a, _ in self.attributes]]


@dataclass(frozen=True)
class RoleDimSpec:
    """A dimension shared by several line columns (roles), numbered role by role."""

    table: str
    key: str
    natural: str
    roles: tuple[tuple[str, str], ...]  # (line column, fact key column), in numbering order
    kind: str  # "code" or "date"

    @property
    def stored_columns(self) -> list[str]:
        extra = ["year", "month", "day", "quarter"] if self.kind == "date" else []
        return [self.key, self.natural, *extra]


AIRLINE = DimSpec("dim_airline", "airline_key", "airline_code", "airline_code",
                  (("airline_name", "airline_name"),), "airline_key")
PASSENGER = DimSpec("dim_passenger", "passenger_key", "passenger_id", "passenger_id",
                    (("gender", "passenger_gender"), ("age", "passenger_age"),
                     ("nationality", "passenger_nationality")), "passenger_key")
CHANNEL = DimSpec("dim_channel", "channel_key", "sales_channel", "sales_channel", (), "channel_key")
PAYMENT = DimSpec("dim_payment", "payment_key", "payment_method", "payment_method", (), "payment_key")
STATUS = DimSpec("dim_status", "status_key", "status", "status", (), "status_key")
AIRCRAFT = DimSpec("dim_aircraft", "aircraft_key", "aircraft_type", "aircraft_type", (), "aircraft_key")
CABIN = DimSpec("dim_cabin", "cabin_key", "cabin_class", "cabin_class", (), "cabin_key")
CURRENCY = DimSpec("dim_currency", "currency_key", "currency", "currency", (), "currency_key")
AIRPORT = RoleDimSpec("dim_airport", "airport_key", "airport_code",
                      (("origin_airport", "origin_airport_key"),
                       ("destination_airport", "destination_airport_key")), "code")
DATE = RoleDimSpec("dim_date", "date_key", "calendar_date",
                   (("departure_datetime", "departure_date_key"),
                    ("arrival_datetime", "arrival_date_key"),
                    ("booking_datetime", "booking_date_key")), "date")

SIMPLE_DIMS = (AIRLINE, AIRPORT, PASSENGER, DATE, CHANNEL, PAYMENT, STATUS, AIRCRAFT, CABIN, CURRENCY)
KEYS = {d.table: d.key for d in SIMPLE_DIMS}

FACT_COLUMNS = [
    "fact_key", "record_id", "flight_number", "seat",
    "airline_key", "origin_airport_key", "destination_airport_key", "passenger_key",
    "departure_date_key", "arrival_date_key", "booking_date_key", "channel_key",
    "payment_key", "status_key", "aircraft_key", "cabin_key", "currency_key",
    "duration_min", "delay_min", "ticket_price", "price_usd", "bags_total", "bags_checked",
]
FOREIGN_KEYS = {
    "airline_key": "dim_airline",
    "origin_airport_key": "dim_airport",
    "destination_airport_key": "dim_airport",
    "passenger_key": "dim_passenger",
    "departure_date_key": "dim_date",
    "arrival_date_key": "dim_date",
    "booking_date_key": "dim_date",
    "channel_key": "dim_channel",
    "payment_key": "dim_payment",
    "status_key": "dim_status",
    "aircraft_key": "dim_aircraft",
    "cabin_key": "dim_cabin",
    "currency_key": "dim_currency",
}
RESOLVED_COLUMNS = [
    "fact_key", "record_id", "batch_id", "line_no", "airline_code", "airline_name",
    "origin_airport", "destination_airport", "passenger_id", "departure_date",
    "arrival_date", "booking_date", "sales_channel", "payment_method", "status",
    "aircraft_type", "cabin_class", "currency", "flight_number", "seat", "duration_min",
    "delay_min", "ticket_price", "price_usd", "bags_total", "bags_checked",
]


@dataclass
class Member:
    """A built dimension: its stored columns, plus the match key, and its number of new members."""

    spec: DimSpec | RoleDimSpec
    df: DataFrame
    new_rows: int = 0
    new: DataFrame | None = None

    @property
    def added(self) -> DataFrame:
        """Members created by this build (all of them when nothing was stored)."""
        return (self.new if self.new is not None else self.df).select(*self.spec.stored_columns)

    @property
    def table(self) -> DataFrame:
        return self.df.select(*self.spec.stored_columns)


@dataclass
class Star:
    """Built or stored star tables; ``resolved`` also holds natural values per fact."""

    fact: DataFrame
    dims: dict[str, Member]
    resolved: DataFrame | None = None
    fact_rows: int = 0
    extras: dict = field(default_factory=dict)

    def dim(self, table: str) -> DataFrame:
        return self.dims[table].table

    def join_dim(self, facts: DataFrame, table: str, fk: str, columns: dict[str, str],
                 how: str = "inner") -> DataFrame:
        """Join a dimension on ``fk`` and add ``columns`` (dimension column -> output name)."""
        right = self.dim(table).select(
            F.col(KEYS[table]).alias("_dk"), *[F.col(s).alias(d) for s, d in columns.items()])
        return facts.join(right, F.col(fk) == F.col("_dk"), how).drop("_dk")


def _date_of(c: Column) -> Column:
    return F.to_date(c)


# New members of all dimensions share one layout, so that they are numbered and
# stored in one pass. ``v_*`` columns carry the stored values; a dimension leaves
# the ones it does not use NULL.
_VALUE_COLUMNS = {
    "v_text": "string",
    "v_date": "date",
    "v_name": "string",
    "v_gender": "string",
    "v_age": "int",
    "v_nationality": "string",
}
_STORED_AS = {"airline_name": "v_name", "gender": "v_gender", "age": "v_age", "nationality": "v_nationality"}
#: Places of one role; the first lines of a later role come after all of an earlier one.
_ROLE = 1 << 59


def _is_date(spec) -> bool:
    return isinstance(spec, RoleDimSpec) and spec.kind == "date"


def _natural_value_column(spec) -> str:
    return "v_date" if _is_date(spec) else "v_text"


def line_match(spec, col: str) -> Column:
    """Match key of a line value for ``spec``; dates match on their ISO text."""
    if _is_date(spec):
        return _date_of(F.col(col)).cast("string")
    return match_key(F.col(col))


def line_columns(spec) -> list[str]:
    """Line columns that name members of a dimension, in numbering order."""
    return [c for c, _ in spec.roles] if isinstance(spec, RoleDimSpec) else [spec.source]


def first_places(lines: DataFrame, specs) -> DataFrame:
    """``dim``, match key and ``place`` (by role and line) of every member that the lines name."""
    named = [F.struct(F.lit(spec.table).alias("dim"), line_match(spec, column).alias(MATCH), (F.col("line_order") + role * _ROLE).alias("place"))
             for spec in specs for role, column in enumerate(line_columns(spec))]
    return (lines.select(F.explode(F.array(*named)).alias("_n")).select("_n.*").where(F.col(MATCH).isNotNull())
            .groupBy("dim", MATCH).agg(F.min("place").alias("place")))


def with_first_values(places: DataFrame, lines: DataFrame, specs) -> DataFrame:
    """Add the values that each member's first line holds, NULLs included."""
    values: dict[str, list[tuple[str, Column]]] = {name: [] for name in _VALUE_COLUMNS}
    for spec in specs:
        if isinstance(spec, RoleDimSpec):  # the match key of a role's value is the value itself
            values[_natural_value_column(spec)].append((spec.table, F.col(MATCH)))
        else:
            values["v_text"].append((spec.table, F.col(spec.source)))
            for stored_col, line_col in spec.attributes:
                values[_STORED_AS[stored_col]].append((spec.table, F.col(line_col)))
    columns = sorted({c for spec in specs if isinstance(spec, DimSpec) for c in (spec.source, *(a for _, a in spec.attributes))})
    if columns:
        places = places.join(lines.select("line_order", *columns), F.col("place") % _ROLE == F.col("line_order"), "left")

    def chosen(name: str, dtype: str) -> Column:
        found = F.lit(None)
        for table, value in values[name]:
            found = F.when(F.col("dim") == table, value).otherwise(found)
        return found.cast(dtype).alias(name)

    kept = [c for c in places.columns if c not in (*columns, "line_order", "place")]
    return places.select(*kept, *(chosen(name, dtype) for name, dtype in _VALUE_COLUMNS.items()))


def _stored_generic(spec, stored: DataFrame) -> DataFrame:
    """Stored members in the shared layout, keeping their keys."""
    natural = F.col(spec.natural)
    match = natural.cast("string") if _is_date(spec) else match_key(natural)
    values = {_natural_value_column(spec): natural}
    if isinstance(spec, DimSpec):
        for stored_col, _ in spec.attributes:
            values[_STORED_AS[stored_col]] = F.col(stored_col)
    return stored.select(
        F.lit(spec.table).alias("dim"), match.alias(MATCH), F.col(spec.key).cast("bigint").alias("_key"),
        *(values.get(name, F.lit(None)).cast(dtype).alias(name) for name, dtype in _VALUE_COLUMNS.items()))


def member_frame(spec, generic: DataFrame) -> DataFrame:
    """Stored columns of one dimension (plus its match key) from the generic layout."""
    cols = [F.col("_key").alias(spec.key), F.col(_natural_value_column(spec)).alias(spec.natural)]
    if isinstance(spec, DimSpec):
        cols += [F.col(_STORED_AS[a]).alias(a) for a, _ in spec.attributes]
    out = generic.where(F.col("dim") == spec.table).select(*cols, MATCH)
    if _is_date(spec):
        out = out.select(spec.key, spec.natural, *calendar_attributes(F.col(spec.natural)), MATCH)
    return out


def build_members(lines: DataFrame, specs=SIMPLE_DIMS, stored: dict[str, DataFrame] | None = None
                  ) -> dict[str, Member]:
    """Stored members plus new first-line members of ``lines`` for every spec.

    New members of all dimensions are found, numbered (each dimension after its largest
    stored key) and stored in one pass.
    """
    stored = stored or {}
    spark = lines.sparkSession
    places = first_places(lines, specs)
    known = {spec.table: _stored_generic(spec, stored[spec.table]) for spec in specs if spec.table in stored}
    starts = {table: int(members.agg(F.max("_key")).first()[0] or 0) for table, members in known.items()}
    for members in known.values():
        places = places.join(members.select("dim", MATCH), ["dim", MATCH], "left_anti")
    keyed, added = assign_dense_keys_grouped(places, "dim", ["place"], "_key", starts)
    new = with_first_values(keyed, lines, specs).select("dim", MATCH, "_key", *_VALUE_COLUMNS)
    folder = new_run_folder(spark, "members")
    new.write.partitionBy("dim").parquet(folder)
    schema = new.drop("dim").schema
    members = {}
    for spec in specs:
        own = spark.read.schema(schema).parquet(f"{folder}/dim={spec.table}") if added.get(spec.table) else spark.createDataFrame([], schema)
        own = own.withColumn("dim", F.lit(spec.table))
        every = known[spec.table].unionByName(own) if spec.table in known else own
        members[spec.table] = Member(spec, member_frame(spec, every), added.get(spec.table, 0), member_frame(spec, own))
    return members


def resolve_lines(
    lines: DataFrame,
    stored: dict[str, DataFrame] | None = None,
    fact_key_start: int = 0,
    naming: DataFrame | None = None,
) -> Star:
    """Build members and number one fact for each of ``lines``; see the module docstring.

    ``lines`` are accepted lines with their ``line_order``. ``stored`` maps dimension
    table names to stored member tables that must be kept as they are. Members come from
    ``naming`` if it is given: all accepted lines, where only some of them become facts.
    """
    members = build_members(naming if naming is not None else lines, SIMPLE_DIMS, stored)
    facts, fact_rows = assign_dense_keys(lines, ["line_order"], "fact_key", fact_key_start)
    for spec in SIMPLE_DIMS:
        member = members[spec.table].df
        if isinstance(spec, RoleDimSpec):
            # A role member's stored value equals the line's cleaned value, so
            # only the key is looked up.
            for col, fk in spec.roles:
                facts = lookup(facts, member, line_match(spec, col), [(spec.key, fk)])
        else:
            take = [(spec.key, spec.fact_key), (spec.natural, f"_m_{spec.natural}")]
            take += [(a, f"_m_{a}") for a, _ in spec.attributes if spec is AIRLINE]
            facts = lookup(facts, member, match_key(F.col(spec.source)), take)
    resolved = facts.select(
        "fact_key", "record_id", "batch_id", "line_no", "received_at",
        F.col("_m_airline_code").alias("airline_code"),
        F.col("_m_airline_name").alias("airline_name"),
        "origin_airport", "destination_airport",
        F.col("_m_passenger_id").alias("passenger_id"),
        _date_of(F.col("departure_datetime")).alias("departure_date"),
        _date_of(F.col("arrival_datetime")).alias("arrival_date"),
        _date_of(F.col("booking_datetime")).alias("booking_date"),
        F.col("_m_sales_channel").alias("sales_channel"),
        F.col("_m_payment_method").alias("payment_method"),
        F.col("_m_status").alias("status"),
        F.col("_m_aircraft_type").alias("aircraft_type"),
        F.col("_m_cabin_class").alias("cabin_class"),
        F.col("_m_currency").alias("currency"),
        "flight_number", "seat", "duration_min", "delay_min", "ticket_price",
        F.col("ticket_price_usd_est").alias("price_usd"),
        "bags_total", "bags_checked",
        *FOREIGN_KEYS.keys(),
    )
    resolved = written(resolved, "facts")
    fact = resolved.select(*FACT_COLUMNS)
    return Star(fact=fact, dims=members, resolved=resolved, fact_rows=fact_rows)


def read_star(spark, warehouse_dir: str) -> Star:
    """Open a written warehouse (``fact_flight`` and the ten dimensions)."""
    dims = {}
    for spec in SIMPLE_DIMS:
        df = spark.read.parquet(f"{warehouse_dir}/{spec.table}")
        natural = F.col(spec.natural)
        m = natural.cast("string") if _is_date(spec) else match_key(natural)
        dims[spec.table] = Member(spec, df.withColumn(MATCH, m))
    fact = spark.read.parquet(f"{warehouse_dir}/fact_flight")
    return Star(fact=fact, dims=dims)
