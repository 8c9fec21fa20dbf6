"""DuckDB SQL that states what the staging, dimension and report jobs return.

The SQL restates the cleaning rules, first-line members and reports over the
delivered tables (registered as views named ``flight_rows`` and
``passenger_rows``) without the Spark code path: members come from window
``row_number``s, and reports aggregate the accepted lines joined to members
on natural keys instead of surrogate keys. Tests compare each job with it.
"""

from __future__ import annotations

from aerostar.functions.text import MISSING_TOKENS, WHITESPACE

_WS = "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _trim(c: str) -> str:
    return f"trim({c}, {_WS})"


def _clean(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {_trim(c)} IN ({_TOKENS}) THEN NULL ELSE {_trim(c)} END)"


def _missing(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {_trim(c)} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _dec(c: str) -> str:
    s = _clean(c)
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def _int(c: str, t: str) -> str:
    s = _clean(c)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS {t}) END)"


_SLASH = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})"
_DASH = "([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) ([AaPp][Mm])"


def _ts(y: str, m: str, d: str, h: str, mi: str) -> str:
    return (f"TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', {y}, {m}, {d}, {h}, {mi}) AS TIMESTAMP)")


def _datetime(c: str, day_first: bool = False) -> str:
    s = _clean(c)

    def g(layout: str, i: int) -> str:
        return f"CAST(regexp_extract({s}, '^{layout}$', {i}) AS INTEGER)"

    h12 = g(_DASH, 4)
    pm = f"upper(regexp_extract({s}, '^{_DASH}$', 6)) = 'PM'"
    h24 = f"(CASE WHEN {h12} BETWEEN 1 AND 12 THEN {h12} % 12 + CASE WHEN {pm} THEN 12 ELSE 0 END END)"
    if day_first:
        slash = f"coalesce({_ts(g(_SLASH, 3), g(_SLASH, 2), g(_SLASH, 1), g(_SLASH, 4), g(_SLASH, 5))}, " \
                f"{_ts(g(_SLASH, 3), g(_SLASH, 1), g(_SLASH, 2), g(_SLASH, 4), g(_SLASH, 5))})"
        dash = f"coalesce({_ts(g(_DASH, 3), g(_DASH, 2), g(_DASH, 1), h24, g(_DASH, 5))}, " \
               f"{_ts(g(_DASH, 3), g(_DASH, 1), g(_DASH, 2), h24, g(_DASH, 5))})"
    else:
        slash = _ts(g(_SLASH, 3), g(_SLASH, 2), g(_SLASH, 1), g(_SLASH, 4), g(_SLASH, 5))
        dash = _ts(g(_DASH, 3), g(_DASH, 1), g(_DASH, 2), h24, g(_DASH, 5))
    return (f"(CASE WHEN regexp_full_match({s}, '{_SLASH}') THEN {slash} "
            f"WHEN regexp_full_match({s}, '{_DASH}') THEN {dash} END)")


def _gender(c: str) -> str:
    u = f"upper({_clean(c)})"
    return (f"(CASE {u} WHEN 'MASCULINO' THEN 'M' WHEN 'FEMENINO' THEN 'F' "
            f"WHEN 'NOBINARIO' THEN 'X' ELSE {u} END)")


_WIDTHS = {
    "airline_code": 5, "airline_name": 100, "origin_airport": 5, "destination_airport": 5,
    "flight_number": 20, "seat": 10, "status": 20, "aircraft_type": 20, "cabin_class": 30,
    "passenger_id": 50, "passenger_gender": 2, "passenger_nationality": 5, "sales_channel": 50,
    "payment_method": 50, "currency": 5,
}


def _lines_ctes(day_first: bool = False) -> str:
    """CTEs: staged flights ``sf``, staged passengers ``sp``, validated ``v``, accepted ``acc``."""
    def dt(c: str) -> str:
        return _datetime(c, day_first)

    too_long = " OR ".join(f"coalesce(length({c}) > {w}, false)" for c, w in _WIDTHS.items())
    bad_number = " OR ".join(
        f"({_clean(c)} IS NOT NULL AND {e} IS NULL)"
        for c, e in [("ticket_price_usd_est", _dec("ticket_price_usd_est")),
                     ("bags_total", _int("bags_total", "INTEGER")),
                     ("bags_checked", _int("bags_checked", "INTEGER"))])
    return f"""
fr AS (SELECT DISTINCT * FROM flight_rows),
pr AS (SELECT DISTINCT * FROM passenger_rows),
sf AS (
  SELECT batch_id, line_no, received_at, record_id AS raw_record_id,
    {_int('record_id', 'BIGINT')} AS record_id,
    {_clean('airline_code')} AS airline_code,
    upper({_clean('airline_name')}) AS airline_name,
    {_missing('flight_number')} AS flight_number,
    upper({_clean('origin_airport')}) AS origin_airport,
    upper({_clean('destination_airport')}) AS destination_airport,
    {dt('departure_datetime')} AS departure_datetime,
    {dt('arrival_datetime')} AS arrival_datetime,
    {_dec('duration_min')} AS duration_min,
    {_clean('status')} AS status,
    {_dec('delay_min')} AS delay_min,
    {_clean('aircraft_type')} AS aircraft_type,
    {_clean('cabin_class')} AS cabin_class,
    {_missing('seat')} AS seat
  FROM fr),
sp AS (
  SELECT batch_id, line_no, received_at,
    {_clean('passenger_id')} AS passenger_id,
    {_gender('passenger_gender')} AS passenger_gender,
    TRY_CAST(trunc({_dec('passenger_age')}) AS INTEGER) AS passenger_age,
    {_missing('passenger_nationality')} AS passenger_nationality,
    {dt('booking_datetime')} AS booking_datetime,
    {_clean('sales_channel')} AS sales_channel,
    {_clean('payment_method')} AS payment_method,
    {_dec("replace(ticket_price, ',', '.')")} AS ticket_price,
    {_clean('currency')} AS currency,
    {_dec('ticket_price_usd_est')} AS ticket_price_usd_est,
    {_int('bags_total', 'INTEGER')} AS bags_total,
    {_int('bags_checked', 'INTEGER')} AS bags_checked,
    ({bad_number}) AS bad_number
  FROM pr),
al AS (
  SELECT coalesce(sf.batch_id, sp.batch_id) AS batch_id, coalesce(sf.line_no, sp.line_no) AS line_no,
    coalesce(sf.received_at, sp.received_at) AS received_at,
    sf.batch_id IS NOT NULL AS has_flight, sp.batch_id IS NOT NULL AS has_passenger,
    sf.* EXCLUDE (batch_id, line_no, received_at), sp.* EXCLUDE (batch_id, line_no, received_at)
  FROM sf FULL OUTER JOIN sp ON sf.batch_id = sp.batch_id AND sf.line_no = sp.line_no),
v AS (
  SELECT *, CASE WHEN NOT has_flight THEN 'no_flight_line'
                 WHEN record_id IS NULL THEN 'bad_record_id'
                 WHEN coalesce(bad_number, false) THEN 'bad_number'
                 WHEN {too_long} THEN 'too_long' END AS reason
  FROM al),
acc AS (SELECT * FROM v WHERE reason IS NULL)"""


def _simple_dim(name: str, key: str, natural: str, source: str, attrs: list[tuple[str, str]]) -> str:
    extra = "".join(f", {src} AS {dst}" for dst, src in attrs)
    extra_out = "".join(f", {dst}" for dst, _ in attrs)
    return f"""
{name}_first AS (
  SELECT upper({source}) AS m, {source} AS {natural}{extra}, received_at, batch_id, line_no,
         row_number() OVER (PARTITION BY upper({source}) ORDER BY received_at, batch_id, line_no) AS rn
  FROM acc WHERE {source} IS NOT NULL),
{name} AS (
  SELECT row_number() OVER (ORDER BY received_at, batch_id, line_no) AS {key}, {natural}{extra_out}, m
  FROM {name}_first WHERE rn = 1)"""


def _role_dim(name: str, key: str, natural: str, values: list[str], date: bool) -> str:
    parts = " UNION ALL ".join(
        f"SELECT {i} AS role, {v} AS val, received_at, batch_id, line_no FROM acc WHERE {v} IS NOT NULL"
        for i, v in enumerate(values))
    attrs = (", year(val)::INTEGER AS year, month(val)::INTEGER AS month, day(val)::INTEGER AS day, "
             "quarter(val)::INTEGER AS quarter") if date else ""
    return f"""
{name}_c AS ({parts}),
{name}_first AS (
  SELECT *, row_number() OVER (PARTITION BY val ORDER BY role, received_at, batch_id, line_no) AS rn
  FROM {name}_c),
{name} AS (
  SELECT row_number() OVER (ORDER BY role, received_at, batch_id, line_no) AS {key}, val AS {natural}{attrs},
         val AS m
  FROM {name}_first WHERE rn = 1)"""


def _dims_ctes() -> str:
    dims = [
        _simple_dim("dim_airline", "airline_key", "airline_code", "airline_code", [("airline_name", "airline_name")]),
        _role_dim("dim_airport", "airport_key", "airport_code", ["origin_airport", "destination_airport"], False),
        _simple_dim("dim_passenger", "passenger_key", "passenger_id", "passenger_id",
                    [("gender", "passenger_gender"), ("age", "passenger_age"), ("nationality", "passenger_nationality")]),
        _role_dim("dim_date", "date_key", "calendar_date",
                  ["CAST(departure_datetime AS DATE)", "CAST(arrival_datetime AS DATE)", "CAST(booking_datetime AS DATE)"],
                  True),
        _simple_dim("dim_channel", "channel_key", "sales_channel", "sales_channel", []),
        _simple_dim("dim_payment", "payment_key", "payment_method", "payment_method", []),
        _simple_dim("dim_status", "status_key", "status", "status", []),
        _simple_dim("dim_aircraft", "aircraft_key", "aircraft_type", "aircraft_type", []),
        _simple_dim("dim_cabin", "cabin_key", "cabin_class", "cabin_class", []),
        _simple_dim("dim_currency", "currency_key", "currency", "currency", []),
    ]
    return ",".join(dims)


def _with(body: str, day_first: bool = False, dims: bool = True) -> str:
    ctes = _lines_ctes(day_first) + ("," + _dims_ctes() if dims else "")
    return f"WITH {ctes}\n{body}"


# Accepted lines with the stored member values they map to (joined on natural keys).
_LINES_WITH_MEMBERS = """
lm AS (
  SELECT acc.*, al.airline_name AS m_airline_name, ps.gender AS m_gender, ps.nationality AS m_nationality,
         st.status AS m_status, ch.sales_channel AS m_channel, pm.payment_method AS m_payment,
         ac.aircraft_type AS m_aircraft, cb.cabin_class AS m_cabin, cu.currency AS m_currency
  FROM acc
  LEFT JOIN dim_airline al ON al.m = upper(acc.airline_code)
  LEFT JOIN dim_passenger ps ON ps.m = upper(acc.passenger_id)
  LEFT JOIN dim_status st ON st.m = upper(acc.status)
  LEFT JOIN dim_channel ch ON ch.m = upper(acc.sales_channel)
  LEFT JOIN dim_payment pm ON pm.m = upper(acc.payment_method)
  LEFT JOIN dim_aircraft ac ON ac.m = upper(acc.aircraft_type)
  LEFT JOIN dim_cabin cb ON cb.m = upper(acc.cabin_class)
  LEFT JOIN dim_currency cu ON cu.m = upper(acc.currency))"""


def _report(body: str, day_first: bool = False) -> str:
    return f"WITH {_lines_ctes(day_first)},{_dims_ctes()},{_LINES_WITH_MEMBERS}\n{body}"


def _round2(x: str) -> str:
    """Round half away from zero to 2 places on an exact decimal value."""
    return f"CAST(round(CAST({x} AS DECIMAL(38,8)), 2) AS DOUBLE)"


def _avg2(x: str) -> str:
    return _round2(f"sum(CAST({x} AS DECIMAL(30,8))) / count({x})")


_STAGE_FLIGHTS_COLS = ("batch_id, line_no, record_id, airline_code, airline_name, flight_number, origin_airport, "
                       "destination_airport, departure_datetime, arrival_datetime, duration_min, status, delay_min, "
                       "aircraft_type, cabin_class, seat")
_STAGE_PASSENGER_COLS = ("batch_id, line_no, passenger_id, passenger_gender, passenger_age, passenger_nationality, "
                         "booking_datetime, sales_channel, payment_method, ticket_price, currency, ticket_price_usd_est, "
                         "bags_total, bags_checked")
_ALIGNED_COLS = _STAGE_FLIGHTS_COLS + ", " + _STAGE_PASSENGER_COLS.replace("batch_id, line_no, ", "")

STAGE_FLIGHTS_SQL = _with(f"SELECT {_STAGE_FLIGHTS_COLS} FROM sf", dims=False)
STAGE_PASSENGERS_SQL = _with(f"SELECT {_STAGE_PASSENGER_COLS} FROM sp", dims=False)
ALIGN_LINES_SQL = _with(f"SELECT {_ALIGNED_COLS} FROM v", dims=False)
QUARANTINE_LINES_SQL = _with("SELECT batch_id, line_no, reason, raw_record_id FROM v WHERE reason IS NOT NULL",
                             dims=False)

DIM_AIRLINE_SQL = _with("SELECT airline_key, airline_code, airline_name FROM dim_airline")
DIM_AIRPORT_SQL = _with("SELECT airport_key, airport_code FROM dim_airport")
DIM_PASSENGER_SQL = _with("SELECT passenger_key, passenger_id, gender, age, nationality FROM dim_passenger")
DIM_DATE_SQL = _with("SELECT date_key, calendar_date, year, month, day, quarter FROM dim_date")
DIM_DATE_DAY_FIRST_SQL = _with("SELECT date_key, calendar_date, year, month, day, quarter FROM dim_date", True)
DIM_CHANNEL_SQL = _with("SELECT channel_key, sales_channel FROM dim_channel")
DIM_PAYMENT_SQL = _with("SELECT payment_key, payment_method FROM dim_payment")
DIM_STATUS_SQL = _with("SELECT status_key, status FROM dim_status")
DIM_AIRCRAFT_SQL = _with("SELECT aircraft_key, aircraft_type FROM dim_aircraft")
DIM_CABIN_SQL = _with("SELECT cabin_key, cabin_class FROM dim_cabin")
DIM_CURRENCY_SQL = _with("SELECT currency_key, currency FROM dim_currency")

FLIGHTS_BY_AIRLINE_SQL = _report(
    "SELECT m_airline_name AS airline_name, count(*) AS flights FROM lm WHERE airline_code IS NOT NULL "
    "GROUP BY 1 ORDER BY flights DESC, airline_name")
TOP_DESTINATIONS_SQL = _report(
    "SELECT destination_airport AS destination, count(*) AS flights FROM lm WHERE destination_airport IS NOT NULL "
    "GROUP BY 1 ORDER BY flights DESC, destination LIMIT 5")
PASSENGERS_BY_GENDER_SQL = _report(
    "SELECT m_gender AS gender, count(*) AS passengers FROM lm WHERE passenger_id IS NOT NULL GROUP BY 1 "
    "ORDER BY passengers DESC")
FLIGHTS_BY_STATUS_SQL = _report(
    "SELECT m_status AS status, count(*) AS flights FROM lm WHERE status IS NOT NULL GROUP BY 1 ORDER BY flights DESC")
AVG_DELAY_BY_AIRLINE_SQL = _report(
    f"SELECT m_airline_name AS airline_name, {_avg2('delay_min')} AS avg_delay_min FROM lm "
    "WHERE airline_code IS NOT NULL AND delay_min > 0 GROUP BY 1 ORDER BY avg_delay_min DESC")
REVENUE_BY_CURRENCY_SQL = _report(
    f"SELECT m_currency AS currency, {_round2('sum(CAST(ticket_price AS DECIMAL(30,8)))')} AS revenue, "
    "count(*) AS tickets FROM lm WHERE currency IS NOT NULL GROUP BY 1 ORDER BY revenue DESC NULLS LAST")
PAYMENT_METHOD_USAGE_SQL = _report(
    "SELECT m_payment AS payment_method, count(*) AS uses FROM lm WHERE payment_method IS NOT NULL GROUP BY 1 "
    "ORDER BY uses DESC")
TOP_ROUTES_SQL = _report(
    "SELECT origin_airport AS origin, destination_airport AS destination, count(*) AS flights FROM lm "
    "WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL GROUP BY 1, 2 "
    "ORDER BY flights DESC, origin, destination LIMIT 5")
FLIGHTS_BY_MONTH_SQL = _report(
    "SELECT year(departure_datetime)::INTEGER AS year, month(departure_datetime)::INTEGER AS month, "
    "count(*) AS flights FROM lm WHERE departure_datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2")
FLIGHTS_BY_MONTH_DAY_FIRST_SQL = _report(
    "SELECT year(departure_datetime)::INTEGER AS year, month(departure_datetime)::INTEGER AS month, "
    "count(*) AS flights FROM lm WHERE departure_datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2", True)
BOOKINGS_BY_CHANNEL_SQL = _report(
    "SELECT m_channel AS sales_channel, count(*) AS bookings FROM lm WHERE sales_channel IS NOT NULL GROUP BY 1 "
    "ORDER BY bookings DESC")
AVG_PRICE_BY_CABIN_SQL = _report(
    f"SELECT m_cabin AS cabin_class, {_avg2('ticket_price_usd_est')} AS avg_price_usd FROM lm "
    "WHERE cabin_class IS NOT NULL GROUP BY 1 ORDER BY avg_price_usd DESC")
PASSENGERS_BY_NATIONALITY_SQL = _report(
    "SELECT upper(rtrim(m_nationality, ' ')) AS nationality, count(*) AS passengers FROM lm "
    "WHERE passenger_id IS NOT NULL AND m_nationality IS NOT NULL GROUP BY 1 ORDER BY passengers DESC")
AVG_BAGS_BY_CHANNEL_SQL = _report(
    f"SELECT m_channel AS sales_channel, {_avg2('bags_total')} AS avg_bags FROM lm "
    "WHERE sales_channel IS NOT NULL GROUP BY 1 ORDER BY avg_bags DESC")
CANCELLATIONS_BY_AIRLINE_SQL = _report(
    "SELECT m_airline_name AS airline_name, count(*) AS cancellations FROM lm "
    "WHERE airline_code IS NOT NULL AND upper(m_status) = 'CANCELLED' GROUP BY 1 ORDER BY cancellations DESC")
FLIGHTS_BY_AIRCRAFT_SQL = _report(
    "SELECT m_aircraft AS aircraft_type, count(*) AS flights FROM lm WHERE aircraft_type IS NOT NULL GROUP BY 1 "
    "ORDER BY flights DESC")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL over the delivered tables registered as views."""
    return {
        "stage_flights": STAGE_FLIGHTS_SQL,
        "stage_passengers": STAGE_PASSENGERS_SQL,
        "align_lines": ALIGN_LINES_SQL,
        "quarantine_lines": QUARANTINE_LINES_SQL,
        "dim_airline": DIM_AIRLINE_SQL,
        "dim_airport": DIM_AIRPORT_SQL,
        "dim_passenger": DIM_PASSENGER_SQL,
        "dim_date": DIM_DATE_SQL,
        "dim_date_day_first": DIM_DATE_DAY_FIRST_SQL,
        "dim_channel": DIM_CHANNEL_SQL,
        "dim_payment": DIM_PAYMENT_SQL,
        "dim_status": DIM_STATUS_SQL,
        "dim_aircraft": DIM_AIRCRAFT_SQL,
        "dim_cabin": DIM_CABIN_SQL,
        "dim_currency": DIM_CURRENCY_SQL,
        "flights_by_airline": FLIGHTS_BY_AIRLINE_SQL,
        "top_destinations": TOP_DESTINATIONS_SQL,
        "passengers_by_gender": PASSENGERS_BY_GENDER_SQL,
        "flights_by_status": FLIGHTS_BY_STATUS_SQL,
        "avg_delay_by_airline": AVG_DELAY_BY_AIRLINE_SQL,
        "revenue_by_currency": REVENUE_BY_CURRENCY_SQL,
        "payment_method_usage": PAYMENT_METHOD_USAGE_SQL,
        "top_routes": TOP_ROUTES_SQL,
        "flights_by_month": FLIGHTS_BY_MONTH_SQL,
        "flights_by_month_day_first": FLIGHTS_BY_MONTH_DAY_FIRST_SQL,
        "bookings_by_channel": BOOKINGS_BY_CHANNEL_SQL,
        "avg_price_by_cabin": AVG_PRICE_BY_CABIN_SQL,
        "passengers_by_nationality": PASSENGERS_BY_NATIONALITY_SQL,
        "avg_bags_by_channel": AVG_BAGS_BY_CHANNEL_SQL,
        "cancellations_by_airline": CANCELLATIONS_BY_AIRLINE_SQL,
        "flights_by_aircraft": FLIGHTS_BY_AIRCRAFT_SQL,
    }
