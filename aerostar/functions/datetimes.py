"""Zone-free parsing of the two delivered datetime layouts.

Delivered datetimes come in two layouts:

* ``d/M/yyyy H:mm``   day first, 24-hour clock (``25/03/2025 09:00``)
* ``M-d-yyyy h:mm a`` month first, 12-hour clock (``03-25-2025 09:00 PM``)

Day, month and hour may have one or two digits. The text is put in ISO order
with a pattern and cast to a zone-free timestamp, so the result never
passes through the session time zone (no daylight-saving shifts) and an
impossible date such as 31 February becomes NULL instead of an error.

``parse_documented`` reads each layout as documented. ``parse_day_first``
reproduces the original loader, which tried day first for both layouts and
fell back to month first only when day first was impossible. Both take text that is already
clean as ``cleaned``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerostar.functions.text import clean_text

SLASH_LAYOUT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
DASH_LAYOUT = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) (0?[1-9]|1[0-2]):([0-9]{2}) [AaPp][Mm]$"
# Replacements that put a layout's fields in ISO order, by which of the first two is the day.
DAY_FIRST = "$3-$2-$1 $4:$5:00"
MONTH_FIRST = "$3-$1-$2 $4:$5:00"


def _from_slash(s: Column, order: str) -> Column:
    return F.regexp_replace(s, SLASH_LAYOUT, order).try_cast("timestamp_ntz")


def _from_dash(s: Column, order: str) -> Column:
    return F.regexp_replace(s, DASH_LAYOUT, order).try_cast("timestamp_ntz")


def _half_day(s: Column) -> Column:
    """What AM or PM adds to the clock hour 1-12 of a text in the dash layout."""
    twelve = s.contains(" 12:")
    return (F.when(F.upper(s).endswith("PM"), F.when(twelve, F.expr("INTERVAL '0' HOUR")).otherwise(F.expr("INTERVAL '12' HOUR")))
            .when(twelve, F.expr("INTERVAL '-12' HOUR")).otherwise(F.expr("INTERVAL '0' HOUR")))


def parse_documented(c: Column, cleaned: bool = False) -> Column:
    """Slashes read day first with a 24-hour clock, dashes month first with AM/PM."""
    s = c if cleaned else clean_text(c)
    return (F.when(s.rlike(SLASH_LAYOUT), _from_slash(s, DAY_FIRST))
            .when(s.rlike(DASH_LAYOUT), _from_dash(s, MONTH_FIRST) + _half_day(s)))


def parse_day_first(c: Column, cleaned: bool = False) -> Column:
    """Both layouts read day first when that is a valid date, else month first."""
    s = c if cleaned else clean_text(c)
    return (F.when(s.rlike(SLASH_LAYOUT), F.coalesce(_from_slash(s, DAY_FIRST), _from_slash(s, MONTH_FIRST)))
            .when(s.rlike(DASH_LAYOUT), F.coalesce(_from_dash(s, DAY_FIRST), _from_dash(s, MONTH_FIRST)) + _half_day(s)))


def calendar_attributes(d: Column) -> list[Column]:
    """Year, month, day and calendar quarter of a date, as named int columns."""
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
    ]


def utc_epoch_seconds(ntz: Column) -> Column:
    """Seconds since 1970-01-01 of a zone-free timestamp read as UTC.

    Built from the calendar day and the time of day, so the session time zone
    plays no part.
    """
    day = F.unix_date(F.to_date(ntz)).cast("long")
    return day * 86400 + F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)
