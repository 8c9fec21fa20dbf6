"""Column -> Column cleaning functions built from Spark's own expressions."""

from aerostar.functions.datetimes import calendar_attributes, parse_day_first, parse_documented
from aerostar.functions.numbers import (
    failed_parse,
    parse_decimal,
    parse_decimal_comma,
    parse_int,
    parse_long,
    parse_truncated_int,
)
from aerostar.functions.text import (
    MISSING_TOKENS,
    case_blind_group,
    clean_text,
    clean_upper,
    is_missing,
    match_key,
    missing_to_null,
    recode_gender,
    strip_edges,
)

__all__ = [
    "MISSING_TOKENS",
    "calendar_attributes",
    "case_blind_group",
    "clean_text",
    "clean_upper",
    "failed_parse",
    "is_missing",
    "match_key",
    "missing_to_null",
    "parse_day_first",
    "parse_decimal",
    "parse_decimal_comma",
    "parse_documented",
    "parse_int",
    "parse_long",
    "parse_truncated_int",
    "recode_gender",
    "strip_edges",
]
