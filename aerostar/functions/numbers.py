"""Column functions that turn delivered text into numbers.

Spark's own casts are more lenient than a loader should be (``'5f'`` and
``'nan'`` both cast to a double), so every parse is guarded by a pattern and
only then cast with ``try_cast``. Text that is already clean can be passed as ``cleaned``, which saves
cleaning it again for every part of the parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerostar.functions.text import clean_text

# Optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# Optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_decimal(c: Column, cleaned: bool = False) -> Column:
    """Stripped decimal text as a double; any other text, nan, inf or a number beyond doubles is NULL."""
    s = c if cleaned else clean_text(c)
    value = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def parse_long(c: Column, cleaned: bool = False) -> Column:
    """Stripped integer text as a bigint; anything else, or overflow, is NULL."""
    s = c if cleaned else clean_text(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def parse_int(c: Column, cleaned: bool = False) -> Column:
    """Stripped whole-number text as an int; anything else, or overflow, is NULL."""
    s = c if cleaned else clean_text(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("int"))


def parse_truncated_int(c: Column, cleaned: bool = False) -> Column:
    """Decimal text truncated toward zero to an int (34.9 gives 34)."""
    return parse_decimal(c, cleaned).try_cast("int")


def parse_decimal_comma(c: Column, cleaned: bool = False) -> Column:
    """Every comma becomes a dot before parsing, so 77,60 is 77.6 and 1.234,50 is NULL."""
    return parse_decimal(F.translate(c, ",", "."), cleaned)


def failed_parse(raw: Column, parsed: Column, cleaned: bool = False) -> Column:
    """True where a field held a non-missing value that the parse turned into NULL."""
    return (raw if cleaned else clean_text(raw)).isNotNull() & parsed.isNull()
