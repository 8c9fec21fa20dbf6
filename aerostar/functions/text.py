"""Column functions for delivered text fields.

Every function maps Column -> Column with built-in Spark expressions only, so
cleaning stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a field: the characters Python's
# str.strip() removes (ASCII blanks, tabs, line breaks, separators 0x1c-0x1f,
# next-line, no-break space and the Unicode space separators).
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text that a delivered file uses to mean "no value". These are the default
# missing-value markers of the pandas CSV reader the original job relied on.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Spanish spellings of the three gender codes, after upper-casing.
GENDER_CODES = {"MASCULINO": "M", "FEMENINO": "F", "NOBINARIO": "X"}


def _bare(c: Column) -> Column:
    """True where a field begins with a visible ASCII character and doesn't end with white space, as most do."""
    return (c >= "!") & (c < "\x7f") & ~F.substring(c, -1, 1).isin(list(WHITESPACE))


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    return F.when(_bare(c), c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def is_missing(c: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True where the field is NULL or, once stripped, equals a missing token."""
    return c.isNull() | strip_edges(c).isin(list(tokens))


def missing_to_null(c: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Keep the field unchanged unless it is a missing token; then NULL."""
    return F.when(~is_missing(c, tokens), c)


def clean_text(c: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Stripped text with case kept; missing tokens become NULL."""
    kept = lambda s: F.when(~s.isin(list(tokens)), s)
    return F.when(_bare(c), kept(c)).otherwise(kept(F.btrim(c, F.lit(WHITESPACE))))


def clean_upper(c: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Stripped, upper-cased text; missing tokens become NULL."""
    return F.upper(clean_text(c, tokens))


def match_key(c: Column) -> Column:
    """Natural-key form used for case-blind matching: stripped and upper-cased."""
    return F.upper(strip_edges(c))


def recode_gender(c: Column, codes: dict[str, str] | None = None) -> Column:
    """Upper-cased gender with the Spanish spellings mapped to M, F and X.

    Any other text passes through upper-cased (for example OTRO).
    """
    codes = codes or GENDER_CODES
    u = clean_upper(c)
    mapping = F.create_map(*[F.lit(x) for kv in codes.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, u), u)


def case_blind_group(c: Column) -> Column:
    """Value as a case-blind database groups it: upper-cased, trailing blanks removed."""
    return F.upper(F.regexp_replace(c, r" +$", ""))
