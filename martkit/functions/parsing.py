"""Typing of raw extract text.

Landed CSV fields arrive as strings. A field is *missing* when it is NULL,
empty or exactly ``NA``. Numbers allow surrounding blanks, an optional minus
sign, digits and an optional fraction; money is rounded to cents half away
from zero. Dates are ``M/d/yyyy`` or ``yyyy-MM-dd`` and must name a real day.
All expressions are ANSI-safe: malformed text becomes NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions for well-formed numbers, applied after trimming blanks.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
INTEGER_PATTERN = r"^-?[0-9]+$"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col: Column | str) -> Column:
    c = _c(col)
    return c.isNull() | (c == "") | (c == "NA")


def text_or_null(col: Column | str) -> Column:
    """The text byte for byte, or NULL when missing."""
    c = _c(col)
    return F.when(~is_missing(c), c)


def parse_extract_date(col: Column | str) -> Column:
    c = _c(col)
    return (
        F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))
        .when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    )


def decimal_well_formed(col: Column | str) -> Column:
    return F.trim(_c(col)).rlike(DECIMAL_PATTERN)


def integer_well_formed(col: Column | str) -> Column:
    return F.trim(_c(col)).rlike(INTEGER_PATTERN)


def parse_decimal(col: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Decimal rounded half away from zero to ``scale``; NULL if missing or malformed."""
    c = _c(col)
    wide = F.trim(c).try_cast("decimal(38,18)")
    rounded = F.round(wide, scale).try_cast(f"decimal({precision},{scale})")
    return F.when(~is_missing(c) & decimal_well_formed(c), rounded)


def parse_int(col: Column | str) -> Column:
    c = _c(col)
    return F.when(~is_missing(c) & integer_well_formed(c), F.trim(c).try_cast("int"))


def bad_number(col: Column | str, integral: bool = False) -> Column:
    """Present but not a well-formed number."""
    c = _c(col)
    ok = integer_well_formed(c) if integral else decimal_well_formed(c)
    return ~is_missing(c) & ~ok
