"""Typing of delivered text: numbers, calendar days, timestamps and compact timestamps.

Every parser returns NULL for text that does not have the required shape, never raises, and
keeps NULL as NULL. Shapes are checked with ASCII patterns before the cast, because Spark's
casts are more lenient (they accept ``2021-2-3``, five-digit years and non-ASCII digits). The
patterns end in ``\\z`` because ``$`` would also match before a trailing line end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent; surrounding white space allowed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A calendar day written YYYY-MM-DD.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A calendar day, optionally followed by a space and HH:MM:SS.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# Fourteen digits yyyyMMddHHmmss.
COMPACT_TIMESTAMP_PATTERN = r"^[0-9]{14}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str, precision: int = 18, scale: int = 6) -> Column:
    """Text to ``decimal(precision, scale)``, rounded half up; NULL unless it is a number that fits.

    NaN, infinities, thousands separators and other layouts give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def parse_date(c: Column | str) -> Column:
    """Text ``YYYY-MM-DD`` naming a real calendar day to a date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_timestamp(c: Column | str) -> Column:
    """Text ``YYYY-MM-DD[ HH:MM:SS]`` to a timestamp without time zone (midnight when no time)."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_compact_timestamp(c: Column | str) -> Column:
    """Text of exactly 14 digits ``yyyyMMddHHmmss`` naming a real instant, else NULL."""
    c = _col(c)
    spelled = F.concat(
        F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2),
        F.lit(" "), F.substring(c, 9, 2), F.lit(":"), F.substring(c, 11, 2), F.lit(":"),
        F.substring(c, 13, 2))
    return F.when(c.rlike(COMPACT_TIMESTAMP_PATTERN), spelled.try_cast("timestamp_ntz"))


def parse_as(kind: str, c: Column | str) -> Column:
    """Parse text to the declared kind: ``text`` (unchanged), ``date``, ``timestamp`` or ``number``."""
    if kind == "text":
        return _col(c)
    return {"date": parse_date, "timestamp": parse_timestamp, "number": parse_number}[kind](c)


def failed_parse(kind: str, c: Column | str) -> Column:
    """True where non-NULL text does not convert to ``kind``; false otherwise (never NULL)."""
    c = _col(c)
    if kind == "text":
        return F.lit(False)
    return c.isNotNull() & parse_as(kind, c).isNull()
