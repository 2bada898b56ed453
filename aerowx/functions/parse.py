"""Strict parsing of the feeds' text values.

The board and the weather poller deliver numbers, dates and clock times as
text, and some of it is malformed.  These helpers accept only the exact
forms and give NULL for anything else instead of raising (ANSI mode) or
guessing (lenient casts turn an empty time into midnight).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms; \z is the very end, while $ would let a line break follow.
DIGITS = r"^[0-9]+\z"
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CLOCK_HH_MM = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: str | Column) -> Column:
    """A whole number spelled with ASCII digits only, else NULL (64-bit)."""
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def strict_number(c: str | Column) -> Column:
    """Plain integer or decimal text with an optional minus sign, as double."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def strict_date(c: str | Column) -> Column:
    """A ``yyyy-MM-dd`` calendar date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def strict_clock_minutes(c: str | Column) -> Column:
    """Minutes after midnight of an exact ``HH:mm`` clock time, else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(CLOCK_HH_MM),
        F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int"),
    )


def strict_json(c: str | Column) -> Column:
    """The VARIANT value of a text that is one JSON value and nothing else, else NULL.

    The parser itself stops at the end of the first value.  Inside an array that
    is closed after it, whatever follows the value breaks the array.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit(',"end"]')))
    parts = F.try_variant_get(whole, "$", "array<variant>")
    return F.when((F.size(parts) == 2) & (F.to_json(parts[1]) == '"end"'), parts[0])
