"""Time arithmetic on ``timestamp_ntz`` values.

All times in aerowx are wall-clock timestamps without a zone.  Converting
through epoch offsets from a zone-less 1970-01-01 keeps every result
independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """The zone-less instant 1970-01-01 00:00:00."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_ntz(c: str | Column) -> Column:
    """UTC wall-clock time of epoch seconds, as ``timestamp_ntz``; NULL outside the years 1 to 9999."""
    c = _col(c)
    return F.timestamp_add("SECOND", F.when(c.between(-62_135_596_800, 253_402_300_799), c), epoch_ntz())


def ntz_to_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``.

    Built from the value's own date and clock fields: ``timestamp_diff`` would
    cast through the session zone and shift results across daylight-saving
    changes.
    """
    c = _col(c)
    days = F.unix_date(c.cast("date")).cast("long")
    clock = F.hour(c).cast("long") * 3600 + F.minute(c).cast("long") * 60
    seconds = (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return (days * 86_400 + clock) * 1_000_000 + seconds


def micros_to_ntz(c: str | Column) -> Column:
    """Inverse of :func:`ntz_to_micros`."""
    return F.timestamp_add("MICROSECOND", _col(c), epoch_ntz())


def whole_minutes_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole minutes, truncated toward zero."""
    delta = ntz_to_micros(end) - ntz_to_micros(start)
    minutes = floor_div(F.abs(delta), 60_000_000)
    return F.when(delta < 0, -minutes).otherwise(minutes)


def local_date_time(date: Column, minutes: Column) -> Column:
    """A date plus minutes after midnight, as ``timestamp_ntz``."""
    return F.timestamp_add("MINUTE", minutes, date.cast("timestamp_ntz"))


def floor_div(c: str | Column, width: int) -> Column:
    """Exact floor division of a 64-bit integer column by a positive constant."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("long")
