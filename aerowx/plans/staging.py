"""Staging: raw snapshots to one typed row per flight and per observation.

Flights: the crawl time ``badge_id`` becomes the 64-bit ``timestamp``; the
newest crawl of every ``(direction, flightID)`` wins as a whole row (older
snapshots never fill its NULLs); scheduled and status datetimes, the signed
delay and the delayed flag are derived from the kept row.

Weather: numbers landed as text are resolved to doubles, the epoch seconds
become a UTC wall-clock timestamp, and one row per observation time is kept
by a fixed ordering of the staged values, so every run and every
partitioning keeps the same row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions import (
    epoch_seconds_to_ntz,
    local_date_time,
    strict_clock_minutes,
    strict_date,
    strict_long,
    strict_number,
    whole_minutes_between,
)
from aerowx.operators.dedup import asc_last, desc_last, keep_first
from aerowx.schemas import (
    FLIGHT_RECORD_FIELDS,
    STAGED_FLIGHT_COLUMNS,
    STAGED_WEATHER_COLUMNS,
    WEATHER_OBSERVATION_FIELDS,
    WEATHER_TEXT_NUMBERS,
)

# A status time before this hour belongs to the day after the scheduled date.
ROLLOVER_CUTOFF_HOUR = 6
# A flight is delayed from this many minutes on.
DELAY_THRESHOLD_MINUTES = 15

FLIGHT_KEY = ["direction", "flightID"]

# Tie order among snapshots of one flight with the same crawl time: the
# remaining record columns in table order, smallest first, NULL last.
_TIE_COLUMNS = [c for c in FLIGHT_RECORD_FIELDS if c not in ("flightID", "flightSTATUS_TIME")]


def latest_snapshot_order() -> list[Column]:
    """Total order under which the first snapshot of a flight is its newest."""
    return ([desc_last("timestamp"), desc_last("flightSTATUS_TIME")]
            + [asc_last(c) for c in _TIE_COLUMNS])


def normalize_flights(snapshots: DataFrame) -> DataFrame:
    """``badge_id`` (text) becomes the whole-number column ``timestamp``."""
    cols = [c for c in snapshots.columns if c != "badge_id"]
    return snapshots.select(*cols, strict_long("badge_id").alias("timestamp"))


def with_timestamp(snapshots: DataFrame) -> DataFrame:
    """Add ``timestamp`` (badge_id as a whole number) and keep ``badge_id``."""
    return snapshots.withColumn("timestamp", strict_long("badge_id"))


def scheduled_datetime(date: str = "flightSCHED_DATE", time: str = "flightSCHED_TIME") -> Column:
    """Scheduled date plus scheduled ``HH:mm``; never rolls over."""
    return local_date_time(strict_date(date), strict_clock_minutes(time))


def status_minutes(time: str, cutoff_hour: int = ROLLOVER_CUTOFF_HOUR) -> Column:
    """Minutes from the start of the scheduled date to a status ``HH:mm``, a day more when its hour is early."""
    minutes = strict_clock_minutes(time)
    return minutes + F.when(minutes < cutoff_hour * 60, F.lit(1440)).otherwise(F.lit(0))


def status_datetime(date: str = "flightSCHED_DATE", time: str = "flightSTATUS_TIME",
                    cutoff_hour: int = ROLLOVER_CUTOFF_HOUR) -> Column:
    """Scheduled date plus status ``HH:mm``, one day later when the status hour is early.

    Only the status hour decides: scheduled 06:05 with status 05:59 lands on
    the next day, as the board's own staging always did.
    """
    return local_date_time(strict_date(date), status_minutes(time, cutoff_hour))


def delay_minutes(status: Column, scheduled: Column) -> Column:
    """Status minus scheduled in whole minutes; NULL when either is NULL."""
    return whole_minutes_between(scheduled, status).cast("int")


def is_delayed(delay: Column, threshold: int = DELAY_THRESHOLD_MINUTES) -> Column:
    """Delay of at least ``threshold`` minutes; a NULL delay is not delayed."""
    return F.coalesce(delay >= F.lit(threshold), F.lit(False))


def add_flight_times(df: DataFrame) -> DataFrame:
    """Derive status and scheduled datetimes, delay and the delayed flag.

    Both times count from the scheduled date, so the delay is the difference of their minutes.
    """
    minutes = status_minutes("flightSTATUS_TIME") - strict_clock_minutes("flightSCHED_TIME")
    return (df.withColumn("flightSTATUS_DATETIME", status_datetime())
              .withColumn("flightSCHED_DATETIME", scheduled_datetime())
              .withColumn("flightDIFF_TIME", F.when(strict_date("flightSCHED_DATE").isNotNull(), minutes))
              .withColumn("flightIS_DELAYED", is_delayed(F.col("flightDIFF_TIME"))))


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The whole newest snapshot row of every (direction, flightID)."""
    typed = with_timestamp(snapshots)
    return keep_first(typed, FLIGHT_KEY, latest_snapshot_order())


def stage_flights(snapshots: DataFrame) -> DataFrame:
    """Staged flights: latest snapshot per flight plus derived times and delay."""
    latest = latest_snapshots(snapshots)
    staged = add_flight_times(latest.withColumn("flightSTATUSCLASS", F.lit(None).cast("string")))
    return staged.select(*STAGED_FLIGHT_COLUMNS)


def normalize_weather(snapshots: DataFrame) -> DataFrame:
    """Numbers landed as text (integer or decimal form) become doubles."""
    out = snapshots
    for c in WEATHER_TEXT_NUMBERS:
        out = out.withColumn(c, strict_number(c))
    return out


def weather_dedup_order() -> list[Column]:
    """Kept row among equal observation times: smallest values, NULL last."""
    return [asc_last(c) for c in WEATHER_OBSERVATION_FIELDS]


def dedup_weather(snapshots: DataFrame) -> DataFrame:
    """One row per observation time (values as landed), deterministic choice."""
    rows = snapshots.select("timestamp", *WEATHER_OBSERVATION_FIELDS)
    return keep_first(rows, ["timestamp"], weather_dedup_order())


def stage_typed_weather(observations: DataFrame) -> DataFrame:
    """One row per observation time from already typed observations.

    ``observations`` carries the 12 typed observation columns and
    ``timestamp`` in epoch seconds.
    """
    rows = observations.select("timestamp", *WEATHER_OBSERVATION_FIELDS)
    kept = keep_first(rows, ["timestamp"], weather_dedup_order())
    return kept.withColumn("timestamp", epoch_seconds_to_ntz("timestamp")).select(*STAGED_WEATHER_COLUMNS)


def stage_weather(snapshots: DataFrame) -> DataFrame:
    """Staged weather: typed numbers, UTC timestamp, one row per observation time."""
    typed = normalize_weather(snapshots.select("timestamp", *WEATHER_OBSERVATION_FIELDS))
    return stage_typed_weather(typed)
