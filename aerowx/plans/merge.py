"""Staged tables that newly landed snapshots are merged into.

Flights are kept as the newest snapshot of each ``(direction, flightID)`` per
batch, weather as one typed observation per time and batch.  Reading applies
the rules of a full staging run to what the batches kept, so the result always
equals staging everything merged so far at once, late snapshots included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerowx.operators.upsert import compact, read_batches, write_batch
from aerowx.plans import staging
from aerowx.schemas import FLIGHT_RECORD_FIELDS, WEATHER_OBSERVATION_FIELDS, WEATHER_SNAPSHOT_SCHEMA, WEATHER_TEXT_NUMBERS

FLIGHT_ROWS = T.StructType([T.StructField(c, T.StringType()) for c in ["direction", *FLIGHT_RECORD_FIELDS]])
LANDED_WEATHER_ROWS = T.StructType([WEATHER_SNAPSHOT_SCHEMA[c] for c in ["timestamp", *WEATHER_OBSERVATION_FIELDS]])
TYPED_WEATHER_ROWS = T.StructType([T.StructField(f.name, T.DoubleType()) if f.name in WEATHER_TEXT_NUMBERS else f
                                   for f in LANDED_WEATHER_ROWS])


def _newest(snapshots: DataFrame) -> DataFrame:
    return staging.latest_snapshots(snapshots.select(*FLIGHT_ROWS.names)).drop("timestamp")


def merge_flights(snapshots: DataFrame, path: str, batch: int | str) -> None:
    """Merge raw snapshots into the flights at ``path``; the same batch again changes nothing."""
    write_batch(_newest(snapshots), path, batch)


def merge_weather(snapshots: DataFrame, path: str, batch: int | str) -> None:
    """Merge weather snapshots into the observations at ``path``; the same batch again changes nothing."""
    write_batch(staging.dedup_weather(staging.normalize_weather(snapshots)), path, batch)


def merge_landed_weather(snapshots: DataFrame, path: str, batch: int | str) -> None:
    """As :func:`merge_weather`, with values as they landed."""
    write_batch(staging.dedup_weather(snapshots), path, batch)


def latest_flights(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot of every flight merged so far."""
    others = [c for c in FLIGHT_RECORD_FIELDS if c not in ("flightID", "badge_id")]
    return staging.latest_snapshots(read_batches(spark, path, FLIGHT_ROWS)).select(
        *staging.FLIGHT_KEY, "timestamp", *others)


def staged_flights(spark: SparkSession, path: str) -> DataFrame:
    return staging.stage_flights(read_batches(spark, path, FLIGHT_ROWS))


def staged_weather(spark: SparkSession, path: str) -> DataFrame:
    return staging.stage_typed_weather(read_batches(spark, path, TYPED_WEATHER_ROWS))


def landed_weather(spark: SparkSession, path: str) -> DataFrame:
    """One observation per time with values as they landed."""
    return staging.dedup_weather(read_batches(spark, path, LANDED_WEATHER_ROWS))


def compact_flights(spark: SparkSession, path: str) -> list[str]:
    """Put the newest snapshots into one batch; returns the subfolders that may then be deleted."""
    return compact(spark, path, FLIGHT_ROWS, _newest)


def compact_weather(spark: SparkSession, path: str) -> list[str]:
    """As :func:`compact_flights`, for typed observations."""
    return compact(spark, path, TYPED_WEATHER_ROWS, staging.dedup_weather)
