"""Readers for the feed tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerowx.schemas import (
    FLIGHT_AIRCRAFT_SCHEMA,
    FLIGHT_SNAPSHOT_SCHEMA,
    LANDING_FILE_SCHEMA,
    PAYLOAD_SCHEMA,
    WEATHER_FORECAST_SCHEMA,
    WEATHER_SNAPSHOT_SCHEMA,
)
from aerowx.session import table_path


def read_flight_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Flight snapshots with every record value as text."""
    return spark.read.schema(FLIGHT_SNAPSHOT_SCHEMA).parquet(path)


def read_weather_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Weather snapshots; numbers that vary in form stay text until staged."""
    return spark.read.schema(WEATHER_SNAPSHOT_SCHEMA).parquet(path)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Raw board or weather payloads: ``(fetched_at, payload)``."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(path)


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed files as rows: ``(path, body, landed_at, size_bytes)``."""
    return spark.read.schema(LANDING_FILE_SCHEMA).parquet(path)


def flight_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flight_snapshots(spark, table_path(data_dir, "flight_snapshots"))


def weather_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_weather_snapshots(spark, table_path(data_dir, "weather_snapshots"))


def board_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payloads(spark, table_path(data_dir, "board_payloads"))


def weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payloads(spark, table_path(data_dir, "weather_payloads"))


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_files(spark, table_path(data_dir, "landing_files"))


def flight_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of the aircraft operating each flight."""
    return spark.read.schema(FLIGHT_AIRCRAFT_SCHEMA).parquet(table_path(data_dir, "flight_aircraft"))


def weather_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast runs, one row per run and time that it forecasts."""
    return spark.read.schema(WEATHER_FORECAST_SCHEMA).parquet(table_path(data_dir, "weather_forecasts"))


def spark_read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet folder read with a declared schema."""
    return spark.read.schema(schema).parquet(path)
