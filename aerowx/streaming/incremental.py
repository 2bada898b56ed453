"""Incremental staging: stream newly landed snapshots into staged tables.

The landing folder is read with Structured Streaming's file source, which
records in its checkpoint which files were processed: every run (an
``availableNow`` trigger) sees only files not seen before, a run with no new
files does nothing, and a run stopped part way resumes from the last
committed micro-batch.  Each micro-batch writes one row per key it holds to a
folder of its own and never reads the table, so its cost depends on the new
files alone.  A replayed micro-batch writes the same folder again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.plans import merge
from aerowx.schemas import FLIGHT_RECORD_SCHEMA, FLIGHT_SNAPSHOT_SCHEMA, WEATHER_SNAPSHOT_SCHEMA
from aerowx.session import path_exists
from aerowx.sources.landing import WEATHER_RECORD_SCHEMA, parsed_files, rows_and_quarantine, stream_landed_files


def run_stream(stream: DataFrame, handler, checkpoint_dir: str, name: str) -> None:
    """Hand everything new in ``stream`` to ``handler`` in micro-batches, then stop."""
    query = (stream.writeStream.queryName(name)
                   .foreachBatch(handler)
                   .option("checkpointLocation", checkpoint_dir)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def landed_flight_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FLIGHT_SNAPSHOT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def landed_weather_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(WEATHER_SNAPSHOT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_flight_staging(spark: SparkSession, landing_dir: str, store_path: str, checkpoint_dir: str,
                       files_per_batch: int | None = None) -> None:
    """One run: merge every newly landed flight snapshot file into the table."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge.merge_flights(batch, store_path, epoch_id)

    run_stream(landed_flight_stream(spark, landing_dir, files_per_batch), handle, checkpoint_dir,
         "incremental-flight-staging")


def run_weather_staging(spark: SparkSession, landing_dir: str, store_path: str, checkpoint_dir: str,
                        files_per_batch: int | None = None) -> None:
    """One run: merge every newly landed weather snapshot file into the table."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge.merge_weather(batch, store_path, epoch_id)

    run_stream(landed_weather_stream(spark, landing_dir, files_per_batch), handle, checkpoint_dir,
         "incremental-weather-staging")


def run_weather_dedup(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                      files_per_batch: int | None = None) -> None:
    """One run: keep one landed observation per time, with values as they landed."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge.merge_landed_weather(batch, table_path, epoch_id)

    run_stream(landed_weather_stream(spark, landing_dir, files_per_batch), handle, checkpoint_dir, "weather-dedup")


def staged_flights(spark: SparkSession, store_path: str) -> DataFrame:
    """The staged flights table after the runs so far."""
    return merge.staged_flights(spark, store_path)


def staged_weather(spark: SparkSession, store_path: str) -> DataFrame:
    """The staged weather table after the runs so far."""
    return merge.staged_weather(spark, store_path)


# Spark looks up every new file of a batch again, by default with one task for each of up to 10,000.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_landed_files(spark: SparkSession, landing_root: str, work_dir: str,
                     files_per_batch: int | None = None) -> None:
    """One run over landed JSON files: stage flights and weather from those that are new.

    Reads ``flights/<direction>/...`` and ``weather/...`` below ``landing_root``.
    Keeps the staged tables, the progress of both feeds, and the quarantine
    of unreadable files under ``work_dir``.
    """
    def stage(name: str, schema: T.StructType, merge_into: Callable[[DataFrame, str, int], None]):
        def handle(batch: DataFrame, epoch_id: int) -> None:
            parsed = parsed_files(batch, schema).persist()  # so that each file is opened and parsed once
            try:
                rows, bad = rows_and_quarantine(parsed)
                bad.write.mode("overwrite").parquet(f"{work_dir}/quarantine/{name}/epoch={epoch_id}")
                merge_into(rows, f"{work_dir}/{name}", epoch_id)
            finally:
                parsed.unpersist()

        return handle

    def merge_directions(rows: DataFrame, path: str, epoch_id: int) -> None:
        merge.merge_flights(rows.withColumn("direction", F.regexp_extract("path", r"^([^/]+)/", 1)), path, epoch_id)

    flights = stage("flights", FLIGHT_RECORD_SCHEMA, merge_directions)
    weather = stage("weather", WEATHER_RECORD_SCHEMA, merge.merge_weather)
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        for name, handle in (("flights", flights), ("weather", weather)):
            if path_exists(spark, f"{landing_root}/{name}"):
                run_stream(stream_landed_files(spark, f"{landing_root}/{name}", files_per_batch), handle,
                     f"{work_dir}/progress-{name}", f"landed-{name}")
    finally:
        spark.conf.set(LISTING_TASKS, before)
