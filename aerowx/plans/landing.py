"""Landing: payloads to landed snapshot files, and compaction of landed files.

``land_board_snapshots`` writes, per direction and crawl minute, one JSON
array file of the crawl date's records; ``land_weather_snapshots`` writes
one JSON array file of flattened observations per poll minute.  Folders
follow the landing layout ``[direction/]yyyy/MM/dd/HH.mm``.
``compact_snapshots`` appends landed snapshot rows to a Parquet log
partitioned by direction and scheduled date, skipping deliveries already in
the log, so reruns add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from aerowx.functions.timefn import floor_div, micros_to_ntz, ntz_to_micros
from aerowx.schemas import FLIGHT_RECORD_FIELDS, FLIGHT_RECORD_SCHEMA, FLIGHT_SNAPSHOT_SCHEMA
from aerowx.session import path_exists
from aerowx.sources import payloads, sinks
from aerowx.sources.landing import read_json_arrays

MINUTE_US = 60_000_000
_FILE = r"(?:^|/)(?:(arrivals|departures)/)?(\d{4})/(\d{2})/(\d{2})/(\d{2})\.(\d{2})\.json$"


def _two(c: F.Column) -> F.Column:
    return F.lpad(c.cast("string"), 2, "0")


def _minute_file(minute: F.Column) -> F.Column:
    """``yyyy/MM/dd/HH.mm.json`` of a minute, from its own date and clock fields."""
    return F.concat(F.year(minute), F.lit("/"), _two(F.month(minute)), F.lit("/"), _two(F.dayofmonth(minute)),
                    F.lit("/"), _two(F.hour(minute)), F.lit("."), _two(F.minute(minute)), F.lit(".json"))


def _truncate_minute(ts: str) -> F.Column:
    return micros_to_ntz(floor_div(ntz_to_micros(ts), MINUTE_US) * MINUTE_US)


def land_board_snapshots(accepted_board: DataFrame, out_dir: str) -> DataFrame:
    """One JSON array file of the crawl date's records per direction and crawl minute.

    Returns the written files' summary: direction, crawl_minute, records.
    """
    records = payloads.board_today(accepted_board).withColumn("_minute", _truncate_minute("fetched_at"))
    record_json = F.to_json(F.struct(*[F.col(c) for c in FLIGHT_RECORD_FIELDS]))
    rows = records.select("direction", "_minute", "fetched_at", *FLIGHT_RECORD_FIELDS, record_json.alias("_json"))
    files = sinks.write_json_arrays(
        rows, out_dir, F.concat("direction", F.lit("/"), _minute_file(F.col("_minute"))),
        [F.col("fetched_at"), *[F.col(c).asc_nulls_first() for c in FLIGHT_RECORD_FIELDS]])
    direction, minute = _folder_minute(F.col("file"))
    return files.select(direction.alias("direction"), minute.alias("crawl_minute"), "records")


WEATHER_LANDED_SCHEMA = T.StructType([
    T.StructField("condition", T.StringType()), T.StructField("condition_description", T.StringType()),
    T.StructField("temp", T.DoubleType()), T.StructField("pressure", T.IntegerType()),
    T.StructField("humidity", T.IntegerType()), T.StructField("visibility", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()), T.StructField("wind_direction", T.IntegerType()),
    T.StructField("cloudiness", T.IntegerType()), T.StructField("rain", T.DoubleType()),
    T.StructField("snow", T.DoubleType()), T.StructField("is_dark", T.BooleanType()),
    T.StructField("timestamp", T.LongType()),
])


def land_weather_snapshots(accepted_weather: DataFrame, out_dir: str) -> DataFrame:
    """One JSON array file of flattened observations per poll minute.

    Returns the written files' summary: poll_minute, observations.
    """
    flat = payloads.flatten_weather(accepted_weather).withColumn("_minute", _truncate_minute("fetched_at"))
    fields = WEATHER_LANDED_SCHEMA.fieldNames()
    obs_json = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    rows = flat.select("_minute", "fetched_at", *fields, obs_json.alias("_json"))
    files = sinks.write_json_arrays(rows, out_dir, _minute_file(F.col("_minute")),
                                    [F.col("fetched_at"), *[F.col(c).asc_nulls_first() for c in fields]])
    return files.select(_folder_minute(F.col("file"))[1].alias("poll_minute"), F.col("records").alias("observations"))


def _folder_minute(path: F.Column) -> tuple[F.Column, F.Column]:
    """(direction, minute) encoded in a landed file's folders."""
    parts = [F.regexp_extract(path, _FILE, i) for i in range(1, 7)]
    text = F.concat(parts[1], F.lit("-"), parts[2], F.lit("-"), parts[3], F.lit(" "),
                    parts[4], F.lit(":"), parts[5])
    minute = F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm"))
    return F.when(parts[0] != "", parts[0]), minute


def read_landed_board(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Records read back from landed board files, with direction and crawl minute."""
    rows, quarantine = read_json_arrays(spark, out_dir, FLIGHT_RECORD_SCHEMA)
    direction, minute = _folder_minute(F.col("path"))
    return rows.withColumn("direction", direction).withColumn("crawl_minute", minute), quarantine


def read_landed_weather(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Observations read back from landed weather files, with their poll minute."""
    rows, quarantine = read_json_arrays(spark, out_dir, WEATHER_LANDED_SCHEMA)
    _, minute = _folder_minute(F.col("path"))
    return rows.withColumn("poll_minute", minute), quarantine


# ------------------------------------------------------------- compaction

LOG_PARTITIONS = ["direction", "flightSCHED_DATE"]


def compact_snapshots(snapshots: DataFrame, log_dir: str) -> None:
    """Append snapshot rows to the partitioned Parquet log, once per delivery.

    A delivery is identified by ``(source_file, landed_at)``; deliveries
    already present in the log are skipped, so rerunning over the same input
    adds nothing and a later slice adds only its own rows.  The append is a
    single Spark job commit: a failed run leaves no partial delivery behind.
    """
    spark = snapshots.sparkSession
    incoming = snapshots.select(*FLIGHT_SNAPSHOT_SCHEMA.fieldNames())
    if path_exists(spark, log_dir):
        present = read_snapshot_log(spark, log_dir).select("source_file", "landed_at").distinct()
        incoming = incoming.join(present, ["source_file", "landed_at"], "left_anti")
    # Rebalance on the partition columns: few files per partition folder,
    # while adaptive execution splits a partition holding a large share of rows.
    # The folders have columns of their own, as a folder name can't tell an empty text from NULL.
    folders = {f"in_{c}": F.col(c) for c in LOG_PARTITIONS}
    (incoming.withColumns(folders).hint("rebalance", *folders)
             .write.mode("append").partitionBy(*folders).parquet(log_dir))


def read_snapshot_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The compacted log, partition values read back as text."""
    return (spark.read.schema(FLIGHT_SNAPSHOT_SCHEMA)
                 .option("basePath", log_dir).parquet(log_dir)
                 .select(*FLIGHT_SNAPSHOT_SCHEMA.fieldNames()))
