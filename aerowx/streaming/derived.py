"""Results that follow the changing state of flights, and alerts raised once.

Hourly delay counts and the enriched dataset are computed from the staged
tables that the streams keep current.  A flight whose state changes, or a late
observation that is nearer than the one matched so far, needs no correction of
earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions.timefn import floor_div, micros_to_ntz, ntz_to_micros, whole_minutes_between
from aerowx.operators.dedup import keep_first
from aerowx.operators.nearest import CellIndex
from aerowx.operators.upsert import read_batches, write_batch
from aerowx.plans import enrichment, merge, staging
from aerowx.schemas import ENRICHED_COLUMNS, WEATHER_VALUE_COLUMNS
from aerowx.session import list_names
from aerowx.streaming.incremental import landed_flight_stream, run_flight_staging, run_stream, run_weather_staging

HOUR_US = 3_600_000_000
ALERT_ROWS = (
    "direction string, flightID string, flightFLT string, flightSTATUS string, flightSCHED_DATETIME timestamp_ntz, "
    "alerted_at timestamp_ntz, announced_delay int, notice_minutes int")


def hourly_delays(spark: SparkSession, flights_path: str) -> DataFrame:
    """Staged flights and delayed flights per direction and scheduled hour."""
    staged = merge.staged_flights(spark, flights_path).where(F.col("flightSCHED_DATETIME").isNotNull())
    hour = micros_to_ntz(floor_div(ntz_to_micros("flightSCHED_DATETIME"), HOUR_US) * HOUR_US)
    return (staged.groupBy("direction", hour.alias("window_start"))
                  .agg(F.count("*").alias("flights"), F.count_if("flightIS_DELAYED").alias("delayed")))


def run_enriched(spark: SparkSession, flight_landing: str, weather_landing: str, work_dir: str,
                 files_per_batch: int | None = None) -> None:
    """One run of both feeds, each from its own saved progress."""
    run_weather_staging(spark, weather_landing, f"{work_dir}/weather", f"{work_dir}/checkpoint-weather", files_per_batch)
    run_flight_staging(spark, flight_landing, f"{work_dir}/flights", f"{work_dir}/checkpoint-flights", files_per_batch)


def enriched(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every flight with its nearest observation, after the runs so far."""
    index = CellIndex.of(merge.staged_weather(spark, f"{work_dir}/weather"), "timestamp", WEATHER_VALUE_COLUMNS)
    flights = merge.staged_flights(spark, f"{work_dir}/flights")
    return enrichment.nearest_weather(flights, index).select(*ENRICHED_COLUMNS)


def delay_announcements(snapshots: DataFrame) -> DataFrame:
    """Per flight, the first landed snapshot that announces a delay still ahead."""
    timed = staging.add_flight_times(staging.with_timestamp(snapshots))
    ahead = timed.where(F.col("flightIS_DELAYED") & (F.col("landed_at") < F.col("flightSTATUS_DATETIME")))
    first = keep_first(ahead, staging.FLIGHT_KEY, [F.col("landed_at"), *staging.latest_snapshot_order()])
    notice = whole_minutes_between(F.col("landed_at"), F.col("flightSCHED_DATETIME")).cast("int")
    return first.select("direction", "flightID", "flightFLT", "flightSTATUS", "flightSCHED_DATETIME",
                        F.col("landed_at").alias("alerted_at"), F.col("flightDIFF_TIME").alias("announced_delay"),
                        notice.alias("notice_minutes"))


def run_delay_alerts(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = None) -> None:
    """One run: write an alert for each flight whose first announced delay is among the new snapshots.

    A flight alerted in an earlier batch stays silent.  Files must land in the order of ``landed_at``.
    """
    alerts = f"{work_dir}/alerts"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        earlier = [name for name in list_names(spark, alerts) if name != f"batch={epoch_id}"]
        known = read_batches(spark, alerts, ALERT_ROWS, earlier).select(*staging.FLIGHT_KEY)
        write_batch(delay_announcements(batch).join(known, staging.FLIGHT_KEY, "left_anti"), alerts, epoch_id)

    run_stream(landed_flight_stream(spark, landing_dir, files_per_batch), handle, f"{work_dir}/checkpoint",
               "delay-alerts")


def delay_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """All alerts raised so far, one per flight."""
    return read_batches(spark, f"{work_dir}/alerts", ALERT_ROWS)
