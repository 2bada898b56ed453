"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the feed tables as Parquet
(``flight_snapshots.parquet``, ``weather_snapshots.parquet``,
``board_payloads.parquet``, ``weather_payloads.parquet``,
``landing_files.parquet``).  Every query reads whole tables; jobs that write
files put them under the session's shared work folder
(:func:`aerowx.session.work_root`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.plans import (
    causes,
    enrichment,
    forecasts,
    history,
    jobs,
    landing,
    prediction,
    reports,
    staging,
    weather_reports,
)
from aerowx.session import materialize, new_work_dir, table_path
from aerowx.sources import payloads, sinks, tables


# ---------------------------------------------------------------- staging

def staged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per flight: latest crawl, datetimes, delay, delayed flag."""
    return staging.stage_flights(tables.flight_snapshots(spark, data_dir))


def staged_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per observation time."""
    return staging.stage_weather(tables.weather_snapshots(spark, data_dir))


def latest_flight_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole newest snapshot of every flight, values as landed."""
    latest = staging.latest_snapshots(tables.flight_snapshots(spark, data_dir))
    return latest.select("direction", "flightID", "timestamp",
                         *[c for c in staging.FLIGHT_RECORD_FIELDS
                           if c not in ("flightID", "badge_id")])


def normalized_flight_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot with ``badge_id`` typed as the 64-bit ``timestamp``."""
    return staging.normalize_flights(tables.flight_snapshots(spark, data_dir))


def normalized_weather_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather snapshot with its text numbers resolved to doubles."""
    typed = staging.normalize_weather(tables.weather_snapshots(spark, data_dir))
    return typed.select("timestamp", "temp", "wind_speed", "rain", "snow", "source_file", "landed_at")


def snapshot_scheduled_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled datetime of every snapshot."""
    df = tables.flight_snapshots(spark, data_dir)
    return df.select("flightID", "direction", "badge_id",
                     staging.scheduled_datetime().alias("flightSCHED_DATETIME"))


def snapshot_status_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status datetime of every snapshot, early-morning times on the next day."""
    df = tables.flight_snapshots(spark, data_dir)
    return df.select("flightID", "direction", "badge_id",
                     staging.status_datetime().alias("flightSTATUS_DATETIME"))


def snapshot_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed delay in minutes of every snapshot."""
    df = tables.flight_snapshots(spark, data_dir)
    delay = staging.delay_minutes(staging.status_datetime(), staging.scheduled_datetime())
    return df.select("flightID", "direction", "badge_id", delay.alias("flightDIFF_TIME"))


def snapshot_delayed_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed flag (delay of at least 15 minutes) of every snapshot."""
    df = tables.flight_snapshots(spark, data_dir)
    delay = staging.delay_minutes(staging.status_datetime(), staging.scheduled_datetime())
    return df.select("flightID", "direction", "badge_id",
                     staging.is_delayed(delay).alias("flightIS_DELAYED"))


def weather_epoch_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation epoch seconds and their UTC wall-clock timestamp."""
    df = tables.weather_snapshots(spark, data_dir)
    return df.select(F.col("timestamp").alias("epoch"),
                     staging.epoch_seconds_to_ntz("timestamp").alias("timestamp"), "source_file")


def deduplicated_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed weather row per observation time, chosen deterministically."""
    return staging.dedup_weather(tables.weather_snapshots(spark, data_dir))


def staged_weather_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged weather, stored in ascending time, with its 1-based position."""
    path = new_work_dir(spark, "ordered-weather")
    jobs.write_staged_weather(staged_weather(spark, data_dir), path)
    return weather_reports.with_positions(spark.read.parquet(path))


# ------------------------------------------------------------- enrichment

def _staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return staged_flights(spark, data_dir), staged_weather(spark, data_dir)


def arrivals_with_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged arrival with the observation nearest its scheduled time."""
    flights, weather = _staged(spark, data_dir)
    return enrichment.direction_nearest_weather(flights, weather, "arrivals")


def departures_with_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged departure with the observation nearest its scheduled time."""
    flights, weather = _staged(spark, data_dir)
    return enrichment.direction_nearest_weather(flights, weather, "departures")


def enriched_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both directions with their nearest observation (the enriched dataset)."""
    flights, weather = _staged(spark, data_dir)
    return enrichment.enriched_flights(flights, weather)


def nearest_weather_within_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest observation only when it lies within 30 minutes."""
    flights, weather = _staged(spark, data_dir)
    return enrichment.nearest_weather_within(flights, weather, tolerance_minutes=30)


def weather_at_actual_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation nearest to each flight's status (actual) time."""
    flights, weather = _staged(spark, data_dir)
    return enrichment.weather_at_actual_time(flights, weather)


def weather_with_board_time_in_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest observation after reading board times as Europe/Berlin wall time."""
    flights, weather = _staged(spark, data_dir)
    return enrichment.board_timezone_alignment(flights, weather, "Europe/Berlin")


def latest_weather_before_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observation at or before each flight's scheduled time."""
    flights, weather = _staged(spark, data_dir)
    return enrichment.weather_asof_backward(flights, weather)


def weather_hour_before_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weather over the hour before each departure."""
    flights, weather = _staged(spark, data_dir)
    return enrichment.weather_before_departure(flights, weather, minutes=60)


# ----------------------------------------------------------------- reports

def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_flights(spark, data_dir)


def delay_rate_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate and mean delay per direction and matched weather condition."""
    return reports.delay_rate_by(_enriched(spark, data_dir), "condition")


def delay_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate and mean delay per direction and scheduled hour."""
    return reports.delay_rate_by(_enriched(spark, data_dir), reports.sched_hour(), "sched_hour")


def delay_rate_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate and mean delay per direction and airline name."""
    return reports.delay_rate_by(_enriched(spark, data_dir), "flightAIRLINE_NAME")


def delay_rate_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate and mean delay per direction and other airport."""
    return reports.delay_rate_by(_enriched(spark, data_dir), "flightIATA_PORT")


def delay_by_darkness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays of flights matched to dark versus light observations."""
    return reports.delay_rate_by(_enriched(spark, data_dir), "is_dark")


def delay_by_precipitation_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays by band of precipitation at the matched observation."""
    return reports.delay_rate_by(_enriched(spark, data_dir), reports.precipitation_band(), "band")


def delay_by_wind_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays by band of wind speed at the matched observation."""
    return reports.delay_rate_by(_enriched(spark, data_dir), reports.wind_band(), "band")


def daily_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily punctuality per direction and scheduled date."""
    return reports.delay_rate_by(_enriched(spark, data_dir), "flightSCHED_DATE")


def flight_number_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality per reusable flight number."""
    return reports.flight_number_punctuality(staged_flights(spark, data_dir))


def delay_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of delay minutes with each weather variable, per direction."""
    return reports.delay_weather_correlation(_enriched(spark, data_dir))


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay counts rolled up over direction, airline and other airport."""
    return reports.delay_rollup(staged_flights(spark, data_dir))


def top_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most delayed flights per scheduled date and direction."""
    return reports.top_delayed_flights(staged_flights(spark, data_dir), k=10)


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per 15-minute delay bucket and direction."""
    return reports.delay_histogram(staged_flights(spark, data_dir), width=15)


def delayed_vs_ontime_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean matched weather of delayed versus punctual flights."""
    return reports.delayed_vs_ontime_weather(_enriched(spark, data_dir))


def delay_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled dates whose delay rate is more than two standard deviations off."""
    return reports.delay_anomaly_days(staged_flights(spark, data_dir), threshold=2.0)


def monthly_condition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly flights, delay rate, mean delay and share per matched condition."""
    return reports.monthly_condition_report(_enriched(spark, data_dir))


def airline_port_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's share of flights per other airport and direction."""
    return reports.airline_port_share(staged_flights(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay percentiles per direction and month."""
    return reports.approx_delay_quantiles(staged_flights(spark, data_dir))


def approx_daily_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct flights on the board per crawl date and direction."""
    return history.approx_daily_distinct_flights(tables.flight_snapshots(spark, data_dir))


# ---------------------------------------------------------- weather series

def weather_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather summary of the staged observations."""
    return weather_reports.hourly_summary(staged_weather(spark, data_dir))


def weather_rolling_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-hour weather statistics for every observation."""
    return weather_reports.rolling_hour(staged_weather(spark, data_dir))


def weather_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than 15 minutes in the observation series."""
    return weather_reports.gap_report(staged_weather(spark, data_dir), threshold_minutes=15)


def weather_condition_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive observations sharing one condition."""
    return weather_reports.condition_episodes(staged_weather(spark, data_dir))


def weather_poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls, distinct observations, repeats and longest gap per UTC day."""
    return weather_reports.poll_coverage(tables.weather_snapshots(spark, data_dir))


# ------------------------------------------------------- history and feed

def status_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of each flight's status and status time across crawls."""
    return history.status_change_log(tables.flight_snapshots(spark, data_dir))


def gate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate changes of departures across crawls."""
    return history.gate_changes(tables.flight_snapshots(spark, data_dir))


def status_time_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how each flight's announced status time moved."""
    return history.status_time_revisions(tables.flight_snapshots(spark, data_dir))


def flight_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of every flight's board state."""
    return history.flight_state_history(tables.flight_snapshots(spark, data_dir))


def late_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots that landed after a newer snapshot of the same flight."""
    return history.late_snapshot_audit(tables.flight_snapshots(spark, data_dir))


def duplicate_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact repeats per landed file."""
    return history.duplicate_snapshot_report(tables.flight_snapshots(spark, data_dir))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots and distinct flights per direction and crawl hour."""
    return history.crawl_coverage(tables.flight_snapshots(spark, data_dir))


def flight_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw flight snapshots."""
    return history.flight_data_profile(tables.flight_snapshots(spark, data_dir))


def delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive delayed flights in scheduled order per direction."""
    return history.delay_episodes(staged_flights(spark, data_dir))


# ---------------------------------------------------------------- payloads

def board_payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity, updated text, direction keys and record count of each board payload."""
    return payloads.board_shape(tables.board_payloads(spark, data_dir))


def rejected_board_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of board payloads that cannot be used, each with its first reason."""
    rejected = payloads.split_board_payloads(tables.board_payloads(spark, data_dir))[1]
    return materialize(rejected, "quarantine-board")


def board_records_for_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of accepted board payloads filed under the crawl's own date."""
    accepted = payloads.split_board_payloads(tables.board_payloads(spark, data_dir))[0]
    return payloads.board_today(accepted)


def board_all_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals and departures records of the crawl date in one table."""
    accepted = payloads.split_board_payloads(tables.board_payloads(spark, data_dir))[0]
    return payloads.all_movements(accepted)


def rejected_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of weather payloads that cannot be used, each with its first reason."""
    rejected = payloads.split_weather_payloads(tables.weather_payloads(spark, data_dir))[1]
    return materialize(rejected, "quarantine-weather")


def flattened_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13-field observation of every accepted weather payload."""
    accepted = payloads.split_weather_payloads(tables.weather_payloads(spark, data_dir))[0]
    return payloads.flatten_weather(accepted)


def weather_payload_darkness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation time, sunrise, sunset and darkness of every accepted payload."""
    accepted = payloads.split_weather_payloads(tables.weather_payloads(spark, data_dir))[0]
    return payloads.sun_times(accepted)


# -------------------------------------------------- jobs, sinks and landing

def flight_weather_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payloads to the enriched dataset in one job; returns the written table."""
    out = jobs.flight_weather_dataset_job(spark, table_path(data_dir, "board_payloads"),
                                          table_path(data_dir, "weather_payloads"),
                                          new_work_dir(spark, "dataset"))
    return spark.read.parquet(out["enriched_flights"])


def enriched_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched flights written as CSV with a header and read back."""
    return jobs.export_enriched_csv(spark, enriched_flights(spark, data_dir),
                                    new_work_dir(spark, "csv"))


def pipe_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged flights written as pipe-separated text and read back."""
    staged = staged_flights(spark, data_dir)
    path = new_work_dir(spark, "pipe")
    sinks.write_delimited(staged, path, sep="|")
    return sinks.read_delimited(spark, path, staged.schema, sep="|")


def parquet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight snapshots written as Parquet and read back."""
    snapshots = tables.flight_snapshots(spark, data_dir)
    path = new_work_dir(spark, "parquet")
    sinks.write_parquet(snapshots, path, mode="errorifexists")
    return tables.read_flight_snapshots(spark, path)


def staged_arrivals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals queried by name from the declared external tables."""
    staged_dir = new_work_dir(spark, "staged")
    jobs.write_staged_folders(spark, data_dir, staged_dir)
    names = jobs.declare_staged_tables(spark, staged_dir)
    return spark.table(names["arrivals"])


def board_snapshot_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land board payloads as JSON-array files; records per direction and minute."""
    _, summary = jobs.board_landing_job(spark, table_path(data_dir, "board_payloads"),
                                        new_work_dir(spark, "board-landing"))
    return summary


def weather_snapshot_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land weather payloads as JSON-array files; observations per poll minute."""
    _, summary = jobs.weather_landing_job(spark, table_path(data_dir, "weather_payloads"),
                                          new_work_dir(spark, "weather-landing"))
    return summary


def compacted_snapshot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots compacted into a partitioned log (run twice; the rerun adds nothing)."""
    log_dir = new_work_dir(spark, "snapshot-log")
    source = table_path(data_dir, "flight_snapshots")
    jobs.compaction_job(spark, source, log_dir)
    jobs.compaction_job(spark, source, log_dir)
    return landing.read_snapshot_log(spark, log_dir)


# ------------------------------------------------------------------ models


def delay_features_hour_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's outcome beside the board state and weather known an hour before it."""
    return prediction.features_before(tables.flight_snapshots(spark, data_dir), tables.weather_snapshots(spark, data_dir))


def delay_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of the earlier months predicts each month's delays."""
    return prediction.backtest(_enriched(spark, data_dir))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed arrivals and the next departure of the same aircraft that day."""
    return causes.delay_propagation(*_staged(spark, data_dir), tables.flight_aircraft(spark, data_dir))


def weather_effect_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each weather condition goes with more delays than chance explains."""
    return causes.weather_effect_test(_enriched(spark, data_dir))


def weekday_hour_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate by scheduled weekday and hour, per direction."""
    return reports.weekday_hour_profile(staged_flights(spark, data_dir))


def airline_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delay rate per airline and its change from the previous month."""
    return reports.airline_monthly_trend(staged_flights(spark, data_dir))


def condition_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate after a weather condition change in the past hour versus stable weather."""
    flights, weather = _staged(spark, data_dir)
    return enrichment.condition_change_impact(flights, weather, minutes=60)


def seasonal_delay_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's delay against its flight number's typical weekday-hour delay."""
    return reports.seasonal_delay_baseline(staged_flights(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how closely weather forecasts come true, by days ahead."""
    return forecasts.forecast_accuracy(tables.weather_forecasts(spark, data_dir),
                                       tables.weather_snapshots(spark, data_dir))
