"""Reports over the staged weather series.

Observation times are unique after staging, so any bucket of the series
holds at most one row per second of its width: every per-bucket window
below has a proven size bound, and the cross-bucket carry tables have one
row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.timefn import floor_div, micros_to_ntz, ntz_to_micros
from aerowx.operators.rangeagg import trailing_window
from aerowx.operators.sequence import label_runs, positions, with_neighbors
from aerowx.schemas import STAGED_WEATHER_COLUMNS

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def _timed(weather: DataFrame) -> DataFrame:
    return weather.filter(F.col("timestamp").isNotNull()).withColumn("_t", ntz_to_micros("timestamp"))


def with_positions(staged_weather: DataFrame) -> DataFrame:
    """Staged weather numbered 1.. in ascending time, sorted by it."""
    timed = _timed(staged_weather)
    numbered = positions(timed, [], ["_t"], floor_div("_t", DAY_US), "position")
    return (numbered.select("position", *STAGED_WEATHER_COLUMNS)
                    .orderBy("position"))


def hourly_summary(staged_weather: DataFrame) -> DataFrame:
    """Per clock hour: counts, temperature and wind means, extremes, top condition."""
    timed = _timed(staged_weather).withColumn(
        "hour_start", micros_to_ntz(floor_div("_t", HOUR_US) * HOUR_US))
    stats = timed.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("temp").alias("avg_temp"), F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"), F.avg("wind_speed").alias("avg_wind"),
        F.max("rain").alias("max_rain"), F.max("snow").alias("max_snow"),
        (F.count(F.when(F.col("is_dark"), F.lit(1))) / F.count(F.lit(1))).alias("dark_share"))
    modes = (timed.filter(F.col("condition").isNotNull())
                  .groupBy("hour_start", "condition").agg(F.count(F.lit(1)).alias("_n"))
                  .groupBy("hour_start")
                  .agg(F.min_by("condition", F.struct(-F.col("_n"), F.col("condition")))
                       .alias("top_condition")))
    return stats.join(modes, "hour_start", "left")


def rolling_hour(staged_weather: DataFrame) -> DataFrame:
    """Trailing one-hour averages and maxima for every observation."""
    def aggs(w):
        return [F.count(F.lit(1)).over(w).alias("window_count"),
                F.avg("temp").over(w).alias("avg_temp_1h"),
                F.avg("wind_speed").over(w).alias("avg_wind_1h"),
                F.max("rain").over(w).alias("max_rain_1h")]
    timed = staged_weather.filter(F.col("timestamp").isNotNull()).select(
        "timestamp", "temp", "wind_speed", "rain")
    out = trailing_window(timed, "timestamp", HOUR_US, aggs)
    return out.select("timestamp", "window_count", "avg_temp_1h", "avg_wind_1h", "max_rain_1h")


def gap_report(staged_weather: DataFrame, threshold_minutes: int = 15) -> DataFrame:
    """Consecutive observations more than ``threshold_minutes`` apart."""
    timed = _timed(staged_weather).select("timestamp", "_t")
    paired = with_neighbors(timed, [], ["_t"], floor_div("_t", DAY_US), ["_t", "timestamp"],
                            prev_prefix="_prev", next_prefix=None)
    gap = F.col("_t") - F.col("_prev_t")
    return (paired.filter(gap > threshold_minutes * 60_000_000)
                  .select(F.col("_prevtimestamp").alias("gap_start"),
                          F.col("timestamp").alias("gap_end"),
                          floor_div(gap, 60_000_000).alias("gap_minutes")))


def condition_episodes(staged_weather: DataFrame) -> DataFrame:
    """Maximal runs of consecutive observations with one condition."""
    timed = _timed(staged_weather).select("timestamp", "_t", "condition")
    runs = label_runs(timed, [], ["_t"], floor_div("_t", DAY_US), ["condition"], "_run")
    return (runs.groupBy("_run", "condition")
                .agg(F.min("timestamp").alias("episode_start"),
                     F.max("timestamp").alias("episode_end"),
                     F.count(F.lit(1)).alias("observations"))
                .select("episode_start", "episode_end", "condition", "observations"))


def poll_coverage(weather_snapshots: DataFrame) -> DataFrame:
    """Per UTC day: polls, distinct observations, repeats and the longest gap."""
    day = F.to_date(micros_to_ntz(F.col("timestamp") * 1_000_000))
    per_obs = (weather_snapshots.groupBy(day.alias("obs_date"), "timestamp")
                                .agg(F.count(F.lit(1)).alias("_polls")))
    w = Window.partitionBy("obs_date").orderBy("timestamp")
    gaps = per_obs.withColumn("_gap", F.col("timestamp") - F.lag("timestamp").over(w))
    out = gaps.groupBy("obs_date").agg(
        F.sum("_polls").alias("polls"),
        F.count("timestamp").alias("observations"),
        F.max("_gap").alias("_max_gap"))
    return out.select("obs_date", "polls", "observations",
                      (F.col("polls") - F.col("observations")).alias("repeated"),
                      floor_div("_max_gap", 60).alias("max_gap_minutes"))
