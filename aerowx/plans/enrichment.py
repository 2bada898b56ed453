"""Enrichment: attach weather observations to staged flights.

The central job matches every staged flight with the observation nearest in
time to its scheduled datetime, looking both ways, ties going to the earlier
observation, with the distance in whole minutes.  Variants match against
the actual (status) time, only within a tolerance, after converting the
board's local times to UTC, or only backwards (latest observation at or
before).  All of them share one materialised cell index of the staged
weather (see :mod:`aerowx.operators.nearest`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions.timefn import micros_to_ntz, ntz_to_micros
from aerowx.operators.nearest import CellIndex, attach_by_time
from aerowx.operators.rangeagg import range_join_aggregate
from aerowx.plans.reports import delay_stats
from aerowx.schemas import ENRICHED_COLUMNS, STAGED_FLIGHT_COLUMNS, WEATHER_VALUE_COLUMNS


def weather_index(staged_weather: DataFrame) -> CellIndex:
    """Cell index of the staged observations (one row per observation time)."""
    return CellIndex.of(staged_weather, "timestamp", WEATHER_VALUE_COLUMNS)


def nearest_weather(flights: DataFrame, index: CellIndex, time_col: str | Column = "flightSCHED_DATETIME",
                    tolerance_seconds: int | None = None, keep_if_no_weather: bool = False) -> DataFrame:
    """Staged flights with the observation nearest to ``time_col`` and ``diff``."""
    out = attach_by_time(flights.select(*STAGED_FLIGHT_COLUMNS), index, time_col, mode="nearest",
                         tolerance_seconds=tolerance_seconds,
                         keep_left_if_empty=keep_if_no_weather)
    return out.select(*ENRICHED_COLUMNS)


def direction_nearest_weather(staged_flights: DataFrame, staged_weather: DataFrame,
                              direction: str) -> DataFrame:
    """One direction's flights with their nearest observation."""
    flights = staged_flights.filter(F.col("direction") == direction)
    return nearest_weather(flights, weather_index(staged_weather))


def enriched_flights(staged_flights: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Both directions' flights with their nearest observation."""
    return nearest_weather(staged_flights, weather_index(staged_weather))


def nearest_weather_within(staged_flights: DataFrame, staged_weather: DataFrame,
                           tolerance_minutes: int = 30) -> DataFrame:
    """Nearest observation only when within ``tolerance_minutes``; flights always kept."""
    return nearest_weather(staged_flights, weather_index(staged_weather),
                           tolerance_seconds=tolerance_minutes * 60, keep_if_no_weather=True)


def weather_at_actual_time(staged_flights: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Nearest observation to the status (actual) datetime instead of the scheduled one."""
    return nearest_weather(staged_flights, weather_index(staged_weather),
                           time_col="flightSTATUS_DATETIME")


def _utc_offset_us(utc_micros: Column, zone: str) -> Column:
    """Offset of ``zone`` from UTC, in microseconds, at a UTC instant."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), micros_to_ntz(utc_micros))
    return ntz_to_micros(local) - utc_micros


def with_board_time_as_utc(df: DataFrame, local_col: str, board_tz: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the board wall time ``local_col`` in ``board_tz`` as UTC wall time.

    The two candidate instants use the offsets in force a day before and a
    day after; a candidate is valid when the zone really shows that wall time
    at that instant.  The later valid candidate wins, so a time repeated when
    clocks go back takes its second occurrence.  A time skipped when clocks go
    forward has no valid candidate and takes the later one, too.  Each step
    is its own column so the optimiser evaluates every step once.
    """
    day = 86_400_000_000
    steps = (df.withColumn("_tz_t", ntz_to_micros(local_col))
               .withColumn("_tz_off_a", _utc_offset_us(F.col("_tz_t") - day, board_tz))
               .withColumn("_tz_off_b", _utc_offset_us(F.col("_tz_t") + day, board_tz))
               .withColumn("_tz_a", F.col("_tz_t") - F.col("_tz_off_a"))
               .withColumn("_tz_b", F.col("_tz_t") - F.col("_tz_off_b"))
               .withColumn("_tz_ok_a", _utc_offset_us(F.col("_tz_a"), board_tz) == F.col("_tz_off_a"))
               .withColumn("_tz_ok_b", _utc_offset_us(F.col("_tz_b"), board_tz) == F.col("_tz_off_b")))
    a, b = F.col("_tz_a"), F.col("_tz_b")
    chosen = (F.when(F.col("_tz_ok_a") & F.col("_tz_ok_b"), F.greatest(a, b))
               .when(F.col("_tz_ok_a"), a)
               .when(F.col("_tz_ok_b"), b)
               .otherwise(F.greatest(a, b)))
    out = steps.withColumn(out_col, F.when(F.col("_tz_t").isNotNull(), micros_to_ntz(chosen)))
    return out.drop("_tz_t", "_tz_off_a", "_tz_off_b", "_tz_a", "_tz_b", "_tz_ok_a", "_tz_ok_b")


def board_timezone_alignment(staged_flights: DataFrame, staged_weather: DataFrame,
                             board_tz: str = "Europe/Berlin") -> DataFrame:
    """Nearest observation to the scheduled time read as ``board_tz`` wall time."""
    flights = with_board_time_as_utc(staged_flights.select(*STAGED_FLIGHT_COLUMNS),
                                     "flightSCHED_DATETIME", board_tz, "_sched_utc")
    out = attach_by_time(flights, weather_index(staged_weather), "_sched_utc", mode="nearest")
    return out.select(*ENRICHED_COLUMNS)


def weather_asof_backward(staged_flights: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Latest observation at or before the scheduled time, with ``lag_minutes``."""
    flights = staged_flights.select("direction", "flightID", "flightSCHED_DATETIME")
    out = attach_by_time(flights, weather_index(staged_weather), "flightSCHED_DATETIME",
                         mode="backward", distance_col="lag_minutes", keep_left_if_empty=True)
    return out.select("direction", "flightID", "flightSCHED_DATETIME", *WEATHER_VALUE_COLUMNS,
                      "weather_timestamp", "lag_minutes")


def weather_before_departure(staged_flights: DataFrame, staged_weather: DataFrame,
                             minutes: int = 60) -> DataFrame:
    """Mean weather over the ``minutes`` before each departure's scheduled time."""
    deps = (staged_flights.filter((F.col("direction") == "departures")
                                  & F.col("flightSCHED_DATETIME").isNotNull())
                          .select("flightID", "flightSCHED_DATETIME"))
    obs = staged_weather.select(F.col("timestamp").alias("_obs_time"), "temp", "wind_speed",
                                "rain", "is_dark")
    aggs = [F.count("_obs_time").alias("observations"),
            F.avg("temp").alias("avg_temp"),
            F.avg("wind_speed").alias("avg_wind"),
            F.max("rain").alias("max_rain"),
            F.max(F.col("is_dark").cast("int")).cast("boolean").alias("any_dark")]
    return range_join_aggregate(deps, obs, ["flightID", "flightSCHED_DATETIME"],
                                "flightSCHED_DATETIME", "_obs_time",
                                before_us=minutes * 60_000_000, after_us=0, aggregates=aggs)


def condition_change_impact(staged_flights: DataFrame, staged_weather: DataFrame,
                            minutes: int = 60) -> DataFrame:
    """Delays of flights after a weather condition change versus in stable weather.

    A flight's hour before its scheduled time is ``changing`` when the
    observations in ``[sched - minutes, sched]`` show more than one
    condition, ``stable`` when they show one, and NULL when there are none.
    One row per (direction, weather_state) with flights, delayed, delay_rate
    and avg_delay.
    """
    flights = (staged_flights.filter(F.col("flightSCHED_DATETIME").isNotNull())
                             .select("direction", "flightID", "flightSCHED_DATETIME",
                                     "flightIS_DELAYED", "flightDIFF_TIME"))
    obs = staged_weather.select(F.col("timestamp").alias("_obs_time"), "condition")
    per_flight = range_join_aggregate(
        flights, obs, ["direction", "flightID", "flightIS_DELAYED", "flightDIFF_TIME"],
        "flightSCHED_DATETIME", "_obs_time", before_us=minutes * 60_000_000, after_us=0,
        aggregates=[F.count("_obs_time").alias("_n"),
                    F.countDistinct("condition").alias("_conditions")])
    state = (F.when(F.col("_n") == 0, F.lit(None))
              .when(F.col("_conditions") > 1, F.lit("changing"))
              .otherwise(F.lit("stable")))
    return per_flight.groupBy("direction", state.alias("weather_state")).agg(*delay_stats())
