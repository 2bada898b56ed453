"""How far weather forecasts agree with what was then observed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import epoch_seconds_to_ntz
from aerowx.functions.timefn import floor_div, ntz_to_micros
from aerowx.operators.dedup import keep_first
from aerowx.operators.nearest import CellIndex, attach_by_time
from aerowx.plans.staging import normalize_weather, stage_weather, weather_dedup_order

DAY_US = 86_400_000_000
COMPARED = ["condition", "temp", "wind_speed"]


def stage_forecasts(forecasts: DataFrame) -> DataFrame:
    """One typed row per run (``issued_at``) and forecast time, picked as among repeated observations."""
    typed = normalize_weather(forecasts).withColumn("timestamp", epoch_seconds_to_ntz("timestamp"))
    return keep_first(typed, ["issued_at", "timestamp"], weather_dedup_order())


def forecast_accuracy(forecasts: DataFrame, observations: DataFrame, tolerance_minutes: int = 30) -> DataFrame:
    """Hit rates and errors by full days from the forecast's issue to the time it is for.

    A forecast is compared with the observation nearest its time, and left out if
    none is within the tolerance.  ``persistence_hit_rate`` is what one gets by expecting
    the weather at the time of issue to stay; a forecast is of use where it does better.
    """
    index = CellIndex.of(stage_weather(observations), "timestamp", COMPARED)
    ahead = stage_forecasts(forecasts).where("timestamp >= issued_at").select(
        "issued_at", "timestamp", *[F.col(c).alias(f"expected_{c}") for c in COMPARED])
    pairs = attach_by_time(ahead, index, "timestamp", match_time_col="observed_at", distance_col=None,
                           tolerance_seconds=60 * tolerance_minutes).where("observed_at is not null")
    at_issue = attach_by_time(ahead.select("issued_at").distinct(), index, "issued_at", mode="backward",
                              distance_col=None).select("issued_at", F.col("condition").alias("condition_at_issue"))
    days = floor_div(ntz_to_micros("timestamp") - ntz_to_micros("issued_at"), DAY_US).cast("int")

    def share(expected: str):
        return F.avg(F.coalesce(F.col(expected) == F.col("condition"), F.lit(False)).cast("int"))

    temp, wind = F.col("expected_temp") - F.col("temp"), F.col("expected_wind_speed") - F.col("wind_speed")
    return pairs.join(at_issue, "issued_at").groupBy(days.alias("days_ahead")).agg(
        F.count("*").alias("forecasts"), share("expected_condition").alias("condition_hit_rate"),
        share("condition_at_issue").alias("persistence_hit_rate"), F.avg(temp).alias("temp_bias"),
        F.avg(F.abs(temp)).alias("temp_error"), F.avg(F.abs(wind)).alias("wind_error"))
