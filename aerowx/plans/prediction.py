"""Whether delays can be predicted: features known in time, and a backtest month by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.timefn import epoch_seconds_to_ntz
from aerowx.operators.dedup import keep_first
from aerowx.operators.nearest import CellIndex, attach_by_time
from aerowx.plans.models import classifier_features, fit_classifier
from aerowx.plans.staging import (
    FLIGHT_KEY,
    add_flight_times,
    latest_snapshot_order,
    normalize_weather,
    stage_flights,
    with_timestamp,
)
from aerowx.schemas import WEATHER_OBSERVATION_FIELDS, WEATHER_VALUE_COLUMNS
from aerowx.session import materialize


def _board_state(snapshots: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Newest snapshot of each flight among those that had landed at its cutoff."""
    known = with_timestamp(snapshots).join(cutoffs, FLIGHT_KEY).where(F.col("landed_at") <= F.col("cutoff"))
    newest = add_flight_times(keep_first(known, FLIGHT_KEY, latest_snapshot_order()))
    return newest.select(*FLIGHT_KEY, "flightAIRLINE_NAME", "flightIATA_PORT", "flightSTATUS",
                         F.col("flightDIFF_TIME").alias("announced_delay"))


def _preference() -> Column:
    """Smallest for the latest observation; among rows of one time, for the one that staging keeps."""
    ties = [part for c in WEATHER_OBSERVATION_FIELDS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return F.struct((-F.col("timestamp")).alias("rank"), *ties)


def known_weather(snapshots: DataFrame) -> DataFrame:
    """(landed_at, observation columns, weather_timestamp): the latest observation known from each landing time on.

    A running minimum within each landing day, joined with that of all days before. Only one row
    per day is ever ordered as a whole.
    """
    rows = normalize_weather(snapshots).where(F.col("timestamp").isNotNull()).select(
        "landed_at", F.to_date("landed_at").alias("day"), _preference().alias("best"))
    landings = rows.groupBy("day", "landed_at").agg(F.min("best").alias("best"))
    within = landings.withColumn("best", F.min("best").over(Window.partitionBy("day").orderBy("landed_at")))
    before = landings.groupBy("day").agg(F.min("best").alias("best")).select(
        "day", F.min("best").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    best = F.least("best", F.coalesce("earlier", "best"))
    return within.join(before, "day").select("landed_at", best.alias("best")).select(
        "landed_at", *[F.col(f"best.{c}").alias(c) for c in WEATHER_VALUE_COLUMNS],
        (-F.col("best.rank")).alias("seconds")) \
        .withColumn("weather_timestamp", epoch_seconds_to_ntz("seconds")).drop("seconds")


def features_before(flight_snapshots: DataFrame, weather_snapshots: DataFrame, minutes: int = 60) -> DataFrame:
    """Each flight's outcome beside what was known ``minutes`` before its scheduled time.

    One row per staged flight with a known delay. Board and weather columns come only from rows that had landed
    at that cutoff and are NULL if there were none; later rows can change the outcome alone.
    """
    cutoff = F.col("flightSCHED_DATETIME") - F.expr(f"INTERVAL {minutes} MINUTES")
    flights = materialize(stage_flights(flight_snapshots).where(F.col("flightDIFF_TIME").isNotNull()).select(
        *FLIGHT_KEY, "flightSCHED_DATETIME", "flightIS_DELAYED", cutoff.alias("cutoff")), "outcomes")
    board = _board_state(flight_snapshots, flights.select(*FLIGHT_KEY, "cutoff"))
    index = CellIndex.of(known_weather(weather_snapshots), "landed_at", [*WEATHER_VALUE_COLUMNS, "weather_timestamp"])
    seen = attach_by_time(flights, index, "cutoff", mode="backward", match_time_col="known_since", distance_col=None,
                          keep_left_if_empty=True)
    return seen.join(board, FLIGHT_KEY, "left").select(
        *FLIGHT_KEY, "flightSCHED_DATETIME", "flightIS_DELAYED", "flightAIRLINE_NAME", "flightIATA_PORT", "flightSTATUS",
        "announced_delay", *WEATHER_VALUE_COLUMNS, "weather_timestamp")


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def backtest(enriched: DataFrame) -> DataFrame:
    """Predict each month's delays with a model of all earlier months.

    One row per month but the first, with precision, recall and accuracy beside the accuracy
    of always predicting the outcome that was more frequent before. Flights with an unknown delay are left out.
    """
    month = F.date_format("flightSCHED_DATETIME", "yyyy-MM")
    flights = materialize(classifier_features(enriched.where(F.col("flightDIFF_TIME").isNotNull()))
                          .withColumn("month", month), "classifier-features")
    months = flights.groupBy("month").agg(F.count("*").alias("n"), F.sum("label").alias("late")).orderBy("month").collect()
    tested = []
    for i, row in enumerate(months[1:], 1):  # one model for each calendar month
        before = sum(m.n for m in months[:i])
        usual = 1.0 if 2 * sum(m.late for m in months[:i]) > before else 0.0
        model = fit_classifier(flights.where(F.col("month") < row.month))
        scored = model.transform(flights.where(F.col("month") == row.month).withColumn("weight", F.lit(1.0)))
        tested.append(scored.select("month", "label", "prediction", F.lit(before).cast("long").alias("train_flights"),
                                    F.lit(usual).alias("usual")))
    if not tested:
        nothing = flights.where("false").select("month", "label", F.col("label").alias("prediction"),
                                                F.lit(0).cast("long").alias("train_flights"), F.col("label").alias("usual"))
        tested = [nothing]
    late, said = F.col("label") == 1, F.col("prediction") == 1
    counted = reduce(DataFrame.union, tested).groupBy("month", "train_flights").agg(
        F.count("*").alias("flights"), F.count_if(late).alias("delayed"), F.count_if(said).alias("predicted_delayed"),
        F.count_if(late & said).alias("true_positives"), F.avg((late == said).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.col("usual")).cast("double")).alias("baseline_accuracy"))
    return counted.select(
        "month", "train_flights", "flights", "delayed", "predicted_delayed", "true_positives",
        _ratio(F.col("true_positives"), F.col("predicted_delayed")).alias("precision"),
        _ratio(F.col("true_positives"), F.col("delayed")).alias("recall"), "accuracy", "baseline_accuracy")
