"""Causes of delays: late aircraft against the weather, and whether the weather's effect is more than chance."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from aerowx.functions.timefn import ntz_to_micros
from aerowx.plans.enrichment import nearest_weather, weather_index
from aerowx.plans.staging import FLIGHT_KEY


def assigned_aircraft(reports: DataFrame) -> DataFrame:
    """(direction, flightID, registration) by each flight's latest report; flights without an aircraft are left out."""
    newest = F.max(F.struct("reported_at", F.upper(F.trim("registration")).alias("registration"))).alias("newest")
    return reports.groupBy(*FLIGHT_KEY).agg(newest).select(*FLIGHT_KEY, "newest.registration") \
        .where("registration != ''")


def delay_propagation(staged_flights: DataFrame, staged_weather: DataFrame, reports: DataFrame) -> DataFrame:
    """Each delayed arrival with the next departure of its aircraft on the same day.

    ``knock_on_minutes`` is the part of the departure's delay that the arrival's can explain, and ``condition``
    the weather nearest to the departure.
    """
    flights = staged_flights.where(F.col("flightSCHED_DATETIME").isNotNull()).join(assigned_aircraft(reports), FLIGHT_KEY)
    flights = flights.withColumn("time", ntz_to_micros("flightSCHED_DATETIME"))
    departure = F.when(F.col("direction") == "departures", F.struct(
        "time", "flightID", F.col("flightDIFF_TIME").alias("delay")))
    # Ordered backwards, the flights before a row are the later ones, and their minimum is a running one.
    later = Window.partitionBy("registration", "flightSCHED_DATE").orderBy(-F.col("time")) \
        .rangeBetween(Window.unboundedPreceding, -1)
    late = flights.withColumn("next", F.min(departure).over(later)).where(
        "direction = 'arrivals' and flightIS_DELAYED and next is not null")
    weather = nearest_weather(staged_flights.where(F.col("direction") == "departures"), weather_index(staged_weather),
                              keep_if_no_weather=True).select(F.col("flightID").alias("departure_id"), "condition")
    explained = F.greatest(F.least("arrival_delay", "departure_delay"), F.lit(0))
    return late.select(
        F.col("flightID").alias("arrival_id"), F.col("next.flightID").alias("departure_id"), "registration",
        F.col("flightDIFF_TIME").alias("arrival_delay"), F.col("next.delay").alias("departure_delay")) \
        .withColumn("knock_on_minutes", F.when(F.col("departure_delay").isNotNull(), explained)) \
        .join(weather, "departure_id", "left").select(
            "arrival_id", "departure_id", "registration", "arrival_delay", "departure_delay", "knock_on_minutes", "condition")


@F.pandas_udf(DoubleType())
def chi_square_tail(x: pd.Series) -> pd.Series:
    """Chance that a chi-square variable with one degree of freedom is at least ``x``."""
    return x.map(lambda value: math.erfc(math.sqrt(max(value, 0.0) / 2)), na_action="ignore")


def weather_effect_test(enriched: DataFrame) -> DataFrame:
    """Whether flights under each weather condition are delayed more often than chance explains.

    A Cochran-Mantel-Haenszel test per direction and condition: flights are compared only with others of the same
    airline and scheduled hour, so that busy hours and unpunctual airlines don't pass for weather. Flights
    with an unknown delay are left out. A value whose divisor is 0 is NULL.
    """
    stratum = ["direction", "flightAIRLINE_NAME", "hour"]
    cells = enriched.where(F.col("flightDIFF_TIME").isNotNull()).groupBy(
        "direction", "flightAIRLINE_NAME", F.hour("flightSCHED_DATETIME").alias("hour"), "condition").agg(
        F.count_if("flightIS_DELAYED").cast("double").alias("a"), F.count("*").cast("double").alias("under"))
    every = Window.partitionBy(*stratum)
    cells = cells.withColumns({"n": F.sum("under").over(every), "late": F.sum("a").over(every)}).selectExpr(
        "*", "under - a as b", "late - a as c", "n - under - late + a as d")
    sums = cells.groupBy("direction", "condition").agg(
        F.sum("under").cast("long").alias("flights"), F.sum("a").cast("long").alias("delayed"),
        F.expr("sum(a * d / n)").alias("with"), F.expr("sum(b * c / n)").alias("without"),
        F.expr("sum(a - under * late / n) filter (where n > 1)").alias("surplus"),
        F.expr("sum(under * (c + d) * late * (b + d) / (n * n * (n - 1))) filter (where n > 1)").alias("variance"))
    return sums.select(
        "direction", "condition", "flights", "delayed",
        F.when(F.col("without") > 0, F.col("with") / F.col("without")).alias("odds_ratio"),
        chi_square_tail(F.when(F.col("variance") > 0, F.col("surplus") * F.col("surplus") / F.col("variance"))).alias("p_value"))
