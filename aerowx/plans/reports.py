"""Delay reports over staged and enriched flights.

All reports are hash aggregations with map-side partial aggregation, so a
group holding a large share of the flights (one airline, one condition)
is combined before the shuffle.  Shares and z-scores are computed on the
already aggregated tables, whose size is bounded by the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weather variables related to delays, in report order.
WEATHER_VARIABLES = ["temp", "pressure", "humidity", "visibility", "wind_speed",
                     "cloudiness", "rain", "snow"]

# Precipitation bands (rain plus snow, last hour): lower bounds of light,
# moderate and heavy; exactly zero is "none".
PRECIPITATION_BANDS = [("light", 0.0), ("moderate", 1.0), ("heavy", 4.0)]
# Wind-speed bands in m/s: lower bounds of breeze, strong and gale.
WIND_BANDS = [("breeze", 2.0), ("strong", 8.0), ("gale", 14.0)]


def delay_stats() -> list[Column]:
    """flights, delayed, delay_rate and avg_delay of a group of flights."""
    flights = F.count(F.lit(1))
    delayed = F.count(F.when(F.col("flightIS_DELAYED"), F.lit(1)))
    return [flights.alias("flights"), delayed.alias("delayed"),
            (delayed / flights).alias("delay_rate"),
            F.avg("flightDIFF_TIME").alias("avg_delay")]


def delay_rate_by(enriched: DataFrame, group: Column | str, name: str | None = None) -> DataFrame:
    """Delay statistics per direction and one grouping expression."""
    g = F.col(group) if isinstance(group, str) else group
    label = name or (group if isinstance(group, str) else "group")
    return enriched.groupBy("direction", g.alias(label)).agg(*delay_stats())


def sched_hour(col: str = "flightSCHED_DATETIME") -> Column:
    return F.hour(col)


def precipitation_band() -> Column:
    p = F.col("rain") + F.col("snow")
    return (F.when(p.isNull(), F.lit(None))
             .when(p >= 4.0, "heavy").when(p >= 1.0, "moderate")
             .when(p > 0.0, "light").when(p == 0.0, "none"))


def wind_band() -> Column:
    w = F.col("wind_speed")
    return (F.when(w.isNull(), F.lit(None))
             .when(w >= 14.0, "gale").when(w >= 8.0, "strong")
             .when(w >= 2.0, "breeze").otherwise("calm"))


def flight_number_punctuality(staged: DataFrame) -> DataFrame:
    """Punctuality per reusable flight number (trailing white space ignored)."""
    number = F.regexp_replace("flightFLT", r"\s+$", "")
    return (staged.groupBy("direction", number.alias("flight_number"))
                  .agg(F.countDistinct("flightID").alias("flights"),
                       F.count(F.when(F.col("flightIS_DELAYED"), F.lit(1))).alias("delayed"),
                       F.avg("flightDIFF_TIME").alias("avg_delay"),
                       F.max("flightDIFF_TIME").alias("max_delay"))
                  .withColumn("delay_rate", F.col("delayed") / F.col("flights"))
                  .select("direction", "flight_number", "flights", "delayed", "delay_rate",
                          "avg_delay", "max_delay"))


def _long_form(df: DataFrame, keys: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """One row per input row and variable: ``keys``, variable, value (double)."""
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                      for v in variables])
    return df.select(*keys, F.inline(pairs))


def delay_weather_correlation(enriched: DataFrame) -> DataFrame:
    """Pearson correlation of delay minutes with each weather variable.

    Every (direction, variable) gets a row; pairs with either side NULL are
    left out of the statistics by conditional aggregates, not by filtering.
    """
    long = _long_form(enriched.withColumn("_delay", F.col("flightDIFF_TIME").cast("double")),
                      ["direction", "_delay"], WEATHER_VARIABLES)
    both = F.col("_delay").isNotNull() & F.col("value").isNotNull()
    agg = long.groupBy("direction", "variable").agg(
        F.count(F.when(both, F.lit(1))).alias("pairs"),
        F.corr(F.when(both, F.col("_delay")), F.when(both, F.col("value"))).alias("_r"),
        F.var_pop(F.when(both, F.col("_delay"))).alias("_vx"),
        F.var_pop(F.when(both, F.col("value"))).alias("_vy"))
    valid = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("direction", "variable", "pairs",
                      F.when(valid, F.col("_r")).alias("correlation"))


def delay_rollup(staged: DataFrame) -> DataFrame:
    """Flights and delayed counts over direction > airline > other airport."""
    keys = ["direction", "flightAIRLINE_NAME", "flightIATA_PORT"]
    agg = staged.rollup(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("flightIS_DELAYED"), F.lit(1))).alias("delayed"),
        F.grouping_id().alias("_gid"))
    level = F.lit(3) - F.bit_count(F.col("_gid")).cast("int")
    return agg.select(level.alias("level"), *keys, "flights", "delayed")


def top_delayed_flights(staged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most delayed flights per direction and scheduled date."""
    w = Window.partitionBy("direction", "flightSCHED_DATE").orderBy(
        F.col("flightDIFF_TIME").desc(), F.col("flightID").asc())
    ranked = (staged.filter(F.col("flightDIFF_TIME").isNotNull())
                    .withColumn("rank", F.row_number().over(w))
                    .filter(F.col("rank") <= k))
    return ranked.select("direction", "flightSCHED_DATE", "rank", "flightID", "flightFLT",
                         "flightAIRLINE_NAME", "flightDIFF_TIME")


def delay_histogram(staged: DataFrame, width: int = 15) -> DataFrame:
    """Flights per direction and ``width``-minute delay bucket."""
    d = F.col("flightDIFF_TIME")
    start = (d - F.pmod(d, F.lit(width))).cast("int")
    return (staged.filter(d.isNotNull())
                  .groupBy("direction", start.alias("bucket_start"))
                  .agg(F.count(F.lit(1)).alias("flights")))


def delayed_vs_ontime_weather(enriched: DataFrame) -> DataFrame:
    """Mean weather at the matched observation, delayed versus not delayed."""
    matched = enriched.filter(F.col("weather_timestamp").isNotNull())
    long = _long_form(matched, ["direction", "flightIS_DELAYED"], WEATHER_VARIABLES)
    return (long.groupBy("direction", "flightIS_DELAYED", "variable")
                .agg(F.count("value").alias("flights"), F.avg("value").alias("mean_value")))


def daily_delay_rates(staged: DataFrame) -> DataFrame:
    return (staged.groupBy("direction", "flightSCHED_DATE")
                  .agg(F.count(F.lit(1)).alias("flights"),
                       (F.count(F.when(F.col("flightIS_DELAYED"), F.lit(1))) / F.count(F.lit(1)))
                       .alias("delay_rate")))


def delay_anomaly_days(staged: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Days whose delay rate is more than ``threshold`` standard deviations off."""
    daily = daily_delay_rates(staged)
    w = Window.partitionBy("direction")
    scored = (daily.withColumn("_m", F.avg("delay_rate").over(w))
                   .withColumn("_s", F.stddev_pop("delay_rate").over(w)))
    out = scored.filter((F.col("_s") > 0)
                        & (F.abs(F.col("delay_rate") - F.col("_m")) > threshold * F.col("_s")))
    return out.select("direction", "flightSCHED_DATE", "flights", "delay_rate",
                      ((F.col("delay_rate") - F.col("_m")) / F.col("_s")).alias("z"))


def monthly_condition_report(enriched: DataFrame) -> DataFrame:
    """Flights, delay rate, mean delay and share by month and matched condition."""
    month = F.substring("flightSCHED_DATE", 1, 7)
    agg = enriched.groupBy(month.alias("month"), "condition").agg(*delay_stats())
    total = F.sum("flights").over(Window.partitionBy("month"))
    return agg.select("month", "condition", "flights", "delay_rate", "avg_delay",
                      (F.col("flights") / total).alias("share"))


def airline_port_share(staged: DataFrame) -> DataFrame:
    """Each airline's share of flights per direction and other airport."""
    agg = (staged.groupBy("direction", "flightIATA_PORT", "flightAIRLINE_NAME")
                 .agg(F.count(F.lit(1)).alias("flights")))
    total = F.sum("flights").over(Window.partitionBy("direction", "flightIATA_PORT"))
    return agg.withColumn("share", F.col("flights") / total)


def approx_delay_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delays per direction and month."""
    month = F.substring("flightSCHED_DATE", 1, 7)
    q = F.percentile_approx("flightDIFF_TIME", [0.5, 0.9, 0.99], accuracy)
    agg = (staged.filter(F.col("flightDIFF_TIME").isNotNull())
                 .groupBy("direction", month.alias("month"))
                 .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select("direction", "month", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def weekday_hour_profile(staged: DataFrame) -> DataFrame:
    """Delay rate and mean delay per direction, scheduled weekday (1 = Monday) and hour."""
    sched = F.col("flightSCHED_DATETIME")
    weekday = ((F.dayofweek(sched) + 5) % 7 + 1).alias("weekday")
    return (staged.filter(sched.isNotNull())
                  .groupBy("direction", weekday, F.hour(sched).alias("sched_hour"))
                  .agg(*delay_stats()))


def airline_monthly_trend(staged: DataFrame) -> DataFrame:
    """Monthly delay rate per direction and airline, with the change from the airline's previous month."""
    month = F.substring("flightSCHED_DATE", 1, 7)
    monthly = staged.groupBy("direction", "flightAIRLINE_NAME", month.alias("month")).agg(*delay_stats())
    w = Window.partitionBy("direction", "flightAIRLINE_NAME").orderBy("month")
    return (monthly.withColumn("prev_delay_rate", F.lag("delay_rate").over(w))
                   .withColumn("rate_change", F.col("delay_rate") - F.col("prev_delay_rate"))
                   .select("direction", "flightAIRLINE_NAME", "month", "flights", "delayed",
                           "delay_rate", "avg_delay", "rate_change"))


def seasonal_delay_baseline(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Each flight against its flight number's typical delay at that weekday and hour.

    The baseline is the approximate median delay (a value present in the
    group, rank within ``1 / accuracy`` of the exact one) of the flights
    sharing direction, flight number (trailing white space ignored),
    scheduled weekday (1 = Monday) and hour; ``deviation`` is the flight's
    delay minus it.  Flights without a delay or scheduled time are left out.
    """
    sched = F.col("flightSCHED_DATETIME")
    flights = (staged.filter(sched.isNotNull() & F.col("flightDIFF_TIME").isNotNull())
                     .select("direction", "flightID",
                             F.regexp_replace("flightFLT", r"\s+$", "").alias("flight_number"),
                             ((F.dayofweek(sched) + 5) % 7 + 1).alias("weekday"),
                             F.hour(sched).alias("sched_hour"), "flightDIFF_TIME"))
    keys = ["direction", "flight_number", "weekday", "sched_hour"]
    baseline = flights.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_flights"),
        F.percentile_approx("flightDIFF_TIME", 0.5, accuracy).alias("baseline_delay"))
    return (flights.join(baseline, keys)
                   .withColumn("deviation", F.col("flightDIFF_TIME") - F.col("baseline_delay"))
                   .select("direction", "flightID", *keys[1:], "flightDIFF_TIME", "group_flights",
                           "baseline_delay", "deviation"))
