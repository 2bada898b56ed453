"""Flight history and feed-quality jobs over the raw snapshot log.

Per-flight sequences are scanned with the bucketed operators of
:mod:`aerowx.operators.sequence`, bucketed by crawl day within each flight:
a stale flight re-reported in every crawl is spread over one window
partition per day instead of one partition for its whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.parse import CLOCK_HH_MM
from aerowx.functions.timefn import epoch_seconds_to_ntz, floor_div, ntz_to_micros
from aerowx.operators.dedup import keep_first
from aerowx.operators.sequence import balanced_bucket, label_runs, with_neighbors
from aerowx.session import materialize
from aerowx.plans.staging import FLIGHT_KEY, latest_snapshot_order, with_timestamp
from aerowx.schemas import FLIGHT_RECORD_FIELDS

DAY_S = 86_400
# The record columns that make up a flight's board state (all but the key
# and the crawl time).
STATE_COLUMNS = [c for c in FLIGHT_RECORD_FIELDS if c not in ("flightID", "badge_id")]
TEXT_COLUMNS = FLIGHT_RECORD_FIELDS + ["direction", "source_file"]


def crawl_sequence(snapshots: DataFrame) -> DataFrame:
    """One snapshot per (direction, flightID, crawl time), NULL crawl times dropped.

    Among snapshots sharing a crawl time the one the latest-snapshot rule
    ranks first is kept.
    """
    typed = with_timestamp(snapshots).filter(F.col("timestamp").isNotNull())
    return keep_first(typed, FLIGHT_KEY + ["timestamp"], latest_snapshot_order())


def _day(col: str = "timestamp") -> Column:
    return floor_div(col, DAY_S)


def status_change_log(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose (status, status time) differ from the previous crawl's."""
    seq = crawl_sequence(snapshots).withColumn("_has", F.lit(True))
    paired = with_neighbors(seq, FLIGHT_KEY, ["timestamp"], _day(),
                            ["flightSTATUS", "flightSTATUS_TIME", "_has"], prev_prefix="prev_",
                            next_prefix=None)
    changed = (F.col("prev__has").isNull()
               | ~F.col("flightSTATUS").eqNullSafe(F.col("prev_flightSTATUS"))
               | ~F.col("flightSTATUS_TIME").eqNullSafe(F.col("prev_flightSTATUS_TIME")))
    return (paired.filter(changed)
                  .select("direction", "flightID", "timestamp", "flightSTATUS", "flightSTATUS_TIME",
                          F.col("prev_flightSTATUS").alias("prev_status"),
                          F.col("prev_flightSTATUS_TIME").alias("prev_status_time")))


def gate_changes(snapshots: DataFrame) -> DataFrame:
    """Every change of a departure's gate between consecutive gated crawls."""
    seq = crawl_sequence(snapshots.filter(F.col("direction") == "departures"))
    gated = seq.filter(F.col("flightGATE").isNotNull())
    paired = with_neighbors(gated, FLIGHT_KEY, ["timestamp"], _day(), ["flightGATE"],
                            prev_prefix="prev_", next_prefix=None)
    return (paired.filter(F.col("prev_flightGATE").isNotNull()
                          & (F.col("prev_flightGATE") != F.col("flightGATE")))
                  .select("flightID", "timestamp", F.col("prev_flightGATE").alias("from_gate"),
                          F.col("flightGATE").alias("to_gate")))


def status_time_revisions(snapshots: DataFrame) -> DataFrame:
    """How often each flight's announced ``HH:mm`` status time changed."""
    seq = crawl_sequence(snapshots).filter(F.col("flightSTATUS_TIME").rlike(CLOCK_HH_MM))
    paired = with_neighbors(seq, FLIGHT_KEY, ["timestamp"], _day(), ["flightSTATUS_TIME"],
                            prev_prefix="prev_", next_prefix=None)
    revised = F.col("prev_flightSTATUS_TIME").isNotNull() & (
        F.col("prev_flightSTATUS_TIME") != F.col("flightSTATUS_TIME"))
    return (paired.groupBy(*FLIGHT_KEY)
                  .agg(F.count(F.lit(1)).alias("reports"),
                       F.count(F.when(revised, F.lit(1))).alias("revisions"),
                       F.min_by("flightSTATUS_TIME", "timestamp").alias("first_time"),
                       F.max_by("flightSTATUS_TIME", "timestamp").alias("last_time")))


def flight_state_history(snapshots: DataFrame) -> DataFrame:
    """Type-2 history: one version per run of crawls with identical board state."""
    seq = crawl_sequence(snapshots)
    runs = label_runs(seq, FLIGHT_KEY, ["timestamp"], _day(), STATE_COLUMNS, "_run")
    versions = (runs.groupBy(*FLIGHT_KEY, "_run")
                    .agg(F.min("timestamp").alias("valid_from"),
                         F.min_by(F.struct(*STATE_COLUMNS), "timestamp").alias("_state")))
    paired = with_neighbors(versions, FLIGHT_KEY, ["valid_from"], _day("valid_from"), ["valid_from"],
                            prev_prefix="_prev_", next_prefix="_next_")
    return paired.select(*FLIGHT_KEY, "valid_from", F.col("_next_valid_from").alias("valid_to"),
                         F.col("_next_valid_from").isNull().alias("is_current"),
                         *[F.col("_state")[c].alias(c) for c in STATE_COLUMNS])


def late_snapshot_audit(snapshots: DataFrame) -> DataFrame:
    """Snapshots that landed after a newer snapshot of the same flight had landed."""
    typed = (with_timestamp(snapshots).filter(F.col("timestamp").isNotNull())
             .select(*FLIGHT_KEY, "timestamp", "landed_at", "source_file").distinct()
             .withColumn("_landed", ntz_to_micros("landed_at")))
    # Newest crawl among snapshots landed strictly earlier, per flight: a
    # running maximum per landing day plus the maximum of earlier days.
    day = floor_div("_landed", DAY_S * 1_000_000)
    data = typed.withColumn("_lday", day)
    w = (Window.partitionBy(*FLIGHT_KEY, "_lday").orderBy("_landed")
               .rangeBetween(Window.unboundedPreceding, -1))
    data = data.withColumn("_local_max", F.max("timestamp").over(w))
    days = data.groupBy(*FLIGHT_KEY, "_lday").agg(F.max("timestamp").alias("_day_max"))
    dw = Window.partitionBy(*FLIGHT_KEY).orderBy("_lday").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.max("_day_max").over(dw)).drop("_day_max")
    joined = data.join(days, [*FLIGHT_KEY, "_lday"])
    newer_landed_before = F.greatest(F.col("_local_max"), F.col("_before"))
    return (joined.filter(newer_landed_before > F.col("timestamp"))
                  .select(*FLIGHT_KEY, "timestamp", "landed_at", "source_file"))


def duplicate_snapshot_report(snapshots: DataFrame) -> DataFrame:
    """Rows, distinct rows and exact repeats per landed file."""
    distinct_rows = snapshots.groupBy(*snapshots.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy("source_file")
                         .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
                         .withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_rows")))


def crawl_coverage(snapshots: DataFrame) -> DataFrame:
    """Snapshots and distinct flights per direction and UTC crawl hour."""
    typed = with_timestamp(snapshots).filter(F.col("timestamp").isNotNull())
    hour = epoch_seconds_to_ntz(F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(3600)))
    return (typed.groupBy("direction", hour.alias("crawl_hour"))
                 .agg(F.count(F.lit(1)).alias("snapshots"),
                      F.countDistinct("flightID").alias("flights")))


def approx_daily_distinct_flights(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Snapshots and approximate distinct flights per direction and UTC crawl date."""
    typed = with_timestamp(snapshots).filter(F.col("timestamp").isNotNull())
    date = F.to_date(epoch_seconds_to_ntz("timestamp"))
    return (typed.groupBy("direction", date.alias("crawl_date"))
                 .agg(F.count(F.lit(1)).alias("snapshots"),
                      F.approx_count_distinct("flightID", rsd).alias("approx_flights")))


def flight_data_profile(snapshots: DataFrame) -> DataFrame:
    """Missing, empty and distinct values and longest value of each text column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in TEXT_COLUMNS])
    long = snapshots.select(F.inline(pairs))
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("nulls"),
        F.count(F.when(F.col("value").rlike(r"^\s*$"), F.lit(1))).alias("empties"),
        F.countDistinct("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"))


def delay_episodes(staged: DataFrame) -> DataFrame:
    """Runs of consecutive delayed flights in scheduled order per direction."""
    timed = (staged.filter(F.col("flightSCHED_DATETIME").isNotNull())
                   .select("direction", "flightID", "flightSCHED_DATETIME", "flightIS_DELAYED",
                           "flightDIFF_TIME")
                   .withColumn("_t", ntz_to_micros("flightSCHED_DATETIME")))
    # Balanced buckets of the scheduled order: a scheduled time shared by a
    # large share of the flights is still split across tasks.
    timed = materialize(timed, "scheduled-order")
    bucket = balanced_bucket(timed, ["direction", "_t", "flightID"])
    runs = label_runs(timed, ["direction"], ["_t", "flightID"], bucket, ["flightIS_DELAYED"], "_run")
    delayed = runs.filter(F.col("flightIS_DELAYED"))
    return (delayed.groupBy("direction", "_run")
                   .agg(F.min_by("flightID", F.struct("_t", "flightID")).alias("first_flight"),
                        F.min("flightSCHED_DATETIME").alias("episode_start"),
                        F.max("flightSCHED_DATETIME").alias("episode_end"),
                        F.count(F.lit(1)).alias("flights"),
                        F.max("flightDIFF_TIME").alias("max_delay"))
                   .drop("_run"))
