"""Aggregates over a time range relative to each row, without a cross join.

``range_join_aggregate`` aggregates, for every left row, the right rows whose
time lies in ``[q - before, q + after]``.  Right rows are copied into the
fixed-width buckets their reach covers (each into at most
``1 + (before + after) / width`` buckets), the left side is joined on its
own bucket with the exact range condition, and the matches are aggregated
per left row.  When the right side is proven small by a count it is
broadcast, so the left side is never shuffled for the join.

``trailing_window`` computes, for rows of one ordered series, aggregates of
the rows in ``(t - length, t]``: each row is also copied into the next
bucket as context, so a range window per bucket sees the full trailing span
without ordering the whole series in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.timefn import floor_div, ntz_to_micros

DEFAULT_BROADCAST_ROWS = 2_000_000


def range_join_aggregate(left: DataFrame, right: DataFrame, left_key: Sequence[str],
                         left_time: str, right_time: str, before_us: int, after_us: int,
                         aggregates: Sequence[Column], width_us: int | None = None,
                         broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per ``left_key`` row: ``aggregates`` over right rows in ``[q - before, q + after]``.

    ``left_key`` must identify left rows.  Left rows with a NULL time or no
    right row in range are kept, and aggregates see no rows for them.
    """
    width = width_us or max(before_us + after_us, 60_000_000)
    reach = (before_us + after_us) // width + 1
    r = (right.filter(F.col(right_time).isNotNull())
              .withColumn("_rt", ntz_to_micros(right_time)))
    # A right row at t serves left times in [t - after, t + before].
    r = r.withColumn("_rb", F.explode(F.sequence(floor_div(F.col("_rt") - after_us, width),
                                                 floor_div(F.col("_rt") + before_us, width))))
    n_right = right.count()
    if n_right * (reach + 1) <= broadcast_rows:
        r = F.broadcast(r)
    q = ntz_to_micros(left_time)
    probe = left.withColumn("_q", q).withColumn("_qb", floor_div(F.col("_q"), width))
    cond = ((F.col("_qb") == F.col("_rb"))
            & (F.col("_rt") >= F.col("_q") - before_us)
            & (F.col("_rt") <= F.col("_q") + after_us))
    joined = probe.join(r, on=cond, how="left")
    return joined.groupBy(*left_key).agg(*aggregates)


def trailing_window(df: DataFrame, time_col: str, length_us: int,
                    aggregates: Callable[[Window], Sequence[Column]],
                    width_us: int | None = None) -> DataFrame:
    """Add trailing aggregates over ``(t - length, t]`` to every row of ``df``.

    ``aggregates`` receives the range window and returns aliased columns.
    """
    width = width_us or max(length_us, 60_000_000)
    span = length_us // width + 1
    base = df.withColumn("_t", ntz_to_micros(time_col)).withColumn("_own", floor_div(F.col("_t"), width))
    copies = base.withColumn("_wb", F.explode(F.sequence(F.col("_own"), F.col("_own") + span)))
    w = (Window.partitionBy("_wb").orderBy("_t")
               .rangeBetween(-(length_us - 1), Window.currentRow))
    out = copies.select("*", *aggregates(w))
    return out.filter(F.col("_wb") == F.col("_own")).drop("_t", "_own", "_wb")
