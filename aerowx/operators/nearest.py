"""Nearest-time and as-of joins without a cross product.

Every observation ``i`` (unique times ``t_i``) owns the cell of query times
for which it is the answer:

* nearest, ties to the earlier observation: ``2q > t_(i-1) + t_i`` and
  ``2q <= t_i + t_(i+1)``;
* backward as-of (latest at or before): ``t_i <= q < t_(i+1)``.

The cells are disjoint and cover the time line, so a query time matches at
most one of them.  The neighbours ``t_(i-1)``, ``t_(i+1)`` come from the
distributed sequence scan in :mod:`aerowx.operators.sequence`.  Cells are
spread over fixed-width time buckets (a cell spanning a gap of the series is
copied into each bucket it covers; the copies number at most the cells plus
the buckets), and the left side is joined on its bucket with the exact cell
condition.  This is an equi-join plus a filter: no cartesian product, no
nested-loop join, and an unlimited search distance that stays exact across
any gap in the observations.

The cell table grows with the observations only.  It is materialised once,
counted, and broadcast when that count proves it small, so the large left
side is joined in place without a shuffle; otherwise it is joined by a
shuffled hash or sort-merge join on the bucket, where adaptive execution can
split a skewed bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.functions.timefn import floor_div, micros_to_ntz, ntz_to_micros
from aerowx.operators.sequence import with_neighbors
from aerowx.session import materialize

DAY_US = 86_400 * 1_000_000
# Upper bound on the serialized size of a broadcast cell table.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def _row_width(schema: T.StructType) -> int:
    """Rough upper estimate of the in-memory bytes of one row."""
    width = 16
    for f in schema.fields:
        width += 64 if isinstance(f.dataType, T.StringType) else 16
    return width


def build_cells(right: DataFrame, right_time: str, value_cols: Sequence[str]) -> DataFrame:
    """Observations with their neighbours' times in microseconds.

    ``right`` must hold at most one row per non-NULL ``right_time``; rows with
    a NULL time are dropped.  The result is materialised to shared storage so
    its size can be checked and it can be reused by several joins.
    """
    obs = (right.filter(F.col(right_time).isNotNull())
                .select(*value_cols, F.col(right_time).alias("_obs_time"))
                .withColumn("_t", ntz_to_micros("_obs_time")))
    obs = with_neighbors(obs, [], ["_t"], floor_div("_t", DAY_US), ["_t"],
                         prev_prefix="_prev", next_prefix="_next")
    return materialize(obs.withColumnRenamed("_prev_t", "_t_prev")
                          .withColumnRenamed("_next_t", "_t_next"), "cells")


class CellIndex:
    """A materialised cell table plus the statistics the join plan needs."""

    def __init__(self, cells: DataFrame, value_cols: Sequence[str]):
        self.cells = cells
        self.value_cols = list(value_cols)
        stats = cells.agg(F.count(F.lit(1)).alias("n"), F.min("_t").alias("lo"),
                          F.max("_t").alias("hi")).first()
        self.count = int(stats["n"])
        self.t_min = stats["lo"]
        self.t_max = stats["hi"]
        if self.count:
            span = self.t_max - self.t_min
            # About one cell boundary per bucket on average.
            self.width = max(1_000_000, int(math.ceil(span / self.count)) or 1)
            self.b_min = self.t_min // self.width
            self.b_max = self.t_max // self.width
        else:
            self.width, self.b_min, self.b_max = 1_000_000, 0, 0

    @classmethod
    def of(cls, right: DataFrame, right_time: str, value_cols: Sequence[str]) -> "CellIndex":
        return cls(build_cells(right, right_time, value_cols), value_cols)

    def _bucket(self, micros: Column) -> Column:
        """Bucket of a time, clamped to the buckets holding observations; NULL stays NULL."""
        b = floor_div(micros, self.width)
        return F.when(micros.isNotNull(), F.least(F.greatest(b, F.lit(self.b_min)), F.lit(self.b_max)))

    def exploded(self, mode: str, broadcast_bytes: int) -> DataFrame:
        """Cells copied into every bucket their query interval covers."""
        t, prev_t, next_t = F.col("_t"), F.col("_t_prev"), F.col("_t_next")
        if mode == "nearest":
            lo = floor_div(prev_t + t, 2)
            hi = floor_div(t + next_t, 2)
        elif mode == "backward":
            lo = t
            hi = next_t - 1
        else:
            raise ValueError(f"unknown mode {mode!r}")
        b_lo = F.coalesce(self._bucket(lo), F.lit(self.b_min))
        b_hi = F.coalesce(self._bucket(hi), F.lit(self.b_max))
        if mode == "backward":
            b_lo = self._bucket(t)
        out = self.cells.withColumn("_b", F.explode(F.sequence(b_lo, b_hi)))
        rows = self.count * 2 + (self.b_max - self.b_min + 1)
        if rows * _row_width(out.schema) <= broadcast_bytes:
            out = F.broadcast(out)
        return out

    def condition(self, mode: str, q: Column) -> Column:
        t, prev_t, next_t = F.col("_t"), F.col("_t_prev"), F.col("_t_next")
        if mode == "nearest":
            return ((prev_t.isNull() | (q * 2 > prev_t + t))
                    & (next_t.isNull() | (q * 2 <= t + next_t)))
        return (q >= t) & (next_t.isNull() | (q < next_t))


def attach_by_time(left: DataFrame, index: CellIndex, left_time: str | Column, mode: str = "nearest",
                   match_time_col: str = "weather_timestamp", distance_col: str | None = "diff",
                   tolerance_seconds: int | None = None, keep_left_if_empty: bool = False,
                   broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Attach to each ``left`` row the cell owner for its time.

    ``mode`` is ``"nearest"`` (both directions, ties to the earlier
    observation) or ``"backward"`` (latest observation at or before).
    ``distance_col`` gets the absolute distance in whole minutes, truncated.
    Left rows with a NULL time, or no owner, keep NULL observation columns.
    With ``tolerance_seconds`` a match farther away than that is dropped to
    NULL.  When there are no observations at all the result is empty unless
    ``keep_left_if_empty``.
    """
    q_expr = F.col(left_time) if isinstance(left_time, str) else left_time
    value_cols = index.value_cols
    out_cols = [F.col(c) for c in left.columns]
    if index.count == 0:
        if not keep_left_if_empty:
            left = left.limit(0)
        extra = [F.lit(None).cast(f.dataType).alias(f.name)
                 for f in index.cells.schema.fields if f.name in value_cols]
        extra.append(F.lit(None).cast("timestamp_ntz").alias(match_time_col))
        if distance_col:
            extra.append(F.lit(None).cast("int").alias(distance_col))
        return left.select(*out_cols, *extra)

    probe = (left.withColumn("_q", ntz_to_micros(q_expr))
                 .withColumn("_qb", index._bucket(F.col("_q"))))
    cells = index.exploded(mode, broadcast_bytes)
    cond = (F.col("_qb") == F.col("_b")) & index.condition(mode, F.col("_q"))
    joined = probe.join(cells, on=cond, how="left")

    dist_us = F.abs(F.col("_q") - F.col("_t"))
    keep = F.lit(True) if tolerance_seconds is None else dist_us <= F.lit(tolerance_seconds * 1_000_000)
    keep = F.coalesce(keep, F.lit(False))
    values = [F.when(keep, F.col(c)).alias(c) for c in value_cols]
    values.append(F.when(keep, micros_to_ntz(F.col("_t"))).alias(match_time_col))
    if distance_col:
        values.append(F.when(keep, floor_div(dist_us, 60_000_000).cast("int")).alias(distance_col))
    return joined.select(*out_cols, *values)


def nearest_join(left: DataFrame, right: DataFrame, left_time: str | Column, right_time: str,
                 value_cols: Sequence[str] | None = None, **kwargs) -> DataFrame:
    """One-shot nearest-time join; see :func:`attach_by_time`."""
    if value_cols is None:
        value_cols = [c for c in right.columns if c != right_time]
    return attach_by_time(left, CellIndex.of(right, right_time, value_cols), left_time, **kwargs)
