"""Scans over an ordered sequence without putting the sequence in one task.

Previous/next-row lookups and run detection need the whole order, which a
plain ``Window.orderBy`` without ``partitionBy`` would gather into a single
task.  Here the order is cut into buckets (a coarse, monotone function of the
leading sort column, such as the day).  Each bucket is scanned by its own
window; a summary with one row per bucket carries the last row of the
previous bucket and the first row of the next one across bucket borders,
including over empty buckets.  The summary grows with the number of buckets
(the time span divided by the bucket width), not with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbors(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
                   bucket: Column, value_cols: Sequence[str],
                   prev_prefix: str = "prev_", next_prefix: str | None = "next_") -> DataFrame:
    """Add the previous (and next) row's ``value_cols`` along ``order_cols``.

    Rows are ordered within each ``partition_cols`` group by ``order_cols``
    ascending, which must be a total order without NULLs.  ``bucket`` must be
    non-decreasing along that order.  The first row of a group gets NULL
    previous values, the last row NULL next values.
    """
    part = list(partition_cols)
    order = [F.col(c).asc() for c in order_cols]
    rowkey = F.struct(*[F.col(c) for c in order_cols])
    payload = F.struct(*[F.col(c) for c in value_cols])

    data = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*part, "_bucket").orderBy(*order)
    data = (data.withColumn("_in_prev", F.lag(payload).over(w))
                .withColumn("_in_next", F.lead(payload).over(w))
                .withColumn("_pos", F.row_number().over(w))
                .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))

    summary = (df.withColumn("_bucket", bucket)
                 .groupBy(*part, "_bucket")
                 .agg(F.min_by(payload, rowkey).alias("_first_row"),
                      F.max_by(payload, rowkey).alias("_last_row")))
    sw = Window.partitionBy(*part).orderBy("_bucket")
    summary = (summary.withColumn("_carry_prev", F.lag("_last_row").over(sw))
                      .withColumn("_carry_next", F.lead("_first_row").over(sw))
                      .select(*part, "_bucket", "_carry_prev", "_carry_next"))

    joined = data.join(summary, on=[*part, "_bucket"], how="left")
    prev_row = F.when(F.col("_pos") == 1, F.col("_carry_prev")).otherwise(F.col("_in_prev"))
    next_row = F.when(F.col("_is_last"), F.col("_carry_next")).otherwise(F.col("_in_next"))
    out = joined.withColumn("_prev_row", prev_row).withColumn("_next_row", next_row)
    for c in value_cols:
        out = out.withColumn(prev_prefix + c, F.col("_prev_row")[c])
        if next_prefix is not None:
            out = out.withColumn(next_prefix + c, F.col("_next_row")[c])
    return out.drop("_bucket", "_in_prev", "_in_next", "_pos", "_is_last",
                    "_carry_prev", "_carry_next", "_prev_row", "_next_row")


def fill_forward(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
                 bucket: Column, value_col: str, out_col: str) -> DataFrame:
    """``out_col`` = the last non-NULL ``value_col`` at or before each row.

    A prefix scan with the same bucket-and-carry scheme as
    :func:`with_neighbors`: each bucket is scanned by a running window, and the
    last non-NULL value of all earlier buckets is carried in from a one-row-per-
    bucket summary.
    """
    part = list(partition_cols)
    order = [F.col(c).asc() for c in order_cols]
    rowkey = F.struct(*[F.col(c) for c in order_cols])
    value = F.col(value_col)

    data = df.withColumn("_bucket", bucket)
    w = (Window.partitionBy(*part, "_bucket").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    data = data.withColumn("_local", F.last(value, ignorenulls=True).over(w))

    summary = (data.groupBy(*part, "_bucket")
                   .agg(F.max_by(value, F.when(value.isNotNull(), rowkey)).alias("_bucket_last")))
    sw = (Window.partitionBy(*part).orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1))
    summary = (summary.withColumn("_carried", F.last("_bucket_last", ignorenulls=True).over(sw))
                      .select(*part, "_bucket", "_carried"))

    out = (data.join(summary, on=[*part, "_bucket"], how="left")
               .withColumn(out_col, F.coalesce(F.col("_local"), F.col("_carried"))))
    return out.drop("_bucket", "_local", "_carried")


def label_runs(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
               bucket: Column, same_cols: Sequence[str], run_col: str = "run_start") -> DataFrame:
    """Label maximal runs of consecutive rows equal in ``same_cols``.

    NULL equals NULL.  ``run_col`` is a struct of the ``order_cols`` of the
    run's first row, identical for all rows of a run, so runs can then be
    aggregated with an ordinary (partially pre-aggregated) ``groupBy``.
    """
    marked = df.withColumn("_has_row", F.lit(True))
    probe = list(same_cols) + ["_has_row"]
    with_prev = with_neighbors(marked, partition_cols, order_cols, bucket, probe,
                               prev_prefix="_p_", next_prefix=None)
    starts = F.col("_p__has_row").isNull()
    for c in same_cols:
        starts = starts | ~F.col(c).eqNullSafe(F.col("_p_" + c))
    rowkey = F.struct(*[F.col(c) for c in order_cols])
    labelled = with_prev.withColumn("_start_key", F.when(starts, rowkey))
    labelled = fill_forward(labelled, partition_cols, order_cols, bucket, "_start_key", run_col)
    return labelled.drop("_start_key", "_has_row", *["_p_" + c for c in probe])


def positions(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
              bucket: Column, out_col: str = "position") -> DataFrame:
    """Number rows 1.. along ``order_cols`` within each partition group.

    Row numbers are computed per bucket and offset by the row counts of all
    earlier buckets, taken from a one-row-per-bucket summary.
    """
    part = list(partition_cols)
    order = [F.col(c).asc() for c in order_cols]
    data = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*part, "_bucket").orderBy(*order)
    data = data.withColumn("_local_pos", F.row_number().over(w))
    counts = data.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    sw = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(sw), F.lit(0)))
    out = data.join(counts.select(*part, "_bucket", "_offset"), on=[*part, "_bucket"])
    return (out.withColumn(out_col, (F.col("_offset") + F.col("_local_pos")).cast("long"))
               .drop("_bucket", "_local_pos", "_offset"))


def balanced_bucket(df: DataFrame, order_cols: Sequence[str], buckets: int = 256,
                    sample_rows: int = 20_000, seed: int = 17) -> Column:
    """A bucket column, monotone along ``order_cols``, with about equal rows per bucket.

    Boundaries are quantiles of a seeded sample of the order key, so even a
    single order value held by a large share of the rows is split across
    buckets (the trailing order columns break the tie).  The boundary list is
    bounded by ``buckets``; the expression is deterministic, so every branch
    of a plan computes the same bucket for a row.  ``order_cols`` must not be
    NULL.
    """
    key = F.struct(*[F.col(c) for c in order_cols])
    total = df.count()
    if total == 0:
        return F.lit(0)
    fraction = min(1.0, sample_rows / total)
    sample = sorted(tuple(r) for r in df.select(*order_cols).sample(False, fraction, seed).collect())
    if not sample:
        return F.lit(0)
    step = max(1, len(sample) // buckets)
    bounds = sorted(set(sample[i] for i in range(step, len(sample), step)))
    types = {f.name: f.dataType for f in df.schema.fields}
    literals = [F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(order_cols, b)])
                for b in bounds]

    # Binary search over the sorted boundaries: the bucket is the number of
    # boundaries at or below the key; each row makes about log2(buckets)
    # comparisons and the expression stays shallow.
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key >= literals[mid], search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, len(literals))
