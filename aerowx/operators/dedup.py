"""Deterministic keep-one-row-per-key.

``keep_first`` keeps, for every key, the row that sorts first under a total
order.  It is written as ``row_number() == 1`` over a window so Spark plans a
``WindowGroupLimit`` on both sides of the shuffle: each map task forwards at
most one row per key, so a key that holds a large share of all rows (a stale
flight re-reported in every crawl) costs no more shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_last(name: str) -> Column:
    """Ascending, NULLs after values."""
    return F.col(name).asc_nulls_last()


def desc_last(name: str) -> Column:
    """Descending, NULLs after values."""
    return F.col(name).desc_nulls_last()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form a group): the first by ``order``.

    ``order`` should be total over the columns that are kept, so the chosen row
    does not depend on partitioning or arrival order.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_keep_rank", F.row_number().over(w))
              .filter(F.col("_keep_rank") == 1)
              .drop("_keep_rank"))
