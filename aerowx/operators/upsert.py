"""Keyed tables kept current by plain Parquet writes.

A table is a folder with one subfolder per batch of new rows.  Its rows are
reduced by a *keep rule* that picks one row per key by the values alone, such
as "the newest crawl wins".  Picking within each batch first and among the
picked rows later gives the same rows as picking among all at once, so a
batch never needs to look at what is stored, batches may come in any order,
and writing one again, after a stop or by mistake, changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerowx.session import list_names

KeepRule = Callable[[DataFrame], DataFrame]


def write_batch(rows: DataFrame, path: str, batch: int | str) -> None:
    """Store ``rows`` as the batch of that name, in place of an earlier attempt at it."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str,
                 batches: list[str] | None = None) -> DataFrame:
    """Rows of all batches, or of the named subfolders; a key may occur once in each. No rows if there are none."""
    folders = list_names(spark, path) if batches is None else batches
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{name}" for name in folders])


def compact(spark: SparkSession, path: str, schema: T.StructType, keep: KeepRule) -> list[str]:
    """Store the current row of every key as one more batch, and name the subfolders that it makes needless.

    Readers get the same rows before, during and after, also if the job stops
    part way.  Delete the named subfolders when no reader uses them any more.
    """
    merged = list_names(spark, path)
    write_batch(keep(read_batches(spark, path, schema, merged)).select(*schema.names), path,
                f"compacted-{uuid.uuid4().hex}")
    return merged
