"""Shards by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone, with
no table of ring positions.  When a shard is appended, only the rows that move
into it change place: one in ``shards + 1``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.session import materialize

ROWS_PER_WINDOW = 50_000
ROW_OVERHEAD = 16  # bytes that a stored row takes besides its text


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key, by the published jump algorithm."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    landing = np.zeros(len(state), np.float64)
    jumping = np.arange(len(state))
    while len(jumping):
        shard[jumping] = landing[jumping].astype(np.int64)
        state[jumping] = state[jumping] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[jumping] >> np.uint64(33)).astype(np.float64) + 1)
        landing[jumping] = np.floor((shard[jumping] + 1) * step)
        jumping = jumping[landing[jumping] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number, from 0, of a key of any type; equal keys share a shard, NULL included."""

    @F.pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64), shards))

    return place(F.xxhash64(key))


def with_slots(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``slot``, a number without gaps from 0 within each ``group``.

    Groups may be few and huge, so each is numbered in parts of bounded size:
    a part starts where the counts of the parts before it end.
    ``rows`` is read twice and should be a stored table.
    """
    parts = max(1, math.ceil(rows.count() / ROWS_PER_WINDOW))
    rows = rows.withColumn("part", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "part").count()
              .select(group, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    inner = Window.partitionBy(group, "part").orderBy(*[c for c in rows.columns if c not in (group, "part")])
    return (rows.withColumn("place", F.row_number().over(inner) - 1)
            .join(starts, [group, "part"])
            .withColumn("slot", F.col("start") + F.col("place"))
            .drop("part", "start", "place"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document in a shard, and say where it goes when one more is appended.

    Returns doc_id, size (UTF-8 bytes of the text plus a fixed overhead),
    text_crc32, law (``key``: doc_id and the number of shards decide), shard,
    slot and grown_shard.  Only doc_id decides, so copies of a text may lie
    in different shards.  A NULL text counts as empty, a repeated row gets a
    slot of its own, and an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = materialize(docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard")), "shards")
    return with_slots(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write the documents under ``path``, a folder ``shard=N`` for each shard."""
    (docs.withColumn("shard", shard_of(F.col("doc_id"), shards))
     .write.partitionBy("shard").parquet(path))
