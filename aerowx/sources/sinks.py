"""Writers: Parquet tables, delimited text, and landed JSON-array files.

Writers run in parallel by default; ``single_file=True`` coalesces to one
task for consumers that need exactly one file.  ``mode`` is Spark's save
mode (``errorifexists``, ``overwrite``, ``append`` or ``ignore``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.session import materialize
from aerowx.sources.files import write_file

# Delimited-text options that make values round-trip exactly: quote only
# where needed with RFC 4180 doubled quotes (an empty quote character would
# write NUL bytes), keep leading and trailing spaces, allow line breaks
# inside quoted values, and write timestamps to the second.
DELIMITED_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False,
                  partition_by: Sequence[str] = (), compression: str = "snappy") -> None:
    """Write ``df`` as Parquet (snappy by default)."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists",
                    single_file: bool = False) -> None:
    """Write ``df`` as delimited text with a header line."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**DELIMITED_OPTIONS).option("sep", sep).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read files written by :func:`write_delimited` back with the given types."""
    return (spark.read.schema(schema).options(**DELIMITED_OPTIONS).option("sep", sep)
                 .option("enforceSchema", "false").csv(path))


def write_json_arrays(df: DataFrame, root: str, file: Column, order_cols: Sequence[Column],
                      record: str = "_json") -> DataFrame:
    """Write rows as JSON-array files under ``root``, one for each value of ``file``.

    ``record`` holds each row's JSON object text.  Rows of a file go to one task,
    sorted, which writes file after file.  A file appears at once under its
    exact path and replaces an earlier one, so tasks and jobs can run again.
    Returns the files written: file and records.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held = None, []

        def close() -> pd.DataFrame:
            write_file(f"{root}/{current}", ("[" + ",\n".join(held) + "]").encode())
            return pd.DataFrame({"file": [current], "records": [len(held)]})

        for batch in batches:
            for name, text in zip(batch["_file"], batch["_text"]):
                if name != current and held:
                    yield close()
                    held = []
                current = name
                held.append(text)
        if held:
            yield close()

    # Tasks are sized by the number of files, not bytes: an explicit count keeps
    # adaptive execution from packing many small files into one task.
    tasks = df.sparkSession.sparkContext.defaultParallelism * 4
    lines = (df.withColumn("_file", file).withColumn("_text", F.col(record)).repartition(tasks, "_file")
             .sortWithinPartitions("_file", *order_cols).select("_file", "_text"))
    return materialize(lines.mapInPandas(write, "file string, records long"), "landed-files")
