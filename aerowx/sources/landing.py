"""Landed JSON-array files: recursive scan with quarantine of corrupt files.

Every file under a folder tree holds one JSON array; each element becomes a
row.  Compact and indented files read alike, ``[]`` gives no rows, and a
file that is not a complete JSON array is sent to quarantine with its path
instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.functions.parse import strict_json
from aerowx.schemas import FLIGHT_RECORD_SCHEMA, WEATHER_SNAPSHOT_SCHEMA


def _without_scheme(path: str) -> str:
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", path).lstrip("/")


def relative_path(file_path: F.Column, root: str) -> F.Column:
    """``file_path`` relative to ``root``, whatever URI scheme either carries."""
    prefix = re.escape(_without_scheme(root).rstrip("/"))
    return F.regexp_extract(file_path, rf"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*{prefix}/(.*)$", 1)


def parsed_files(files: DataFrame, schema: T.StructType) -> DataFrame:
    """``path`` and ``items`` of files given as ``path`` and whole text ``value``.

    Each file is parsed against ``array<schema>`` as a whole; ``items`` is NULL if it is no complete JSON array.
    """
    items = F.from_json("value", T.ArrayType(schema), {"mode": "PERMISSIVE"})
    is_array = F.try_variant_get(strict_json("value"), "$", "array<variant>").isNotNull()
    return files.select("path", F.when(is_array, items).alias("items"))


def rows_and_quarantine(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of parsed files.

    ``rows`` has the columns of the records plus ``path``; numbers in text fields keep
    their JSON spelling.  ``quarantine`` has one row per unreadable file: ``path`` and ``reason``.
    """
    rows = parsed.filter(F.col("items").isNotNull()).select(F.inline("items"), "path")
    bad = parsed.filter(F.col("items").isNull())
    return rows, bad.select("path", F.lit("not a complete JSON array").alias("reason"))


def read_json_arrays(spark: SparkSession, root: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of every JSON-array file under ``root``; paths are relative to it."""
    files = (spark.read.text(root, wholetext=True, recursiveFileLookup=True)
                  .select(relative_path(F.col("_metadata.file_path"), root).alias("path"), F.col("value")))
    return rows_and_quarantine(parsed_files(files, schema))


def stream_landed_files(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the whole files below ``root``: ``path`` relative to it, and ``value``.

    A file is read once, however late it lands.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.text(root, wholetext=True, recursiveFileLookup=True)
    return files.select(relative_path(F.col("_metadata.file_path"), root).alias("path"), "value")


def read_flight_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Flight records (15 text fields and ``path``) under ``root``, and the quarantine."""
    return read_json_arrays(spark, root, FLIGHT_RECORD_SCHEMA)


WEATHER_RECORD_SCHEMA = T.StructType(
    [f for f in WEATHER_SNAPSHOT_SCHEMA.fields if f.name not in ("source_file", "landed_at")])


def read_weather_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Weather observations (13 fields and ``path``) under ``root``, and the quarantine."""
    return read_json_arrays(spark, root, WEATHER_RECORD_SCHEMA)
