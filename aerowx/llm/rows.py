"""Run a generator over the rows of each partition, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 512
BATCH_BYTES = 1 << 20
# Most that a worker is sent at once: whole texts can be long.
SENT = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}


def _grouped(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    group, held = [], 0
    for row in rows:
        group.append(row)
        held += sum(v.nbytes if isinstance(v, np.ndarray) else len(v) for v in row
                    if isinstance(v, (bytes, str, np.ndarray)))
        if len(group) == BATCH_ROWS or held > BATCH_BYTES:
            yield group
            group, held = [], 0
    if group:
        yield group


def bound_batches(spark: SparkSession) -> None:
    """Set the session's limits of Arrow batches to ``SENT``, unless it has limits of its own.

    They are read when a query runs, so they stay set.
    """
    for name, most in SENT.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, str(most))


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]],
             schema: str) -> DataFrame:
    """``function`` takes an iterator over a partition's rows and yields rows of ``schema``."""
    bound_batches(df.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in range(0, batch.num_rows, BATCH_ROWS)
                for row in zip(*(c.to_pylist() for c in batch.slice(part, BATCH_ROWS).columns)))
        for group in _grouped(function(rows)):
            columns = [pa.array(values, field.type) for values, field in zip(zip(*group), arrow)]
            yield pa.RecordBatch.from_arrays(columns, names=arrow.names)
        pa.default_memory_pool().release_unused()  # the worker may idle from here on

    return df.mapInArrow(run, schema)
