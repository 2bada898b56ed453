"""Session helpers: a tuned SparkSession and a shared scratch location.

Jobs that must write intermediate tables (to cut lineage, or because the
result is defined by what a sink reads back) write them under the folder the
cluster names in ``spark.checkpoint.dir``.  When that is unset the session's
warehouse directory is used, which on a cluster is shared storage as well.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every aerowx session wants: UTC wall clock, adaptive execution with
# skew-join splitting and partition coalescing, Arrow for pandas transfer.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "aerowx", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the aerowx defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the work root (not yet created)."""
    return f"{work_root(spark)}/aerowx-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table to shared storage.

    The table goes under the work root (the checkpoint folder when one is
    set) and is read back, so later plans start from it, see its real size,
    and survive the loss of executors, unlike a local checkpoint.  Unlike an
    RDD checkpoint, the plan is computed once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def _hadoop(spark: SparkSession, path: str):
    """(file system, path) as Hadoop objects, for storage of any kind that Spark reads."""
    inner = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return inner.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), inner


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    fs, inner = _hadoop(spark, path)
    return bool(fs.exists(inner))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    fs, inner = _hadoop(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(inner)] if fs.exists(inner) else []
