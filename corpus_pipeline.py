"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept.  ``run`` stores the result of each as Parquet on shared storage
and reads it back for the next, so a lost executor costs one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm import jaccard, language, outliers, packing
from aerowx.llm.vocabularies import vocabulary_file
from aerowx.session import materialize, table_path


BROADCAST_ROWS = 2_000_000  # 16 MB of row numbers
CAPACITY = packing.Capacity(tokens=4096, documents=64)


def _numbered(docs: DataFrame, row: str) -> DataFrame:
    """Add a number of each row's own: its doc_id if all rows have one that is unique."""
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("doc_id is null or n > 1").isEmpty():
        return docs.withColumn(row, F.col("doc_id"))
    return materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")


def _judged(docs: DataFrame, reject: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose numbers ``reject`` returns; it gets them as doc_id.

    Few numbers are broadcast, so that the texts needn't be shuffled.
    """
    row = max(docs.columns, key=len) + "_row"  # longer than any name there is
    rows = _numbered(docs, row)
    rejected = materialize(reject(rows.withColumn("doc_id", F.col(row))).select(F.col("doc_id").alias(row)), "rejected")
    if rejected.count() <= BROADCAST_ROWS:
        rejected = F.broadcast(rejected)
    return rows.join(rejected, row, "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language that can be told, such as texts without letters."""
    model = language.train_text_model(docs)
    return _judged(docs, lambda rows: language.identify_languages(
        language.document_records(rows), ["doc_id"], model).where("not kept"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop very short, repetitive and outlying documents."""
    return _judged(docs, lambda rows: outliers.judge_documents(rows).where("not kept"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates: the one with the smallest doc_id, if these are unique.

    Repeated rows are copies too, with or without a doc_id.
    """
    return _judged(docs, lambda rows: jaccard.near_duplicates(rows).where("doc_id != component_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every remaining document in sequences of 4096 tokens and at most 64 documents."""
    return packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json"), end_id=1, capacity=CAPACITY)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
