"""Training-data queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

They read the whole tables ``documents``, ``pages``, ``labels`` and
``embeddings`` of a data folder.  Tokenizer files come from the folder that
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm import (
    alignment,
    bpe,
    chosen_path,
    jaccard,
    language,
    neighbours,
    outliers,
    packing,
    sharding,
    token_files,
    toxicity,
)
from aerowx.llm.shingles import Similarity
from aerowx.llm.vocabularies import vocabulary_file
from aerowx.session import table_path

SHARDS = 40


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences."""
    return jaccard.near_duplicates(_table(spark, data_dir, "documents"), Similarity(words=4, percent=85))


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the multilingual byte-level vocabulary and decoded again."""
    return bpe.encoding_digests(_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_multi_50k.tiktoken"))


def record_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document and every web page, from one body of evidence."""
    docs = _table(spark, data_dir, "documents")
    records = language.document_records(docs).withColumn("page_id", F.lit(None).cast("long")).unionByName(
        language.page_records(_table(spark, data_dir, "pages")).withColumn("doc_id", F.lit(None).cast("long")))
    return language.identify_languages(records, ["doc_id", "page_id"], language.train_text_model(docs))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"), end_id=1)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    return outliers.judge_documents(_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as compact token files and read back."""
    return token_files.stored_token_digests(
        _table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json"), end_id=2)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), SHARDS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(docs, _table(spark, data_dir, "labels"))
    return toxicity.score_documents(docs, model)


def aligned_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary align in every document."""
    aligned, _ = alignment.align_tokens(
        _table(spark, data_dir, "documents"), Path(vocabulary_file("byte_bpe_50k.json")).read_text(encoding="utf-8"),
        Path(vocabulary_file("piece_bpe_32k.model")).read_bytes())
    return aligned


def chosen_path_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word sequences, and the one of each that stays."""
    return chosen_path.chosen_path_groups(_table(spark, data_dir, "documents"), Similarity(words=2, percent=80))
