"""Token counts that are worked out once for each distinct text and kept for later runs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrat.llm.tokens import piece_counts, tokenizer_file
from popstrat.session import path_exists, scratch_dir
from popstrat.tables import table_path

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
CACHE = "text_digest string, n_tokens long, tokenizer_digest string"


def tokenizer_digest(path: str) -> str:
    """SHA-256 of the tokenizer file: another version of it never meets this one's counts."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def counting(path: str):
    """A function for mapInArrow from (text_digest, text) to (text_digest, n_tokens)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_counts(path)
        for batch in batches:
            counts = [model.count(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], ["text_digest", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, model: str, cache_dir: str, limit: int = LIMIT) -> DataFrame:
    """Count each document's tokens, encoding only distinct texts that ``cache_dir`` lacks.

    The cache is a Parquet folder of text digest, tokenizer digest and count; new
    counts are appended to it before the result is read from it.  Two runs that
    add the same text at once leave two equal entries, which count as one.

    Columns read: doc_id, text.  A null text counts as empty.  Returns one row for
    each row given, repeats included: doc_id, n_bytes, n_tokens, over_limit.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.sha2(text.cast("binary"), 256).alias("text_digest"))
    version = tokenizer_digest(model)

    misses = texts.select("text_digest", "text")
    if path_exists(spark, cache_dir):
        misses = misses.join(_stored_counts(spark, cache_dir, version), "text_digest", "left_anti")
    # Copies meet before the shuffle already, so a text that fills a third of the table moves once a task.
    distinct = misses.groupBy("text_digest").agg(F.first("text").alias("text"))
    counted = distinct.mapInArrow(counting(model), "text_digest string, n_tokens long")
    counted.withColumn("tokenizer_digest", F.lit(version)).write.mode("append").parquet(cache_dir)

    sizes = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text_digest")
    return sizes.join(_stored_counts(spark, cache_dir, version), "text_digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def _stored_counts(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    rows = spark.read.schema(CACHE).parquet(cache_dir).where(F.col("tokenizer_digest") == version)
    return rows.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document, starting from an empty cache."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return count_tokens(docs, tokenizer_file(MODEL), scratch_dir(spark, "token-counts"))
