"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrat.llm.ordering import add_index, in_order, stored
from popstrat.tables import table_path

SHARDS = 16
SEED = 17


def interleave_sources(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Deal documents into ``shards`` shards whose row counts differ by one at most.

    The documents of each source are shuffled and spread evenly over [0, 1) by
    their rank; all documents are then ordered by that fraction and cut into
    equal runs.  So each shard, and each stretch within it, follows the mixture
    of the corpus.  ``slot`` is the place in the shard, from 0.

    Columns read: doc_id, text, source; others are ignored.  A null text counts
    as empty, and rows with a null source form a source of their own.  Repeated
    rows are dealt one by one.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        "source",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"))

    by_source = add_index(stored(in_order(rows, "source", "draw"), "by-source"), "place")
    sources = by_source.groupBy(F.col("source").alias("of")).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n_source")
    )
    fraction = (F.col("place") - F.col("first") + 0.5) / F.col("n_source")
    mixed = by_source.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "text_crc32", "draw", fraction.alias("fraction")
    )

    ordered = add_index(stored(in_order(mixed, "fraction", "draw"), "interleaved"), "place")
    total = ordered.agg(F.count(F.lit(1)).alias("total"))  # one row
    cut = F.expr(f"place * {shards} div total")
    return (
        ordered.join(F.broadcast(total))
        .withColumn("shard", cut.cast("int"))
        .withColumn("slot", F.expr(f"place - (shard * total + {shards - 1}) div {shards}"))
        .select("doc_id", "source", "size", "text_crc32", "shard", "slot")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 16 shards with equal row counts and equal mixtures."""
    return interleave_sources(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
