"""Ingest VCF deliveries into the genotype store as they land.

Each micro-batch of raw lines is appended to a landing table partitioned by
(file_name, epoch); rewriting the same epoch after a failure replaces its
partition, so a replayed batch never lands twice.  The files the batch
touched are then converted again from all their landed lines: for every
file the latest delivery (delivered_at, then delivery_id) is converted and
written to the store partition (file_name, delivery_id).  Readers keep only
each file's latest delivery, so a re-delivery supersedes the earlier one, an
earlier delivery arriving late never wins, a delivery split across batches
is rewritten whole, and nothing is dropped for lateness.  Progress lives in
the streaming checkpoint; a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrat.schemas import GENOTYPE_COLUMNS, GENOTYPES, VCF_LINES, extended
from popstrat.session import file_stream, files_kept_open, path_exists
from popstrat.sources import vcf


def _landed(spark: SparkSession, root: str) -> DataFrame:
    schema = extended(VCF_LINES, ("epoch", "long"))
    return spark.read.schema(schema).parquet(f"{root}/lines").drop("epoch")


def _process_batch(batch: DataFrame, epoch: int, root: str) -> None:
    spark = batch.sparkSession
    (
        batch.withColumn("epoch", F.lit(epoch).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name", "epoch")
        .parquet(f"{root}/lines")
    )
    touched = batch.select("file_name").distinct()
    # one name per file touched by this micro-batch
    lines = _landed(spark, root).join(F.broadcast(touched), "file_name", "left_semi")
    recs = vcf.in_position_order(vcf.parse_records(lines, latest_only=True))
    rows = vcf.records_to_genotypes(recs, extra=("file_name", "delivery_id"))
    with files_kept_open(spark):
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name", "delivery_id")
            .parquet(f"{root}/store")
        )


def run_ingest(spark: SparkSession, source_path: str, root: str, available_now: bool = True):
    """Start (or resume) the ingest stream from Parquet line files at ``source_path``.

    ``root`` holds the landing table, the store and the checkpoint.  With ``available_now`` the query processes what has landed
    and stops; otherwise it keeps running and returns the running query.
    """
    stream = file_stream(spark, VCF_LINES, source_path)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: _process_batch(df, epoch, root)).option(
        "checkpointLocation", f"{root}/_checkpoint"
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def ingested_store(spark: SparkSession, root: str) -> DataFrame:
    """The store's current rows: each file's latest delivery only."""
    if not path_exists(spark, f"{root}/store"):
        return spark.createDataFrame([], GENOTYPES)
    latest = vcf.latest_deliveries(_landed(spark, root))
    # One id per file (metadata): the list prunes the scan to the partitions
    # of each file's latest delivery.
    ids = [r.latest_delivery_id for r in latest.select("latest_delivery_id").collect()]
    store_schema = extended(GENOTYPES, ("file_name", "string"), ("delivery_id", "long"))
    store = spark.read.schema(store_schema).parquet(f"{root}/store")
    return store.where(F.col("delivery_id").isin(ids) if ids else F.lit(False)).select(*GENOTYPE_COLUMNS)


def ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines of every landed delivery, with the reason.

    They are judged anew from the landed lines, so records whose header came in
    a later batch are no longer listed.
    """
    return vcf.record_quarantine(_landed(spark, root))
