"""Restartable conversion of VCF deliveries into a store.

Converted rows are written partitioned by delivery_id with dynamic
partition overwrite, and only after that write commits is a marker file
listing the converted deliveries added under ``_done``.  A restart converts
the latest deliveries that have no marker: output of an interrupted
delivery is never committed, or is overwritten whole on the next run, and
readers see only deliveries with a marker, so each delivery appears exactly
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrat.schemas import GENOTYPE_COLUMNS, GENOTYPES, extended
from popstrat.session import files_kept_open, path_exists
from popstrat.sources import vcf

DONE_SCHEMA = "delivery_id long"


def completed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    if not path_exists(spark, f"{root}/_done"):
        return spark.createDataFrame([], DONE_SCHEMA)
    return spark.read.schema(DONE_SCHEMA).parquet(f"{root}/_done").distinct()


def convert_pending(vcf_lines: DataFrame, root: str, max_deliveries: int | None = None) -> int:
    """Convert latest deliveries not yet marked complete; return how many were done.

    ``max_deliveries`` bounds one run (the rest wait for the next run), which
    lets a scheduler convert a large backlog in slices.
    """
    spark = vcf_lines.sparkSession
    latest = vcf.latest_deliveries(vcf_lines).select(F.col("latest_delivery_id").alias("delivery_id"))
    pending = latest.join(completed_deliveries(spark, root), "delivery_id", "left_anti")
    if max_deliveries is not None:
        pending = pending.orderBy("delivery_id").limit(max_deliveries)
    pending = pending.cache()
    try:
        n = pending.count()
        if n == 0:
            return 0
        # one id per pending delivery
        lines = vcf.distinct_lines(vcf_lines).join(F.broadcast(pending), "delivery_id", "left_semi")
        recs = vcf.in_position_order(vcf.parse_records(lines, latest_only=False))
        rows = vcf.records_to_genotypes(recs, extra=("delivery_id",))
        with files_kept_open(spark):
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("delivery_id")
                .parquet(f"{root}/parts")
            )
        vcf.record_quarantine(lines).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "delivery_id"
        ).parquet(f"{root}/quarantine")
        pending.coalesce(1).write.mode("append").parquet(f"{root}/_done")
        return n
    finally:
        pending.unpersist()


def converted_store(spark: SparkSession, root: str, vcf_lines: DataFrame) -> DataFrame:
    """Rows of the completed latest deliveries only."""
    if not path_exists(spark, f"{root}/parts"):
        return spark.createDataFrame([], GENOTYPES)
    latest = vcf.latest_deliveries(vcf_lines).select(F.col("latest_delivery_id").alias("delivery_id"))
    done = completed_deliveries(spark, root).join(latest, "delivery_id", "left_semi")
    # One id per delivery (metadata, not data): listing them lets the scan
    # prune to completed partitions, so unmarked output is never opened.
    ids = [r.delivery_id for r in done.collect()]
    parts = spark.read.schema(extended(GENOTYPES, ("delivery_id", "long"))).parquet(f"{root}/parts")
    return parts.where(F.col("delivery_id").isin(ids) if ids else F.lit(False)).select(*GENOTYPE_COLUMNS)
