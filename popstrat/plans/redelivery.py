"""What a file that was delivered again changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from popstrat.session import bounded_broadcast
from popstrat.sources import vcf

PAIR = ["file_name", "old_delivery_id", "new_delivery_id"]
RECORD = ["chrom", "pos", "ref", "alt"]


def compared_deliveries(vcf_lines: DataFrame) -> DataFrame:
    """Each delivery of a file with the one before it."""
    deliveries = vcf_lines.groupBy("file_name", "delivery_id").agg(F.max("delivered_at").alias("at"))
    in_turn = Window.partitionBy("file_name").orderBy("at", "delivery_id")
    pairs = deliveries.select(
        "file_name", F.lag("delivery_id").over(in_turn).alias("old_delivery_id"), F.col("delivery_id").alias("new_delivery_id")
    )
    return pairs.where(F.col("old_delivery_id").isNotNull())


def changed_calls(vcf_lines: DataFrame, path: str) -> DataFrame:
    """Count, for each compared pair of deliveries and each sample, the calls that stayed and changed.

    Only lines of files that came more than once are parsed.  Records match on
    CHROM, POS, REF and ALT, and samples by name, so their order in a file is free.
    Every call that was changed, added or removed is written to ``path`` with its old
    and new GT text.
    """
    spark = vcf_lines.sparkSession
    pairs = bounded_broadcast(compared_deliveries(vcf_lines).persist())
    sides = pairs.select(*PAIR, F.explode(F.array("old_delivery_id", "new_delivery_id")).alias("delivery_id"))
    sides = bounded_broadcast(sides.withColumn("is_new", F.col("delivery_id") == F.col("new_delivery_id")).drop("file_name"))
    lines = vcf.distinct_lines(vcf_lines.join(sides.select("delivery_id").distinct(), "delivery_id", "left_semi"))

    field = lambda i: F.get("f", F.lit(i))
    place = F.array_position(F.split(field(8), ":"), "GT").cast("int")
    gt = lambda value: F.when(place > 0, F.get(F.split(value, ":"), place - 1))
    records = vcf.classify_records(lines).where("reason is null").select(
        "delivery_id",
        "file_name",
        *[field(i).alias(name) for i, name in ((0, "chrom"), (1, "pos"), (3, "ref"), (4, "alt"))],
        "line_no",
        F.struct("sample_names", F.transform(F.slice("f", 10, 1 << 30), gt).alias("gts")).alias("calls"),
    )
    first = records.groupBy("delivery_id", "file_name", *RECORD).agg(F.min_by("calls", "line_no").alias("calls"))
    calls = first.select(
        "delivery_id", "file_name", *RECORD, F.inline(F.arrays_zip(F.col("calls.sample_names").alias("sample_id"), F.col("calls.gts").alias("gt")))
    )
    both = (
        calls.where("gt is not null")
        .join(sides, "delivery_id")
        .groupBy(*PAIR, *RECORD, "sample_id")
        .agg(F.max(F.when(~F.col("is_new"), F.col("gt"))).alias("old_gt"), F.max(F.when(F.col("is_new"), F.col("gt"))).alias("new_gt"))
    )
    kind = (
        F.when(F.col("old_gt").isNull(), "added").when(F.col("new_gt").isNull(), "removed")
        .when(F.col("old_gt") == F.col("new_gt"), "same").otherwise("changed")
    )
    both = both.withColumn("kind", kind).persist()
    try:
        both.where("kind <> 'same'").write.mode("errorifexists").parquet(path)
        kinds = ["same", "changed", "added", "removed"]
        counts = both.groupBy(*PAIR, "sample_id").agg(*[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds])
        # Samples that a header names but no usable record has are part of the report.
        names = vcf.sample_names(lines).select("delivery_id", F.explode("sample_names").alias("sample_id"))
        named = names.join(sides, "delivery_id").join(pairs, PAIR[1:]).select(*PAIR, "sample_id").distinct()
        report = named.join(counts, [*PAIR, "sample_id"], "left").fillna(0, [f"n_{k}" for k in kinds])
        report.write.mode("errorifexists").parquet(f"{path}-by-sample")
    finally:
        both.unpersist()
    return spark.read.schema(report.schema).parquet(f"{path}-by-sample").select(*PAIR, "sample_id", *[f"n_{k}" for k in kinds])
