"""A genotype store in which single people are found as fast as ranges of positions.

A store sorted by position holds every sample in each part of each file.  Here the
samples of each contig are dealt to groups, and rows lie by group and position.  A
sample's rows then fill a few runs of each contig's files, and a range of positions
a few runs of each group.  Page statistics let the scan skip the rest.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from popstrat.schemas import GENOTYPE_COLUMNS, GENOTYPES, KEY
from popstrat.sources.store import filter_region, mark_complete

GROUPS = 64
#: Scans skip pages of so many rows.
PAGE_ROWS = 2_000


def _group(sample_id: Column) -> Column:
    return F.pmod(F.crc32(sample_id.cast("binary")), F.lit(GROUPS)).cast("int")


def write_lookup_store(genotypes: DataFrame, path: str) -> None:
    """Write the rows so that both lookups read a small part of them.  Every other job can read the store, too."""
    rows = genotypes.select(*GENOTYPE_COLUMNS, _group(F.col("sample_id")).alias("sample_group"))
    (
        rows.hint("rebalance", "contig", "sample_group")
        .sortWithinPartitions("contig", "sample_group", *KEY[1:])
        .write.option("parquet.page.row.count.limit", PAGE_ROWS)
        .partitionBy("contig")
        .parquet(path)
    )
    mark_complete(genotypes.sparkSession, path)


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(StructType([*GENOTYPES.fields, StructField("sample_group", IntegerType())])).parquet(path)


def rows_of_sample(spark: SparkSession, path: str, sample_id: str) -> DataFrame:
    """All rows of one sample; the id must match exactly."""
    group = zlib.crc32(sample_id.encode()) % GROUPS
    found = _scan(spark, path).where((F.col("sample_group") == group) & (F.col("sample_id") == sample_id))
    return found.select(*GENOTYPE_COLUMNS)


def rows_in_range(spark: SparkSession, path: str, contig: str, lo: int, hi: int) -> DataFrame:
    """All rows wholly inside a range of one contig."""
    return filter_region(_scan(spark, path), lo, hi, contig).select(*GENOTYPE_COLUMNS)
