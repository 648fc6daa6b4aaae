"""The Parquet genotype store.

A store is a folder of Parquet files partitioned by contig and sorted by
position within files, so contig filters prune folders and position ranges
skip row groups.  After the data write commits, the store writes its own
``_complete`` marker (Spark's ``_SUCCESS`` file is accepted too, but
clusters may switch it off).  A folder with neither is a partial store and
is refused.  Tables delivered by an upstream system carry no marker: one
Parquet file, or a folder with Parquet files directly inside it, which no
store written here has.  They are complete unless a write still has its
temporary folder there.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrat.schemas import GENOTYPE_COLUMNS, GENOTYPES, KEY, VCF_LINES
from popstrat.session import files_kept_open, is_directory, list_dir, path_exists
from popstrat.sources import vcf

COMPLETE_MARKER = "_complete"
COMMITTER_MARKER = "_SUCCESS"
UNCOMMITTED = "_temporary"

# Position block, in base pairs, used to spread one contig over write tasks.
WRITE_BLOCK_BP = 1_000_000


class PartialStoreError(RuntimeError):
    """A store folder exists but its write never completed."""


def store_state(spark: SparkSession, path: str) -> str:
    """``absent``, ``complete`` or ``partial``."""
    if not path_exists(spark, path):
        return "absent"
    if not is_directory(spark, path):
        return "complete"
    entries = set(list_dir(spark, path))
    if entries & {COMPLETE_MARKER, COMMITTER_MARKER}:
        return "complete"
    delivered = any(name.endswith(".parquet") and name[0] not in "._" for name in entries)
    return "complete" if delivered and UNCOMMITTED not in entries else "partial"


def write_genotypes(genotypes: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write genotype rows as a store partitioned by contig.

    Rows are clustered by contig and position block before the write, and
    adaptive execution splits a block that is too large for one task.  Each
    file holds position-ordered row groups.  The
    default mode refuses to write into an existing folder; ``overwrite``
    replaces it whole.  The completion marker is written last.
    """
    block = F.floor(F.col("start_pos") / F.lit(WRITE_BLOCK_BP))
    (
        genotypes.select(*GENOTYPE_COLUMNS, block.alias("block"))
        .hint("rebalance", "contig", "block")
        .sortWithinPartitions(*KEY)
        .drop("block")
        .write.mode(mode)
        .partitionBy("contig")
        .parquet(path)
    )
    mark_complete(genotypes.sparkSession, path)


def write_ordered_genotypes(genotypes: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``write_genotypes`` for rows that come in position order already; none is moved or sorted."""
    with files_kept_open(genotypes.sparkSession):
        genotypes.select(*GENOTYPE_COLUMNS).write.mode(mode).partitionBy("contig").parquet(path)
    mark_complete(genotypes.sparkSession, path)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Put the completion marker into a store folder, which is made if it has no rows."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{COMPLETE_MARKER}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


def read_genotypes(spark: SparkSession, path: str, contigs: Iterable[str] | None = None) -> DataFrame:
    """Scan a complete store with its declared schema, optionally some contigs.

    The contig filter reaches the scan as partition pruning (for stores
    written by ``write_genotypes``) or as a pushed Parquet filter.
    """
    if store_state(spark, path) == "partial":
        raise PartialStoreError(f"genotype store {path} has no completion marker")
    df = spark.read.schema(GENOTYPES).parquet(path).select(*GENOTYPE_COLUMNS)
    if contigs is not None:
        df = df.where(F.col("contig").isin(list(contigs)))
    return df


def convert_vcf_store(
    vcf_lines: DataFrame, path: str, mode: str = "errorifexists", quarantine_path: str | None = None
) -> DataFrame:
    """Convert the latest delivery of every VCF file and write it as a store.

    Rejected record lines (no header, malformed, short or long records) are
    written to ``quarantine_path`` when given.  Returns the store read back,
    so later steps start from Parquet rather than re-parsing the text.
    """
    # Both passes start from the deduplicated lines; keep them once.
    lines = vcf.distinct_lines(vcf_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path is not None:
            vcf.record_quarantine(lines, repeated=False).write.mode(mode).parquet(quarantine_path)
        write_ordered_genotypes(vcf.convert_vcf(lines, repeated=False), path, mode)
    finally:
        lines.unpersist()
    return read_genotypes(vcf_lines.sparkSession, path)


def load_or_convert(spark: SparkSession, store_path: str, vcf_path: str) -> DataFrame:
    """Reuse a completed store; otherwise convert the VCF lines, write, read back.

    Converting puts rejected lines beside the store, in ``<store_path>-quarantine``.

    A partial store raises: it may be a concurrent or crashed write, and
    silently converting over it could lose data.
    """
    state = store_state(spark, store_path)
    if state == "complete":
        return read_genotypes(spark, store_path)
    if state == "partial":
        raise PartialStoreError(f"genotype store {store_path} has no completion marker")
    lines = spark.read.schema(VCF_LINES).parquet(vcf_path)
    return convert_vcf_store(lines, store_path, quarantine_path=f"{store_path.rstrip('/')}-quarantine")


def filter_region(genotypes: DataFrame, lo: int, hi: int, contig: str | None = None) -> DataFrame:
    """Rows whose variant lies wholly inside [lo, hi] in store coordinates.

    Containment, not overlap: ``start_pos >= lo`` and ``end_pos <= hi``.
    Without ``contig`` every contig matches.  Both bounds reach the Parquet
    scan as pushed filters.
    """
    cond = (F.col("start_pos") >= F.lit(lo)) & (F.col("end_pos") <= F.lit(hi))
    if contig is not None:
        cond = cond & (F.col("contig") == F.lit(contig))
    return genotypes.where(cond)


def extract_region(spark: SparkSession, store_path: str, out_path: str, lo: int, hi: int, contig: str | None = None) -> DataFrame:
    """Copy the rows of a coordinate range into a new store and read it back."""
    write_genotypes(filter_region(read_genotypes(spark, store_path), lo, hi, contig), out_path)
    return read_genotypes(spark, out_path)


MERGE_KEY = ["sample_id", "contig", "start_pos", "end_pos", "alt"]


def merge_deliveries(store: DataFrame, vcf_lines: DataFrame) -> DataFrame:
    """Merge converted VCF deliveries into store rows.

    For every merge key (sample, span, ALT) present in any delivery, exactly
    one row survives: from the delivery with the latest delivered_at (ties to
    the larger delivery_id), first record line within it.  Store rows whose
    key no delivery mentions pass unchanged, repeats included.  Running the
    merge again on its own output changes nothing.
    """
    recs = vcf.parse_records(vcf_lines, latest_only=False)
    rows = vcf.records_to_genotypes(recs, extra=("delivery_id", "line_no", "delivered_at"))
    rank = F.struct("delivered_at", "delivery_id", (-F.col("line_no")).alias("first_line"))
    payload = F.struct(*[c for c in GENOTYPE_COLUMNS if c not in MERGE_KEY])
    newest = (
        rows.groupBy(*MERGE_KEY)
        .agg(F.max_by(payload, rank).alias("p"))
        .select(*MERGE_KEY, "p.*")
        .select(*GENOTYPE_COLUMNS)
    )
    untouched = store.join(newest.select(*MERGE_KEY), MERGE_KEY, "left_anti")
    return untouched.select(*GENOTYPE_COLUMNS).unionByName(newest)


def upsert_vcf_deliveries(spark: SparkSession, store_path: str, vcf_lines: DataFrame, out_path: str) -> DataFrame:
    """Write the merge of ``vcf_lines`` into the store at ``store_path`` as a new store.

    The merged store goes to a fresh folder and is complete only when its
    marker exists, so readers never see half a merge; the old store is left
    untouched for them until they switch to ``out_path``.
    """
    merged = merge_deliveries(read_genotypes(spark, store_path), vcf_lines)
    write_genotypes(merged, out_path)
    return read_genotypes(spark, out_path)


def upsert_with_quarantine(
    spark: SparkSession, store_path: str, vcf_lines: DataFrame, out_path: str, quarantine_path: str
) -> DataFrame:
    """Merge deliveries into a new store and record the rejected lines beside it."""
    vcf.record_quarantine(vcf_lines).write.mode("errorifexists").parquet(quarantine_path)
    return upsert_vcf_deliveries(spark, store_path, vcf_lines, out_path)
