"""VCF 4.1 text deliveries parsed with Spark.

Deliveries arrive as rows of a ``vcf_lines`` table: one row per line of a
delivered file, with the delivery id, file name, 1-based line number and
delivery time.  A delivery may land twice (its rows repeated); such copies
are equal in (delivery_id, line_no) and count once.

Sample names are taken from each delivery's ``#CHROM`` line and joined to
the record lines of the same delivery, so files with different sample order
or subsets decode correctly.  Records are rejected, with a reason, when the
delivery lacks a header, when the fixed fields are malformed, or when the
number of sample fields differs from the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrat.functions.genotype import alleles_from_gt, try_cast
from popstrat.schemas import GENOTYPE_COLUMNS, KEY
from popstrat.session import bounded_broadcast
from popstrat.sources.text import numbered_lines

# Headers with fewer sample names than this in all are broadcast to the record
# lines; beyond it the join shuffles and adaptive skew handling splits a
# delivery that holds most of the records.
HEADER_BROADCAST_NAMES = 2_000_000

# Text that one task turns into genotype rows; a row takes four to ten bytes of it.
TASK_TEXT_BYTES = 16 << 20

QUARANTINE_REASONS = ("no_header", "bad_fields", "short_record", "extra_fields")


def lines_of_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The ``vcf_lines`` table of VCF text files, plain or compressed; each file is one delivery."""
    return numbered_lines(spark, paths).select(
        F.xxhash64("file_name", "modified_at").alias("delivery_id"),
        "file_name",
        "line_no",
        "line",
        F.col("modified_at").alias("delivered_at"),
    )


def files_without_header(lines: DataFrame) -> DataFrame:
    """Files that have no #CHROM line, with their number of lines; nothing can be read from them."""
    by_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max(F.col("line").startswith("#CHROM")).alias("has_header")
    )
    return by_file.where(~F.col("has_header")).select("file_name", "n_lines")


def distinct_lines(vcf_lines: DataFrame) -> DataFrame:
    """Drop repeated landings: rows equal in (delivery_id, line_no) are copies.

    The trailing carriage return of files with CRLF line ends is removed.  Two
    narrow columns tell which deliveries landed twice, and only their text is
    moved to find the copies.
    """
    landed = vcf_lines.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("line_no").alias("n_lines"))
    repeated = bounded_broadcast(landed.where("n > n_lines").select("delivery_id"))
    once = vcf_lines.join(repeated, "delivery_id", "left_anti")
    # Copies are identical rows, so a hash distinct over all columns equals a
    # dedup on the key and avoids the sort a first-value aggregate needs.
    copied = vcf_lines.join(repeated, "delivery_id", "left_semi").distinct()
    lines = once.unionByName(copied).select(*vcf_lines.columns)
    return lines.withColumn("line", F.regexp_replace("line", r"\r+$", ""))


def latest_deliveries(vcf_lines: DataFrame) -> DataFrame:
    """Per file_name, the delivery that counts and how often the file arrived.

    The latest delivery has the latest delivered_at, ties going to the larger
    delivery_id.  Columns: file_name, latest_delivery_id, delivered_at,
    n_deliveries, n_lines (distinct line numbers of the latest delivery) and
    has_header.
    """
    per_delivery = vcf_lines.groupBy("file_name", "delivery_id").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.count_distinct("line_no").alias("n_lines"),
        F.max(F.col("line").startswith("#CHROM")).alias("has_header"),
    )
    order = F.struct("delivered_at", "delivery_id")
    return per_delivery.groupBy("file_name").agg(
        F.max_by("delivery_id", order).alias("latest_delivery_id"),
        F.max_by("delivered_at", order).alias("delivered_at"),
        F.count("*").alias("n_deliveries"),
        F.max_by("n_lines", order).alias("n_lines"),
        F.max_by("has_header", order).alias("has_header"),
    )


def keep_latest_deliveries(lines: DataFrame, vcf_lines: DataFrame) -> DataFrame:
    """Restrict ``lines`` to the latest delivery of each file."""
    # One id for each file, so the text itself stays where it is.
    latest = bounded_broadcast(latest_deliveries(vcf_lines).select(F.col("latest_delivery_id").alias("delivery_id")))
    return lines.join(latest, "delivery_id", "left_semi")


def sample_names(lines: DataFrame) -> DataFrame:
    """(delivery_id, sample_names) from the first #CHROM line of each delivery."""
    hdr = lines.where(F.col("line").startswith("#CHROM")).select(
        "delivery_id",
        "line_no",
        F.slice(F.split("line", "\t"), 10, 1 << 30).alias("sample_names"),
    )
    return hdr.groupBy("delivery_id").agg(F.min_by("sample_names", "line_no").alias("sample_names"))


def _dealt_by_position(records: DataFrame) -> DataFrame:
    """Record lines dealt to tasks by ranges of contig and position.

    Only the first two fields are read for it.  The number of tasks follows from the
    size of the text, as the lines are small when packed and become many rows.
    """
    size = records.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    n = max(records.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_TEXT_BYTES))
    start = F.substring_index(F.substring_index("line", "\t", 2), "\t", -1)
    return records.repartitionByRange(n, F.substring_index("line", "\t", 1), try_cast(start, "bigint"))


def classify_records(lines: DataFrame, by_position: bool = False) -> DataFrame:
    """Record lines with their split fields, header sample names and a rejection reason.

    ``reason`` is null for a usable record, else one of QUARANTINE_REASONS
    (first match wins).  ``lines`` must already be free of repeated landings.
    With ``by_position`` each task gets a range of positions.
    """
    headers = sample_names(lines)
    n_names = headers.agg(F.sum(F.size("sample_names"))).first()[0] or 0
    if n_names < HEADER_BROADCAST_NAMES:
        headers = F.broadcast(headers)
    records = lines.where(~F.col("line").startswith("#"))
    if by_position:
        records = _dealt_by_position(records)
    records = records.select("delivery_id", "file_name", "line_no", "delivered_at", F.split("line", "\t").alias("f"))
    joined = records.join(headers, "delivery_id", "left")
    pos = try_cast(F.get(F.col("f"), 1), "bigint")
    n_sample_fields = F.size("f") - 9
    n_names = F.size("sample_names")
    reason = (
        F.when(F.col("sample_names").isNull(), F.lit("no_header"))
        .when((F.size("f") < 9) | pos.isNull() | (pos <= 0), F.lit("bad_fields"))
        .when(n_sample_fields < n_names, F.lit("short_record"))
        .when(n_sample_fields > n_names, F.lit("extra_fields"))
    )
    return joined.withColumn("reason", reason)


def record_quarantine(vcf_lines: DataFrame, repeated: bool = True) -> DataFrame:
    """Every rejected record line of every distinct delivery, with the reason.

    ``repeated`` says whether deliveries may have landed twice.
    """
    return (
        classify_records(distinct_lines(vcf_lines) if repeated else vcf_lines)
        .where(F.col("reason").isNotNull())
        .select("delivery_id", "file_name", "line_no", "reason")
    )


def _first_values(keys: Column, values: Column) -> Column:
    """Map of keys to values; of a repeated key the first value counts."""
    entries = F.zip_with(keys, values, lambda k, v: F.struct(k.alias("key"), v.alias("value")))
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1))


def _site_columns() -> list[Column]:
    f = F.col("f")
    start = try_cast(F.get(f, 1), "bigint") - 1
    ref = F.get(f, 3)
    info_items = F.when(F.get(f, 7) == ".", F.array().cast("array<string>")).otherwise(F.split(F.get(f, 7), ";"))
    info_items = F.filter(info_items, lambda x: x != "")
    info = _first_values(
        F.transform(info_items, lambda x: F.split(x, "=", 2)[0]),
        F.transform(info_items, lambda x: F.get(F.split(x, "=", 2), 1)),
    )
    end = F.coalesce(try_cast(F.try_element_at(info, F.lit("END")), "bigint"), start + F.length(ref))
    return [
        F.get(f, 0).alias("contig"),
        start.alias("start_pos"),
        end.alias("end_pos"),
        F.when(F.get(f, 2) == ".", None).otherwise(F.get(f, 2)).alias("variant_name"),
        ref.alias("ref"),
        F.split(F.get(f, 4), ",").alias("alts"),
        try_cast(F.when(F.get(f, 5) == ".", None).otherwise(F.get(f, 5)), "double").alias("qual"),
        F.when(F.get(f, 6) == ".", F.array().cast("array<string>")).otherwise(F.split(F.get(f, 6), ";")).alias("filters"),
        info.alias("info"),
    ]


def parse_records(vcf_lines: DataFrame, latest_only: bool, repeated: bool = True, by_position: bool = False) -> DataFrame:
    """Usable record lines with site columns, FORMAT keys and raw sample fields.

    ``repeated`` says whether deliveries may have landed twice.  With
    ``by_position`` each task gets a range of positions.
    """
    lines = distinct_lines(vcf_lines) if repeated else vcf_lines
    if latest_only:
        lines = keep_latest_deliveries(lines, vcf_lines)
    ok = classify_records(lines, by_position).where(F.col("reason").isNull())
    return ok.select(
        "delivery_id",
        "file_name",
        "line_no",
        "delivered_at",
        *_site_columns(),
        F.split(F.get(F.col("f"), 8), ":").alias("format"),
        F.slice("f", 10, 1 << 30).alias("sample_fields"),
        "sample_names",
    )


def read_vcf(vcf_lines: DataFrame, latest_only: bool = False) -> DataFrame:
    """One site row per usable record line, with the calls of all samples nested.

    ``calls`` holds one struct per sample in the file's own header order,
    mapping each FORMAT key to its value (keys lacking a value are omitted).
    """
    recs = parse_records(vcf_lines, latest_only)

    def call(name, value):
        vals = F.split(value, ":")
        n = F.least(F.size(vals), F.size("format"))
        return F.struct(
            name.alias("sample_id"),
            _first_values(F.slice("format", 1, n), F.slice(vals, 1, n)).alias("fields"),
        )

    calls = F.zip_with("sample_names", "sample_fields", call)
    return recs.select(
        "delivery_id",
        "line_no",
        "contig",
        "start_pos",
        "end_pos",
        "variant_name",
        "ref",
        "alts",
        "qual",
        "filters",
        "info",
        calls.alias("calls"),
    )


def _optional(value: Column, cast: str) -> Column:
    return try_cast(F.when(value == ".", None).otherwise(value), cast)


def explode_sites(sites: DataFrame) -> DataFrame:
    """One genotype row per site, ALT allele and call of a ``read_vcf`` result."""
    per_alt = sites.select(
        "*", F.posexplode("alts").alias("alt_pos", "alt")
    ).select("*", F.inline("calls"))
    gt = F.try_element_at("fields", F.lit("GT"))
    return per_alt.select(
        "delivery_id",
        "sample_id",
        "contig",
        "start_pos",
        "end_pos",
        "variant_name",
        "ref",
        "alt",
        F.coalesce(alleles_from_gt(gt, F.col("alt_pos") + 1), F.array().cast("array<string>")).alias(
            "alleles"
        ),
        F.coalesce(F.instr(gt, "|") > 0, F.lit(False)).alias("phased"),
        _optional(F.try_element_at("fields", F.lit("DS")), "double").alias("dosage"),
        _optional(F.try_element_at("fields", F.lit("GQ")), "int").alias("genotype_quality"),
    )


def records_to_genotypes(recs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Flat genotype rows from parsed records, without building per-call maps.

    FORMAT positions of GT, DS and GQ are located once per record, and only
    these parts of a sample field are read.  ``extra`` names record columns to
    carry along (for example delivery_id and line_no for merges).
    """
    per_alt = recs.select(
        *extra,
        "contig",
        "start_pos",
        "end_pos",
        "variant_name",
        "ref",
        # Every record has an ALT.  The plain form would test that before records are dealt to tasks, and split them for it.
        F.posexplode_outer("alts").alias("alt_pos", "alt"),
        F.array_position("format", "GT").alias("gt_i"),
        F.array_position("format", "DS").alias("ds_i"),
        F.array_position("format", "GQ").alias("gq_i"),
        F.arrays_zip(
            F.col("sample_names").alias("sample_id"), F.col("sample_fields").alias("value")
        ).alias("calls"),
    )

    def part(i: str) -> Column:
        # A missing part is an empty text here, which is no number either.
        return F.when(F.col(i) > 0, F.split_part("value", F.lit(":"), F.col(i).cast("int")))

    # GT comes first in nearly every file.
    first = F.substring_index("value", ":", 1)
    later = F.get(F.split("value", ":"), F.col("gt_i").cast("int") - 1)
    per_call = per_alt.select("*", F.inline("calls")).withColumns(
        {"gt": F.when(F.col("gt_i") == 1, first).when(F.col("gt_i") > 1, later), "ds": part("ds_i"), "gq": part("gq_i")}
    )
    gt = F.col("gt")
    return per_call.select(
        *extra,
        "sample_id",
        "contig",
        "start_pos",
        "end_pos",
        "variant_name",
        "ref",
        "alt",
        F.coalesce(alleles_from_gt(gt, F.col("alt_pos") + 1), F.array().cast("array<string>")).alias(
            "alleles"
        ),
        F.coalesce(F.instr(gt, "|") > 0, F.lit(False)).alias("phased"),
        _optional(F.col("ds"), "double").alias("dosage"),
        _optional(F.col("gq"), "int").alias("genotype_quality"),
    )


def in_position_order(recs: DataFrame) -> DataFrame:
    """Parsed records dealt to tasks by ranges of positions and sorted there.

    Their genotype rows then come in the order of a store, and one row for
    each record is moved instead of one for each call.  Ranges hold equal
    numbers of records however crowded a contig is.
    """
    return recs.repartitionByRange(*KEY).sortWithinPartitions(*KEY)


def convert_vcf(vcf_lines: DataFrame, repeated: bool = True) -> DataFrame:
    """Genotype rows of the latest delivery of every file (the store's content), in position order within tasks."""
    recs = parse_records(vcf_lines, latest_only=True, repeated=repeated, by_position=True).sortWithinPartitions(*KEY)
    return records_to_genotypes(recs).select(*GENOTYPE_COLUMNS)


def allele_count_check(vcf_lines: DataFrame) -> DataFrame:
    """Records whose INFO AC disagrees with the ALT counts of their own calls.

    For each ALT index i: reported = i-th comma value of AC; computed =
    number of GT tokens equal to i across the record's samples.  One row per
    record and index where they differ or AC is missing.
    """
    recs = parse_records(vcf_lines, latest_only=False)
    gt_i = F.array_position("format", "GT")
    tokens = F.flatten(
        F.transform(
            "sample_fields",
            lambda v: F.split(F.coalesce(F.when(gt_i > 0, F.get(F.split(v, ":"), gt_i.cast("int") - 1)), F.lit("")), "[|/]"),
        )
    )
    ac = F.split(F.try_element_at("info", F.lit("AC")), ",")
    per_alt = recs.select(
        "delivery_id", "line_no", tokens.alias("tokens"), ac.alias("ac"), F.posexplode("alts").alias("p", "alt")
    )
    idx = (F.col("p") + 1).cast("string")
    checked = per_alt.select(
        "delivery_id",
        "line_no",
        (F.col("p") + 1).cast("int").alias("alt_index"),
        try_cast(F.get(F.col("ac"), F.col("p")), "int").alias("reported"),
        F.size(F.filter("tokens", lambda t: t == idx)).cast("int").alias("computed"),
    )
    return checked.where(F.col("reported").isNull() | (F.col("reported") != F.col("computed")))
