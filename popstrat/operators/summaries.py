"""Summaries and quality checks of a genotype store.

Distinct counts are written as Spark aggregates, which run as two-level
aggregations (first on (group, value), then partial counts per group), so a
hot contig or sample never funnels its raw rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstrat.functions.genotype import ALT, NO_CALL, REF, count_of, dosage, java_string_hash
from popstrat.schemas import GENOTYPE_COLUMNS, KEY
from popstrat.session import bounded_broadcast

MERGE_KEY = ["sample_id", "contig", "start_pos", "end_pos", "alt"]


def allele_dosage(genotypes: DataFrame) -> DataFrame:
    """Each row's dosage: alleles that are not the reference (no-calls count)."""
    return genotypes.select(
        "sample_id", *KEY, "alt", "alleles", dosage("alleles").alias("allele_dosage")
    )


def variant_ids(genotypes: DataFrame) -> DataFrame:
    """Distinct variants with their text identity.

    Rows with a null KEY part identify no variant and are left out; for the
    rest ``concat_ws`` equals the strict identity and is never null.
    """
    keyed = genotypes.select(*KEY).where(F.col("contig").isNotNull() & F.col("start_pos").isNotNull() & F.col("end_pos").isNotNull())
    return keyed.distinct().withColumn("variant_id", F.concat_ws(":", *KEY))


def variant_hashes(genotypes: DataFrame) -> DataFrame:
    """Distinct variants with identity and signed 32-bit identity hash."""
    return variant_ids(genotypes).withColumn("variant_hash", java_string_hash("variant_id"))


def count_distinct_samples(genotypes: DataFrame) -> int:
    return int(genotypes.agg(F.count_distinct("sample_id")).first()[0])


def count_distinct_variants(genotypes: DataFrame) -> int:
    return int(genotypes.agg(F.count_distinct(*KEY)).first()[0])


def sample_call_summary(genotypes: DataFrame) -> DataFrame:
    """Per sample: rows, variants, no-call, reference-only and alternate rows."""
    n_variants_total = count_distinct_variants(genotypes)
    return genotypes.groupBy("sample_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(*KEY).alias("n_variants"),
        F.sum(F.array_contains("alleles", NO_CALL).cast("long")).alias("n_no_call"),
        F.sum((count_of("alleles", REF) == F.size("alleles")).cast("long")).alias("n_hom_ref"),
        F.sum(F.array_contains("alleles", ALT).cast("long")).alias("n_with_alt"),
    ).withColumn("missing_variants", F.lit(n_variants_total).cast("long") - F.col("n_variants"))


def variant_missingness(genotypes: DataFrame) -> DataFrame:
    """Per variant: rows, samples with a row, samples without one, no-call rows."""
    n = count_distinct_samples(genotypes)
    return (
        genotypes.groupBy(*KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("sample_id").alias("n_samples"),
            F.sum(F.array_contains("alleles", NO_CALL).cast("long")).alias("n_no_call"),
        )
        .withColumn("n_absent", F.lit(n).cast("long") - F.col("n_samples"))
        .withColumn("absent_fraction", F.col("n_absent") / F.lit(float(n)))
        .select(*KEY, "n_rows", "n_samples", "n_absent", "n_no_call", "absent_fraction")
    )


def population_allele_frequency(genotypes: DataFrame, panel: DataFrame) -> DataFrame:
    """ALT allele frequency of each variant and ALT within each panel population.

    Rows of samples outside the panel are ignored and exact repeated rows
    count once.  frequency = Alt entries / called (non-NoCall) entries.
    """
    pops = bounded_broadcast(panel.select("sample_id", "population"))
    # One shuffle on (KEY, alt) serves the dedup and both groupings, whose
    # keys all contain it; one variant holds at most a few rows per sample.
    rows = genotypes.select(*GENOTYPE_COLUMNS).join(pops, "sample_id").repartition(*KEY, "alt").dropDuplicates()
    agg = rows.groupBy(*KEY, "alt", "population").agg(
        F.sum(count_of("alleles", ALT)).alias("alt_count"),
        F.sum(F.size("alleles") - count_of("alleles", NO_CALL)).cast("long").alias("called"),
        F.count_distinct("sample_id").alias("n_samples"),
    )
    return agg.select(
        *KEY,
        "alt",
        "population",
        "alt_count",
        "called",
        F.when(F.col("called") > 0, F.col("alt_count") / F.col("called")).alias("frequency"),
        "n_samples",
    )


def contig_summary(genotypes: DataFrame) -> DataFrame:
    """Per contig: variants, rows, samples and the covered span."""
    return genotypes.groupBy("contig").agg(
        F.count_distinct("start_pos", "end_pos").alias("n_variants"),
        F.count("*").alias("n_rows"),
        F.count_distinct("sample_id").alias("n_samples"),
        F.min("start_pos").alias("min_start"),
        F.max("end_pos").alias("max_end"),
    )


def duplicate_calls(genotypes: DataFrame) -> DataFrame:
    """(sample, variant, ALT) groups with two or more rows and whether they disagree."""
    # Only the key and a hash of the other columns move; nulls leave a hash as it is, so their places are hashed too.
    others = [c for c in GENOTYPE_COLUMNS if c not in MERGE_KEY]
    content = F.xxhash64(*others, *(F.col(c).isNull() for c in others))
    rows = genotypes.select(*MERGE_KEY, content.alias("content")).repartition(*MERGE_KEY)
    # Both groupings contain MERGE_KEY, so one shuffle on it serves them.
    exact = rows.groupBy(*MERGE_KEY, "content").agg(F.count("*").alias("copies"))
    groups = exact.groupBy(*MERGE_KEY).agg(F.sum("copies").alias("n_rows"), F.count("*").alias("n_distinct"))
    return groups.where(F.col("n_rows") >= 2).withColumn("conflicting", F.col("n_distinct") > 1)


def genotype_dedup(genotypes: DataFrame) -> DataFrame:
    """Distinct rows; disagreeing rows of one (sample, variant, ALT) are all kept."""
    return genotypes.select(*GENOTYPE_COLUMNS).distinct()


def multiallelic_sites(genotypes: DataFrame) -> DataFrame:
    """Variant spans with two or more distinct ALT values."""
    per_alt = genotypes.groupBy(*KEY, "alt").agg(F.count("*").alias("n"))
    return (
        per_alt.groupBy(*KEY)
        .agg(
            F.count("*").alias("n_alts"),
            F.array_sort(F.collect_list("alt")).alias("alts"),
            F.sum("n").alias("n_rows"),
        )
        .where(F.col("n_alts") >= 2)
    )


# Width of the position bins that regions are joined on.
REGION_BIN_BP = 1_000_000


def region_rows(genotypes: DataFrame, regions: DataFrame) -> DataFrame:
    """Genotype rows tagged with every region that contains them.

    A region contains a row when start_pos >= region start, end_pos <=
    region end and the contig matches (a null region contig matches every
    contig).  This is a binned range join: each region is expanded into the
    position bins it covers and joined on (contig, bin) or, for regions on
    every contig, on the bin alone, with the range test as a condition.  A
    row meets a region only through the bin of its start, so it is never
    counted twice, and no contig is funnelled into one task even when the
    regions are too many to broadcast.
    """
    # A region may end far beyond the last variant; bins reach only as far as the store.
    last = genotypes.agg(F.max("start_pos")).first()[0] or 0
    wanted = regions.where((F.col("start_pos") <= F.col("end_pos")) & (F.col("start_pos") <= last))
    r = wanted.select(
        "region_id",
        F.col("contig").alias("r_contig"),
        F.col("start_pos").alias("r_start"),
        F.col("end_pos").alias("r_end"),
        F.explode(
            F.sequence(
                F.floor(F.greatest("start_pos", F.lit(0)) / REGION_BIN_BP).cast("long"),
                F.floor(F.greatest(F.least("end_pos", F.lit(last)), F.lit(0)) / REGION_BIN_BP).cast("long"),
            )
        ).alias("r_bin"),
    )
    g = genotypes.withColumn("bin", F.floor(F.col("start_pos") / REGION_BIN_BP).cast("long"))
    inside = (F.col("start_pos") >= F.col("r_start")) & (F.col("end_pos") <= F.col("r_end"))
    named = bounded_broadcast(r.where(F.col("r_contig").isNotNull()))
    anywhere = bounded_broadcast(r.where(F.col("r_contig").isNull()))
    by_contig = g.join(named, (g["contig"] == named["r_contig"]) & (g["bin"] == named["r_bin"]) & inside)
    by_range = g.join(anywhere, (g["bin"] == anywhere["r_bin"]) & inside)
    cols = ["region_id", *GENOTYPE_COLUMNS]
    return by_contig.select(*cols).unionByName(by_range.select(*cols))


def region_variant_counts(genotypes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region: contained variants, rows and samples; empty regions give zeros."""
    counts = region_rows(genotypes, regions).groupBy("region_id").agg(
        F.count_distinct(*KEY).alias("n_variants"),
        F.count("*").alias("n_rows"),
        F.count_distinct("sample_id").alias("n_samples"),
    )
    return regions.select("region_id").join(counts, "region_id", "left").select(
        "region_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_variants", "n_rows", "n_samples")],
    )


def population_sizes(panel: DataFrame, genotypes: DataFrame) -> DataFrame:
    """Panel samples per population and how many have genotype rows."""
    genotyped = genotypes.select("sample_id").distinct().withColumn("has_rows", F.lit(1))
    joined = panel.join(genotyped, "sample_id", "left")
    return joined.groupBy("population").agg(
        F.min("super_population").alias("super_population"),
        F.count_distinct("sample_id").alias("n_samples"),
        F.count_distinct(F.when(F.col("has_rows") == 1, F.col("sample_id"))).alias("n_genotyped"),
    )


def variant_hash_collisions(genotypes: DataFrame) -> DataFrame:
    """Pairs of distinct variant identities whose 32-bit hashes are equal.

    Only hashes shared by two or more identities are paired, so the pairing
    touches just the colliding few.
    """
    ids = variant_hashes(genotypes).select("variant_id", "variant_hash")
    shared = ids.groupBy("variant_hash").agg(F.count("*").alias("n")).where(F.col("n") >= 2).select(
        F.col("variant_hash").alias("shared_hash")
    )
    # Null-safe equality: a plain equi-join would make Catalyst infer a
    # not-null filter on the hash and push it below the distinct, computing
    # the hash once per genotype row instead of once per variant.
    colliding = ids.join(shared, ids["variant_hash"].eqNullSafe(shared["shared_hash"])).select(
        "variant_hash", "variant_id"
    )
    a = colliding.select(F.col("variant_hash"), F.col("variant_id").alias("id_a"))
    b = colliding.select(F.col("variant_hash").alias("hash_b"), F.col("variant_id").alias("id_b"))
    return a.join(b, a["variant_hash"].eqNullSafe(b["hash_b"]) & (a["id_a"] < b["id_b"])).select(
        "variant_hash", "id_a", "id_b"
    )


def resolve_variant_hashes(variant_lists: DataFrame, genotypes: DataFrame) -> DataFrame:
    """Map saved list hashes to store variants: stale, resolved or ambiguous."""
    store = variant_hashes(genotypes).groupBy("variant_hash").agg(
        F.count("*").alias("n_matches"), F.min(F.struct(*KEY)).alias("match")
    ).withColumnRenamed("variant_hash", "store_hash")
    entries = variant_lists.select("model_id", "list_name", "variant_hash").distinct()
    # Null-safe equality keeps the hash from being pushed below the distinct.
    joined = entries.join(store, entries["variant_hash"].eqNullSafe(store["store_hash"]), "left").withColumn(
        "n_matches", F.coalesce("n_matches", F.lit(0)).cast("long")
    )
    resolved = F.col("n_matches") == 1
    return joined.select(
        "model_id",
        "list_name",
        "variant_hash",
        "n_matches",
        F.when(F.col("n_matches") == 0, "stale").when(resolved, "resolved").otherwise("ambiguous").alias("status"),
        *[F.when(resolved, F.col(f"match.{c}")).alias(c) for c in KEY],
    )


def kept_variant_hashes(variant_lists: DataFrame) -> DataFrame:
    """Per model, the hashes in its 'all' list and not in its 'missing' list."""
    all_list = variant_lists.where(F.col("list_name") == "all").select("model_id", "variant_hash").distinct()
    missing = variant_lists.where(F.col("list_name") == "missing").select("model_id", "variant_hash")
    return all_list.join(missing, ["model_id", "variant_hash"], "left_anti")


def model_alignment_check(centroids: DataFrame, genotypes: DataFrame) -> DataFrame:
    """Per saved model: shape, consistency and how its variants look in the store."""
    model = centroids.groupBy("model_id").agg(
        F.count_distinct("cluster").alias("n_clusters"),
        F.count_distinct(*KEY).alias("n_features"),
        F.count_distinct("cluster", *KEY).alias("n_cells"),
    )
    fi_keys = centroids.groupBy("model_id", "feature_index").agg(F.count_distinct(*KEY).alias("n_keys"))
    fi_ok = fi_keys.groupBy("model_id").agg(F.max("n_keys").alias("max_keys"))
    keys = centroids.select("model_id", *KEY).distinct()
    n_all = count_distinct_samples(genotypes)
    at_keys = genotypes.join(bounded_broadcast(keys.select(*KEY).distinct()), KEY, "left_semi")
    per_key = at_keys.groupBy(*KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("sample_id").alias("n_samples"),
        F.count_distinct("alt").alias("n_alts"),
    )
    store = keys.join(per_key, KEY, "left").groupBy("model_id").agg(
        F.count(F.col("n_rows")).alias("n_in_store"),
        F.sum(((F.col("n_rows") == n_all) & (F.col("n_samples") == n_all)).cast("long")).alias("n_complete"),
        F.sum((F.col("n_alts") >= 2).cast("long")).alias("n_multiallelic"),
    )
    return (
        model.join(fi_ok, "model_id")
        .join(store, "model_id")
        .select(
            "model_id",
            "n_clusters",
            "n_features",
            (
                (F.col("n_cells") == F.col("n_clusters") * F.col("n_features"))
                & (F.col("max_keys") == 1)
            ).alias("consistent"),
            "n_in_store",
            F.coalesce("n_complete", F.lit(0)).cast("long").alias("n_complete"),
            F.coalesce("n_multiallelic", F.lit(0)).cast("long").alias("n_multiallelic"),
        )
    )


def approx_cohort_counts(cohort: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows; HyperLogLog++ estimates of distinct samples and variants."""
    return cohort.agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("sample_id", rsd).alias("n_samples_est"),
        F.approx_count_distinct(F.xxhash64(*KEY), rsd).alias("n_variants_est"),
    )


def approx_distinct_by_contig(genotypes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per contig: exact rows and sketch estimates of distinct variants and samples.

    Sketches merge partially per task, so a hot contig costs no more than
    any other in the final step.
    """
    return genotypes.groupBy("contig").agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct(F.xxhash64("start_pos", "end_pos"), rsd).alias("variants_est"),
        F.approx_count_distinct("sample_id", rsd).alias("samples_est"),
    )


def approx_missingness_quantiles(genotypes: DataFrame, panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per population, approximate quantiles of the share of variants each sample lacks."""
    v = count_distinct_variants(genotypes)
    per_sample = genotypes.groupBy("sample_id").agg(F.count_distinct(*KEY).alias("n_keys"))
    shares = per_sample.select("sample_id", (1.0 - F.col("n_keys") / F.lit(float(v))).alias("missing_share"))
    pops = bounded_broadcast(panel.select("sample_id", "population"))
    q = F.percentile_approx("missing_share", [0.5, 0.9, 0.99], accuracy)
    out = shares.join(pops, "sample_id", "left").groupBy("population").agg(
        F.count("*").alias("n_samples"), q.alias("q")
    )
    return out.select(
        "population", "n_samples", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )
