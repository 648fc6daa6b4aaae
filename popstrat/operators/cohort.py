"""Cohort selection and variant completeness.

A cohort is the genotype rows of the samples in a filtered panel.  A
variant (KEY = contig, start_pos, end_pos) is complete when every cohort
sample that has any cohort row has exactly one row there; otherwise it is
incomplete and is left out of the feature vectors.  Surplus rows (repeats,
multi-allelic splits) make a variant incomplete just like absences.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstrat.functions.genotype import NO_CALL, variant_id
from popstrat.schemas import KEY
from popstrat.session import bounded_broadcast


def select_cohort(genotypes: DataFrame, panel: DataFrame) -> DataFrame:
    """Genotype rows whose sample_id is in ``panel`` (exact match).

    The panel is a dimension with one row per sample; it is broadcast once
    its size is checked, so the genotype scan is never shuffled here.  A
    semi join cannot duplicate rows even if a sample were listed twice.
    """
    ids = bounded_broadcast(panel.select("sample_id").distinct())
    return genotypes.join(ids, "sample_id", "left_semi")


def filter_samples(genotypes: DataFrame, sample_ids: Iterable[str]) -> DataFrame:
    """Rows of the named samples; ids are trimmed, stored ids are not altered."""
    ids = sorted({s.strip() for s in sample_ids if s is not None})
    return genotypes.where(F.col("sample_id").isin(ids) if ids else F.lit(False))


def scan_cohort_region(genotypes: DataFrame, sample_ids: Iterable[str], contig: str, lo: int, hi: int) -> DataFrame:
    """Rows matching a sample set, one contig and a position range at once.

    All four conditions are simple comparisons on stored columns, so the
    Parquet scan receives them as pushed filters (and contig as partition
    pruning on a partitioned store).
    """
    ids = sorted({s.strip() for s in sample_ids if s is not None})
    return genotypes.where(
        (F.col("sample_id").isin(ids) if ids else F.lit(False))
        & (F.col("contig") == F.lit(contig))
        & (F.col("start_pos") >= F.lit(lo))
        & (F.col("end_pos") <= F.lit(hi))
    )


def cohort_counts(cohort: DataFrame) -> DataFrame:
    """One row: cohort rows, distinct samples and distinct variants (exact)."""
    return cohort.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("sample_id").alias("n_samples"),
        F.count_distinct(*KEY).alias("n_variants"),
    )


def distinct_variants(cohort: DataFrame) -> DataFrame:
    """Every variant of the cohort with its text identity contig:start:end."""
    return cohort.select(*KEY).distinct().withColumn("variant_id", variant_id())


def variant_call_counts(cohort: DataFrame) -> DataFrame:
    """Rows (every repeat and ALT row) and distinct samples per variant."""
    return cohort.groupBy(*KEY).agg(
        F.count("*").alias("n_calls"), F.count_distinct("sample_id").alias("n_samples")
    )


def count_samples(cohort: DataFrame) -> int:
    """Distinct samples with at least one cohort row (a scalar)."""
    return int(cohort.agg(F.count_distinct("sample_id")).first()[0])


def variant_completeness(cohort: DataFrame, n_samples: int | None = None, no_call_missing: bool = False) -> DataFrame:
    """Per variant: n_calls, n_samples_with_calls, n_cohort_samples, complete.

    ``complete`` holds when the row count and the distinct-sample count both
    equal the cohort's sample count, i.e. every sample has exactly one row;
    a repeat cannot cancel an absence.  With ``no_call_missing`` a variant
    with any no-call allele is also incomplete.
    """
    if n_samples is None:
        n_samples = count_samples(cohort)
    aggs = [
        F.count("*").alias("n_calls"),
        F.count_distinct("sample_id").alias("n_samples_with_calls"),
    ]
    if no_call_missing:
        aggs.append(F.max(F.array_contains("alleles", NO_CALL)).alias("has_no_call"))
    stats = cohort.groupBy(*KEY).agg(*aggs).withColumn("n_cohort_samples", F.lit(n_samples).cast("long"))
    complete = (F.col("n_calls") == F.col("n_cohort_samples")) & (
        F.col("n_samples_with_calls") == F.col("n_cohort_samples")
    )
    if no_call_missing:
        complete = complete & ~F.col("has_no_call")
    return stats.withColumn("complete", complete)


def incomplete_variants(cohort: DataFrame, n_samples: int | None = None) -> DataFrame:
    """Variants where some cohort sample has no row or more than one row."""
    return (
        variant_completeness(cohort, n_samples)
        .where(~F.col("complete"))
        .select(*KEY, "n_calls", "n_samples_with_calls", "n_cohort_samples")
    )


def complete_keys(cohort: DataFrame, n_samples: int | None = None, no_call_missing: bool = False) -> DataFrame:
    """KEYs of the complete variants."""
    return variant_completeness(cohort, n_samples, no_call_missing).where("complete").select(*KEY)


def drop_variants(cohort: DataFrame, n_samples: int | None = None) -> DataFrame:
    """Cohort rows at complete variants only (an anti join on the incomplete KEYs)."""
    missing = incomplete_variants(cohort, n_samples).select(*KEY)
    return cohort.join(missing, KEY, "left_anti").select(*cohort.columns)


def keep_variants(genotypes: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose KEY is one of ``keys`` (exact match on all three parts)."""
    keyset = bounded_broadcast(keys.select(*KEY).distinct())
    return genotypes.join(keyset, KEY, "left_semi").select(*genotypes.columns)


def attach_population(samples: DataFrame, panel: DataFrame) -> DataFrame:
    """Add the panel population to rows keyed by sample_id; null when unlisted."""
    pops = bounded_broadcast(panel.select("sample_id", "population"))
    return samples.join(pops, "sample_id", "left")
