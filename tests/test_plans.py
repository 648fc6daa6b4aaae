"""Physical plans: filters reach the Parquet scan and no query runs Python per row."""

import pytest

from popstrat.plans import jobs
from tests.compare import formatted_plan

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_QUERIES = [
    "filter_region",
    "filter_samples",
    "scan_cohort_region",
    "select_cohort",
    "drop_variants",
    "keep_variants",
    "cohort_counts",
    "variant_call_counts",
    "incomplete_variants",
    "read_vcf",
    "explode_genotypes",
    "vcf_record_quarantine",
    "allele_count_check",
    "latest_deliveries",
    "panel_quarantine",
    "population_sizes",
    "sample_call_summary",
    "variant_missingness",
    "population_allele_frequency",
    "contig_summary",
    "duplicate_calls",
    "multiallelic_sites",
    "region_variant_counts",
    "variant_hash",
    "variant_hash_collisions",
    "resolve_variant_hashes",
    "kept_variants",
    "model_alignment_check",
    "sample_coverage",
    "centroid_distances",
    "score_samples",
    "score_requests_batch",
    "request_dedup",
    "approx_cohort_counts",
    "approx_distinct_variants_by_contig",
    "approx_missingness_quantiles",
]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_in_plan(spark, small_dir, name):
    plan = formatted_plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_region_scan_pushes_all_four_conditions(spark, small_dir):
    plan = formatted_plan(jobs.scan_cohort_region(spark, small_dir))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for part in ("In(sample_id", "EqualTo(contig,6)", "GreaterThanOrEqual(start_pos,30000)", "LessThanOrEqual(end_pos,730000)"):
        assert part in pushed


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = formatted_plan(jobs.contig_summary(spark, small_dir))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "alleles" not in schema and "variant_name" not in schema
