"""Jobs read genotypes that were delivered as a folder of Parquet files without a completion marker."""

import os
import tempfile

import pytest

from popstrat.plans import jobs

JOBS = [
    "ancestry_shares",
    "attach_population",
    "approx_distinct_variants_by_contig",
    "approx_cohort_counts",
    "centroid_distances",
    "cluster_purity",
    "approx_missingness_quantiles",
    "cluster_report",
    "cohort_counts",
    "cluster_super_populations",
    "assign_clusters",
    "contig_summary",
    "confusion_matrix",
    "distinct_variants",
    "dosage",
    "drop_variants",
    "dominant_cluster",
    "duplicate_calls",
    "export_vcf",
    "extract_region",
    "filter_region",
    "extract_regions_batch",
    "genotype_pca",
]


@pytest.fixture(scope="module")
def delivered(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(small_dir):
        if name != "genotypes.parquet":
            os.symlink(f"{small_dir}/{name}", f"{folder}/{name}")
    genotypes = spark.read.parquet(f"{small_dir}/genotypes.parquet").repartition(3)
    genotypes.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/genotypes.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_reads_a_delivered_folder(spark, delivered, name):
    assert not getattr(jobs, name)(spark, delivered).isEmpty()
