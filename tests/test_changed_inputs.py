"""Jobs must follow inputs that change, and leave nothing out."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from popstrat.plans import jobs
from popstrat.schemas import PANEL_LINES
from popstrat.sources import panel, store


@pytest.fixture()
def own_copy(small_dir, scratch):
    copy = os.path.join(scratch, "tables")
    os.mkdir(copy)
    for name in ("genotypes", "panel_lines", "vcf_lines", "regions_of_interest"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{copy}/{name}.parquet")
    return copy


def test_training_sees_a_changed_store(spark, own_copy, small_dir):
    before = jobs.stratify(spark, own_copy)
    gone = [r.sample_id for r in before.orderBy("sample_id").limit(20).collect()]
    rest = spark.read.parquet(f"{small_dir}/genotypes.parquet").where(~F.col("sample_id").isin(gone))
    shutil.move(f"{own_copy}/genotypes.parquet", f"{own_copy}/old.parquet")
    rest.coalesce(1).write.parquet(f"{own_copy}/genotypes.parquet")
    after = jobs.stratify(spark, own_copy)
    assert after.count() == before.count() - 20


def test_reports_cover_all_clusters_of_their_model(spark, small_dir):
    table = jobs.confusion_matrix(spark, small_dir, k=3)
    assert {r.cluster for r in table.select("cluster").distinct().collect()} == {0, 1, 2}
    assert table.agg(F.sum("n_samples")).first()[0] == jobs.stratify(spark, small_dir, k=3).count()


def test_conflicting_panel_fails_even_when_only_counted(spark):
    # Two invented lines that disagree about one sample.
    lines = [("p", 1, "S1\tKEL\tNRT\tA"), ("p", 2, "S1\tTAB\tNRT\tA")]
    with pytest.raises(Exception, match="S1 is listed with two different populations"):
        panel.read_panel(spark.createDataFrame(lines, PANEL_LINES), "p").count()


def test_every_region_is_a_complete_store(spark, own_copy, scratch):
    out = os.path.join(scratch, "regions")
    rows = jobs.extract_regions_batch(spark, own_copy, out)
    counts = {r.region_id: r["count"] for r in rows.groupBy("region_id").count().collect()}
    regions = spark.read.parquet(f"{own_copy}/regions_of_interest.parquet").select("region_id").collect()
    for r in regions:
        assert store.read_genotypes(spark, f"{out}/region_id={r.region_id}").count() == counts.get(r.region_id, 0)


def test_every_pair_of_populations_is_reported(spark, small_dir):
    n = jobs.panel(spark, small_dir).select("population").distinct().count()
    assert jobs.all_pairs_separation(spark, small_dir).count() == n * (n - 1) // 2


def test_fixed_start_costs_agree_with_the_fixed_start_fit(spark, small_dir):
    sweep = {r.k: r for r in jobs.kmeans_cost_sweep_fixed_start(spark, small_dir).collect()}
    one = jobs.kmeans_fixed_start(spark, small_dir).agg(F.sum("sq_distance")).first()[0]
    assert set(sweep) == {2, 3, 4, 5, 6} and abs(sweep[2].cost - one) < 1e-6 * one


def test_request_shares_sum_to_one(spark, small_dir):
    rows = jobs.score_requests_by_model(spark, small_dir).collect()
    assert sum(r.n_requests for r in rows) == jobs.request_dedup(spark, small_dir).count()
    assert all(abs(sum(r[3:]) - 1) < 1e-9 for r in rows)
