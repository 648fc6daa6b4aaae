import numpy as np

from popstrat.plans import jobs


def test_cluster_report_laws(spark, small_dir):
    preds = jobs.stratify(spark, small_dir).collect()
    report = jobs.cluster_report(spark, small_dir).collect()
    assert len(report) == 2 * 2
    for pop in ("KEL", "TAB"):
        cells = [r for r in report if r.population == pop]
        assert sum(r.n_samples for r in cells) == sum(1 for p in preds if p.population == pop)
        assert sum(r.dominant for r in cells) <= 1
    preview = jobs.preview_predictions(spark, small_dir).collect()
    assert [r.sample_id for r in preview] == sorted(p.sample_id for p in preds)[:10]
    assert preview[0].cluster == 0


def test_pairs_and_super_populations(spark, small_dir):
    pairs = jobs.all_pairs_separation(spark, small_dir).collect()
    n_pops = jobs.read_panel(spark, small_dir).select("population").distinct().count()
    assert len(pairs) == n_pops * (n_pops - 1) // 2
    assert all(0.5 <= r.accuracy <= 1.0 and 0.5 <= r.purity <= 1.0 for r in pairs)
    supers = jobs.cluster_super_populations(spark, small_dir).collect()
    assert {r.cluster for r in supers} == {0, 1, 2, 3}


def test_seed_stability_laws(spark, small_dir):
    rows = {r.start: r for r in jobs.seed_stability(spark, small_dir, n_starts=3).collect()}
    assert sorted(rows) == [0, 1, 2]
    assert rows[0].agreement == 1.0
    assert all(0.0 <= r.agreement <= 1.0 and r.cost >= 0 and r.n_nonempty <= 2 for r in rows.values())
