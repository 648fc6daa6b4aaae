import numpy as np
import pytest
from pyspark.sql import functions as F

from popstrat.plans import jobs, kmeans


def lloyd_first_start(ids, X, k, max_iter=10):
    """Plain Lloyd iterations from the first k samples, as the fixed-start rule states."""
    centres = X[:k].copy()
    assign = None
    for _ in range(max_iter):
        d = ((X[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for j in range(k):
            if (assign == j).any():
                centres[j] = X[assign == j].mean(axis=0)
    d = ((X - centres[assign]) ** 2).sum(axis=1)
    return dict(zip(ids, zip(assign.tolist(), d.tolist())))


def long_features(spark, vectors):
    rows = [(0, s, i, float(v)) for s, vec in vectors.items() for i, v in enumerate(vec)]
    return spark.createDataFrame(rows, "grp int, sample_id string, feature_index int, dosage double")


def test_fixed_start_matches_brute_force_on_the_cohort(spark, small_dir):
    vecs = {r.sample_id: r.dosages for r in jobs.sample_vectors(spark, small_dir).collect()}
    ids = sorted(vecs)
    X = np.array([vecs[s] for s in ids])
    want = lloyd_first_start(ids, X, 2)
    got = {r.sample_id: (r.cluster, r.sq_distance) for r in jobs.kmeans_fixed_start(spark, small_dir).collect()}
    assert set(got) == set(want)
    for s in ids:
        assert got[s][0] == want[s][0]
        assert got[s][1] == pytest.approx(want[s][1], rel=1e-9, abs=1e-9)


def planted(seed=3, n=40, width=12):
    rnd = np.random.default_rng(seed)
    vecs = {}
    for i in range(n):
        p = 0.15 if i % 2 == 0 else 0.85
        vecs[f"S{i:03d}"] = rnd.binomial(2, p, size=width).astype(float).tolist()
    return vecs


def test_seeded_fit_recovers_planted_groups_and_ignores_partitioning(spark):
    vecs = planted()
    base = long_features(spark, vecs)
    results = []
    for parts in (1, 3, 7):
        df = base.repartition(parts).orderBy(F.rand(parts))
        fit = kmeans.fit(df, 2, max_iter=10, seed=11)
        _, preds, _ = kmeans.renumbered(fit)
        results.append({r.sample_id: r.cluster for r in preds.collect()})
    assert results[0] == results[1] == results[2]
    got = results[0]
    assert got["S000"] == 0
    assert all(got[s] == int(s[1:]) % 2 for s in got)


def test_empty_cluster_keeps_its_centre_and_duplicates_are_fine(spark):
    vecs = {"A": [0.0, 0.0], "B": [0.0, 0.0], "C": [2.0, 2.0]}
    fit = kmeans.fit(long_features(spark, vecs), 3, init="first")
    clusters = {r.sample_id: r.cluster for r in fit.assignment.collect()}
    assert clusters["A"] == clusters["B"] == 0 and clusters["C"] == 2
    cents = {(r.cluster, r.feature_index): r.value for r in fit.centres.collect()}
    assert cents[(1, 0)] == 0.0 and cents[(2, 0)] == 2.0


def test_grouped_fits_match_single_fits(spark):
    vecs = planted(5, 30, 8)
    base = long_features(spark, vecs)
    single = kmeans.fit(base, 2, seed=4).summary.first().cost
    two = base.drop("grp").select(F.explode(F.array(F.lit(1), F.lit(2))).alias("grp"), "*")
    costs = {r.grp: r.cost for r in kmeans.fit(two, 2, seed=4).summary.collect()}
    assert costs[1] == pytest.approx(single) or costs[2] == pytest.approx(single)


def test_cost_sweep_laws(spark, small_dir):
    vecs = {r.sample_id: r.dosages for r in jobs.sample_vectors(spark, small_dir).collect()}
    X = np.array(list(vecs.values()))
    total = ((X - X.mean(axis=0)) ** 2).sum()
    distinct = len({tuple(v) for v in X.tolist()})
    rows = {r.k: r for r in jobs.kmeans_cost_sweep(spark, small_dir).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6]
    for k, r in rows.items():
        assert 0 <= r.cost <= total + 1e-6
        assert 1 <= r.n_nonempty <= min(k, distinct)


def test_seeded_fits_leave_no_cluster_empty_and_nothing_cached(spark):
    rnd = np.random.default_rng(1)
    rows = [
        (grp, f"S{s}", f, float(v))
        for grp in range(150)
        for s, point in enumerate(rnd.normal(size=(9, 2)))
        for f, v in enumerate(point)
    ]
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    points = spark.createDataFrame(rows, "grp int, sample_id string, feature_index int, dosage double")
    summary = kmeans.fit(points, 6, seed=2).summary.collect()
    assert len(summary) == 150 and {r.n_nonempty for r in summary} == {6}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached

    same = points.where("grp = 0").withColumn("dosage", F.lit(1.0))  # one vector, so one cluster
    assert kmeans.fit(same, 3).summary.first().n_nonempty == 1


def test_an_empty_cluster_moves_to_the_farthest_sample(spark):
    feats = long_features(spark, {"A": [0.0], "B": [1.0], "C": [10.0]}).withColumn("grp", F.lit(1))
    centres = spark.createDataFrame([(1, 0, [0.0, 100.0])], "grp int, feature_index int, vals array<double>")
    groups = spark.createDataFrame([(1, 2)], "grp int, k int")
    nearest = kmeans._nearest(kmeans._distances(feats, centres, 2))
    moved = kmeans._refilled(feats, centres, nearest, groups, 2)
    assert moved.first().vals == [0.0, 10.0]
    nearest = kmeans._nearest(kmeans._distances(feats, moved, 2))
    assert kmeans._refilled(feats, moved, nearest, groups, 2) is None
