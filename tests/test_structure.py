"""Principal components, fixation index and held-out prediction against NumPy."""

import itertools

import numpy as np
import pytest
from popstrat.plans import jobs
from popstrat.schemas import GENOTYPES

PANEL = "sample_id string, population string"


def genotype_rows(spark, calls):
    """Genotype rows of (sample, position, alleles)."""
    rows = [(s, "6", at, at + 1, None, "A", "G", alleles, True, None, None) for s, at, alleles in calls]
    return spark.createDataFrame(rows, GENOTYPES)


def cohort_vectors(spark, small_dir):
    vectors = {r.sample_id: r.dosages for r in jobs.sample_vectors(spark, small_dir).collect()}
    ids = sorted(vectors)
    return ids, np.array([vectors[s] for s in ids])


def lloyd(X, k, max_iter=10):
    """Clusters of the last assignment and final centres, starting from the first k rows."""
    centres, clusters = X[:k].copy(), None
    for _ in range(max_iter):
        d = ((X[:, None] - centres) ** 2).sum(axis=2)
        new = (d <= d.min(axis=1, keepdims=True) + 1e-9).argmax(axis=1)
        if clusters is not None and (new == clusters).all():
            break
        clusters = new
        for j in set(clusters.tolist()):
            centres[j] = X[clusters == j].mean(axis=0)
    return clusters, centres


def test_cost_for_every_k_matches_plain_iterations(spark, small_dir):
    _, X = cohort_vectors(spark, small_dir)
    rows = {r.k: r for r in jobs.kmeans_cost_sweep_fixed_start(spark, small_dir).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6]
    for k, r in rows.items():
        clusters, centres = lloyd(X, k)
        assert r.cost == pytest.approx(((X - centres[clusters]) ** 2).sum(), rel=1e-9)
        assert r.n_nonempty == len(set(clusters.tolist()))


def test_held_out_predictions_match_fold_by_fold(spark, small_dir):
    ids, X = cohort_vectors(spark, small_dir)
    population = {r.sample_id: r.population for r in jobs.filter_panel(spark, small_dir).collect()}
    got = {r.sample_id: r for r in jobs.population_crossval(spark, small_dir).collect()}
    assert sorted(got) == ids
    for fold in range(5):
        train = [i for i in range(len(ids)) if i % 5 != fold]
        clusters, centres = lloyd(X[train], 2)
        for i in range(fold, len(ids), 5):
            mine = ((X[i] - centres) ** 2).sum(axis=1).argmin()
            members = [population[ids[t]] for t, c in zip(train, clusters) if c == mine]
            counts = sorted(((members.count(p), p) for p in set(members)), reverse=True)
            want = None if len(counts) > 1 and counts[0][0] == counts[1][0] else counts[0][1]
            r = got[ids[i]]
            assert (r.fold, r.population, r.predicted_population) == (fold, population[ids[i]], want)


def test_axes_match_a_singular_value_decomposition(spark, small_dir):
    got = sorted(jobs.genotype_pca(spark, small_dir).collect())
    everyone = [r.population for r in jobs.population_sizes(spark, small_dir).collect()]
    vectors = {r.sample_id: r.dosages for r in structure_vectors(spark, small_dir, everyone).collect()}
    X = np.array([vectors[r.sample_id] for r in got])
    assert len(got) == len(vectors)
    U, s, _ = np.linalg.svd(X - X.mean(axis=0), full_matrices=False)
    want = U[:, :3] * s[:3]
    want *= np.where(want[0] < 0, -1, 1)
    np.testing.assert_allclose([[r.pc1, r.pc2, r.pc3] for r in got], want, atol=1e-6 * s[0])


def structure_vectors(spark, small_dir, populations):
    from popstrat.operators import features

    return features.sample_vectors(jobs.cohort(spark, small_dir, populations))
