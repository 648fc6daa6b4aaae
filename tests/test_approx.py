"""Sketch-based estimates stay within their stated error of the exact values."""

import numpy as np
from pyspark.sql import functions as F

from popstrat.plans import jobs
from popstrat.schemas import KEY


def within(est, exact, rel=0.05):
    return abs(est - exact) <= rel * exact


def test_cohort_estimates(spark, small_dir):
    est = jobs.approx_cohort_counts(spark, small_dir).first()
    exact = jobs.cohort_counts(spark, small_dir).first()
    assert est.n_rows == exact.n_rows
    assert within(est.n_samples_est, exact.n_samples) and within(est.n_variants_est, exact.n_variants)


def test_per_contig_estimates(spark, small_dir):
    est = {r.contig: r for r in jobs.approx_distinct_variants_by_contig(spark, small_dir).collect()}
    exact = {r.contig: r for r in jobs.contig_summary(spark, small_dir).collect()}
    assert set(est) == set(exact)
    for c, e in exact.items():
        assert est[c].n_rows == e.n_rows
        assert within(est[c].variants_est, e.n_variants) and within(est[c].samples_est, e.n_samples)


def test_missingness_quantiles_are_real_values_near_the_exact_rank(spark, small_dir):
    g = jobs.genotypes(spark, small_dir)
    v = g.select(*KEY).distinct().count()
    shares = g.groupBy("sample_id").agg(F.count_distinct(*KEY).alias("n")).select(
        "sample_id", (1.0 - F.col("n") / float(v)).alias("share")
    )
    pops = jobs.panel(spark, small_dir).select("sample_id", "population")
    per_pop = {}
    for r in shares.join(pops, "sample_id", "left").collect():
        per_pop.setdefault(r.population, []).append(r.share)
    got = {r.population: r for r in jobs.approx_missingness_quantiles(spark, small_dir).collect()}
    assert set(got) == set(per_pop)
    for pop, values in per_pop.items():
        values = np.sort(values)
        n = len(values)
        assert got[pop].n_samples == n
        slack = max(1, int(0.01 * n))
        for q, val in ((0.5, got[pop].q50), (0.9, got[pop].q90), (0.99, got[pop].q99)):
            target = int(np.ceil(q * n)) - 1
            ranks = np.nonzero(np.isclose(values, val))[0]
            assert ranks.size and np.min(np.abs(ranks - target)) <= slack
