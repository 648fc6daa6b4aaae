"""Training: cohort to variant lists, k-means model and predictions.

The steps follow the population stratification job: select the cohort,
find incomplete variants (whose row count differs from the sample count),
build dosage features over the complete ones, fit k-means, number clusters
by their smallest sample_id and attach known populations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstrat.functions.genotype import dosage, variant_hash, variant_id
from popstrat.operators.cohort import count_samples, variant_completeness
from popstrat.operators.features import NoFeaturesError, number_keys
from popstrat.plans import kmeans
from popstrat.schemas import KEY
from popstrat.session import bounded_broadcast, cut_lineage


@dataclass
class TrainedModel:
    """A fitted model and what the training job persists with it.

    centroids      cluster, feature_index, contig, start_pos, end_pos, value
    predictions    sample_id, cluster, population
    variant_lists  list_name ('all' or 'missing'), KEY, variant_id, variant_hash
    mapping        slot, cluster: the renumbering applied to the raw fit
    params         k, max_iter, seed, no_call rule, iterations, cost
    """

    centroids: DataFrame
    predictions: DataFrame
    variant_lists: DataFrame
    mapping: DataFrame
    params: dict = field(default_factory=dict)


def variant_lists(completeness: DataFrame) -> DataFrame:
    """The all-variants and missing-variants lists, with identity and 32-bit hash."""
    base = completeness.select(*KEY, "complete")
    all_list = base.select(F.lit("all").alias("list_name"), *KEY)
    missing = base.where(~F.col("complete")).select(F.lit("missing").alias("list_name"), *KEY)
    return all_list.unionByName(missing).select(
        "list_name", *KEY, variant_id().alias("variant_id"), variant_hash().alias("variant_hash")
    )


def cohort_variant_lists(cohort: DataFrame, no_call: str = "count") -> DataFrame:
    """The all-variants and missing-variants lists of a cohort (no fit needed)."""
    return variant_lists(cohort_completeness(cohort, no_call)[0])


def cohort_completeness(cohort: DataFrame, no_call: str = "count") -> tuple[DataFrame, int]:
    """(per-variant completeness, number of cohort samples), materialized once."""
    n = count_samples(cohort)
    return cut_lineage(variant_completeness(cohort, n, no_call_missing=(no_call == "missing"))), n


def cohort_long_features(
    cohort: DataFrame,
    no_call: str = "count",
    group: F.Column | None = None,
    completeness: tuple[DataFrame, int] | None = None,
):
    """Long features and numbered KEYs of the complete variants of a cohort.

    Returns (features, keys, completeness, n_samples); features has the
    columns grp, sample_id, feature_index, dosage as k-means expects.
    ``completeness`` may pass in the result of ``cohort_completeness``.
    """
    completeness, n = completeness or cohort_completeness(cohort, no_call)
    if n == 0:
        raise NoFeaturesError("the cohort has no genotype rows")
    keys = cut_lineage(number_keys(completeness.where("complete").select(*KEY)))
    if keys.isEmpty():
        raise NoFeaturesError("no variant has exactly one row for every cohort sample")
    features = cohort.join(keys, KEY).select(
        (group if group is not None else F.lit(0)).alias("grp"),
        "sample_id",
        "feature_index",
        dosage("alleles", no_call).alias("dosage"),
    )
    return features, keys, completeness, n


def train(
    cohort: DataFrame,
    panel: DataFrame,
    k: int = 2,
    max_iter: int = 10,
    seed: int = 42,
    no_call: str = "count",
    init: str = "k-means++",
    completeness: tuple[DataFrame, int] | None = None,
) -> TrainedModel:
    """Fit k-means on the cohort's dosage vectors over its complete variants.

    ``completeness`` may pass in the result of ``cohort_completeness`` when
    the caller has already computed it (for example to save variant lists).
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    # The cohort is read three times (sample count, completeness, features);
    # keep its narrow projection once, spilling to disk when it is large.
    narrow = cohort.select("sample_id", *KEY, "alleles").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        features, keys, completeness, _ = cohort_long_features(narrow, no_call, completeness=completeness)
        result = kmeans.fit(features, k, max_iter=max_iter, seed=seed, init=init)
    finally:
        narrow.unpersist()
    centres, preds, mapping = kmeans.renumbered(result)
    centroids = centres.join(keys, "feature_index").select("cluster", "feature_index", *KEY, "value")
    pops = bounded_broadcast(panel.select("sample_id", "population"))
    predictions = preds.join(pops, "sample_id", "left").select("sample_id", "cluster", "population")
    cost = result.summary.agg(F.sum("cost")).first()[0]
    params = {
        "k": k,
        "max_iter": max_iter,
        "seed": seed,
        "no_call": no_call,
        "init": init,
        "iterations": result.iterations,
        "cost": float(cost) if cost is not None else None,
    }
    return TrainedModel(
        centroids=centroids,
        predictions=predictions,
        variant_lists=variant_lists(completeness),
        mapping=mapping.select(F.col("cluster").alias("slot"), F.col("new_cluster").alias("cluster")),
        params=params,
    )
