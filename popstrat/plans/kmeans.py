"""Euclidean k-means (Lloyd's algorithm) in long form on Spark.

Features are rows (grp, sample_id, feature_index, dosage) and centres are
rows (grp, feature_index, vals) where ``vals`` holds the k centre
coordinates of one feature.  Every step is a join on (grp, feature_index)
or a grouping on (grp, sample_id), so:

* the width of a vector (the number of variants) is never held in one row,
  one task or the driver, and only per-sample scalars are aggregated;
* many independent fits (population pairs, several k) run together as
  groups ``grp`` of one job instead of one job after another;
* features are hash-partitioned on (grp, feature_index) once and written to
  the reliable checkpoint folder, so each iteration reuses that partitioning
  for both the distance join and the centre update without re-shuffling
  them, and a lost executor recomputes nothing older than the last
  iteration.

Initial centres are either the vectors of the first samples by sample_id
(fully determined) or a seeded k-means++ draw: the first centre by a seeded
hash of the sample id, each next one with probability proportional to the
squared distance to the nearest chosen centre (exponential races on seeded
uniforms), so the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from popstrat.session import BROADCAST_MAX_ROWS, cut_lineage, written_and_cached

G, S, FI = "grp", "sample_id", "feature_index"


class DegenerateFitError(ValueError):
    """The input cannot be clustered (no samples or no features)."""


@dataclass
class KMeansFit:
    """Result of a (grouped) k-means fit; cluster numbers are the centre slots.

    centres      grp, cluster, feature_index, value
    assignment   grp, sample_id, cluster, sq_distance: the last assignment
                 step and the distance to that cluster's final centre
    nearest      grp, sample_id, cluster, sq_distance: nearest final centre
    distances    grp, sample_id, cluster, sq_distance to every final centre
    summary      grp, k, cost, n_nonempty (cost over ``nearest``)
    iterations   centre updates performed (the largest over groups)
    """

    centres: DataFrame
    assignment: DataFrame
    nearest: DataFrame
    distances: DataFrame
    summary: DataFrame
    iterations: int


def _uniform(seed: int, round_no: int) -> F.Column:
    h = F.xxhash64(F.col(G).cast("string"), F.col(S), F.lit(seed), F.lit(round_no))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)


def _distances(features: DataFrame, centres: DataFrame, kmax: int) -> DataFrame:
    """Squared distance of every sample to every centre of its group."""
    # One sum per centre beside each other: feature rows are not repeated for each centre.
    sums = [F.sum((F.col("dosage") - F.get("vals", F.lit(j))) ** 2) for j in range(kmax)]
    per_sample = features.join(centres, [G, FI]).groupBy(G, S).agg(F.array(*sums).alias("sums"))
    return per_sample.select(G, S, F.posexplode("sums").alias("cluster", "sq_distance")).where(
        F.col("sq_distance").isNotNull()
    )


def _nearest(dist: DataFrame) -> DataFrame:
    """Closest centre per sample; exact ties go to the lower centre index."""
    best = dist.groupBy(G, S).agg(F.min(F.struct("sq_distance", "cluster")).alias("b"))
    return best.select(G, S, F.col("b.cluster").cast("int").alias("cluster"), F.col("b.sq_distance").alias("sq_distance"))


def _centres_from_seeds(features: DataFrame, seeds: DataFrame, kmax: int) -> DataFrame:
    """Centre vectors copied from seed samples (grp, sample_id, j)."""
    # at most k seed samples per group
    picked = features.join(F.broadcast(seeds), [G, S])
    return picked.groupBy(G, FI).agg(
        F.array(*[F.max(F.when(F.col("j") == j, F.col("dosage"))) for j in range(kmax)]).alias("vals")
    )


def _small(df: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(df) if n_rows <= BROADCAST_MAX_ROWS else df


def _first_samples(samples: DataFrame, groups: DataFrame) -> DataFrame:
    w = Window.partitionBy(G).orderBy(S)
    # one row per group (a parameter of the fit)
    ranked = samples.withColumn("j", F.row_number().over(w) - 1).join(F.broadcast(groups), G)
    return ranked.where(F.col("j") < F.col("k")).select(G, S, "j")


def _plus_plus_seeds(features: DataFrame, samples: DataFrame, groups: DataFrame, kmax: int, seed: int) -> DataFrame:
    """Seeded k-means++ choice of up to k seed samples per group."""
    first = samples.groupBy(G).agg(
        F.min_by(S, F.xxhash64(F.col(G).cast("string"), F.col(S), F.lit(seed), F.lit(0))).alias(S)
    )
    seeds = first.withColumn("j", F.lit(0)).persist()
    d2, held = None, [seeds]
    for j in range(1, kmax):
        newest = seeds.where(F.col("j") == j - 1).select(G, S, F.lit(0).alias("j"))
        centre = _centres_from_seeds(features, newest, 1)
        dist = _distances(features, centre, 1).select(G, S, F.col("sq_distance").alias("d"))
        if d2 is None:
            d2 = dist
        else:
            fresh = dist.select(G, S, F.col("d").alias("d_new"))
            d2 = d2.join(fresh, [G, S], "left").select(
                G, S, F.least(F.col("d"), F.coalesce(F.col("d_new"), F.col("d"))).alias("d")
            )
        d2 = d2.persist()
        need = groups.where(F.col("k") > j).select(G)
        key = -F.log(_uniform(seed, j)) / F.col("d")
        cands = d2.join(F.broadcast(need), G, "left_semi").where(F.col("d") > 0)
        chosen = cands.groupBy(G).agg(F.min_by(S, key).alias(S)).withColumn("j", F.lit(j))
        seeds = seeds.unionByName(chosen).persist()
        held += [d2, seeds]
    seeds = cut_lineage(seeds)
    for df in held:
        df.unpersist()
    return seeds


def _replaced(centres: DataFrame, new: DataFrame) -> DataFrame:
    """``centres`` with the coordinates that ``new`` (grp, feature_index, new) has instead of theirs."""
    vals = F.zip_with(F.coalesce("new", "vals"), "vals", lambda n, o: F.coalesce(n, o))
    return cut_lineage(new.join(centres, [G, FI], "right").select(G, FI, vals.alias("vals")), keep_partitioning=True)


def _refilled(features: DataFrame, centres: DataFrame, nearest: DataFrame, groups: DataFrame, kmax: int) -> DataFrame | None:
    """Centres with one empty cluster of each group moved to the group's farthest sample.

    None when no cluster is empty, or only where a group has fewer distinct vectors than clusters.
    """
    by_group = nearest.groupBy(G).agg(
        F.collect_set("cluster").alias("used"),  # k numbers at most
        F.max(F.struct("sq_distance", S)).alias("farthest"),
    )
    empty = F.array_min(F.array_except(F.sequence(F.lit(0), F.col("k") - 1), F.col("used")))
    moved = by_group.join(groups, G).select(G, f"farthest.{S}", empty.alias("j"), "farthest.sq_distance")
    moved = cut_lineage(moved.where(F.col("j").isNotNull() & (F.col("sq_distance") > 0)).select(G, S, "j"))
    if moved.isEmpty():
        return None
    return _replaced(centres, _centres_from_seeds(features, moved, kmax).withColumnRenamed("vals", "new"))


def _settled(
    feats: DataFrame, centres: DataFrame, kmax: int, max_iter: int, n_samples: int
) -> tuple[DataFrame, DataFrame | None, int]:
    """Assign samples and update centres until nothing moves: centres, last assignment, number of updates."""
    prev = assign = None
    iterations = 0
    for _ in range(max_iter):
        # One row per sample: cached, its lineage is one join away from the
        # checkpointed features and centres, so recomputing it is cheap.
        assign = _nearest(_distances(feats, centres, kmax)).persist()
        if prev is not None:
            before = prev.select(G, S, F.col("cluster").alias("before"))
            stayed = before.join(assign, [G, S]).where(F.col("before") != F.col("cluster")).isEmpty()
            prev.unpersist()
            if stayed:
                break
        means = feats.join(_small(assign.select(G, S, "cluster"), n_samples), [G, S]).groupBy(G, FI).agg(
            F.array(*[F.avg(F.when(F.col("cluster") == j, F.col("dosage"))) for j in range(kmax)]).alias("new")
        )
        centres = _replaced(centres, means)
        prev = assign
        iterations += 1
    if assign is None:
        return centres, None, 0
    last = cut_lineage(assign)
    assign.unpersist()
    return centres, last, iterations


def fit(
    features: DataFrame,
    k: int | DataFrame,
    max_iter: int = 10,
    seed: int = 42,
    init: str = "k-means++",
) -> KMeansFit:
    """Fit k-means on long features (grp, sample_id, feature_index, dosage).

    ``k`` is one int for every group or a DataFrame (grp, k).  ``init`` is
    ``k-means++`` (seeded) or ``first`` (centre j = vector of the (j+1)-th
    smallest sample_id).  At most ``max_iter`` centre updates run; a group
    stops changing once an assignment step leaves every sample in place, and
    the loop ends when no group changes.  With ``k-means++``, a cluster that
    ends up empty restarts at the sample farthest from its centre, and the loop
    goes on with the updates that are left; that lowers the cost each time, so it ends.  With ``first``, an
    empty cluster keeps its centre.  Nothing stays cached.
    """
    # Scanned twice per iteration: written once (lineage cut, durable), then
    # cached hash-partitioned on (grp, feature_index) for the distance join
    # and the centre update.
    feats = written_and_cached(features.select(G, S, FI, "dosage"), "kmeans-features", [G, FI])
    # Per-sample and per-group tables are small and one step away from the
    # checkpointed features, so caching them is enough.
    samples = feats.select(G, S).distinct().persist()
    n_samples = samples.count()
    if n_samples == 0:
        raise DegenerateFitError("k-means needs at least one sample with features")
    if isinstance(k, int):
        if k < 1:
            raise DegenerateFitError("k must be at least 1")
        groups = samples.select(G).distinct().withColumn("k", F.lit(k))
        kmax = k
    else:
        groups = k.select(G, F.col("k").cast("int").alias("k"))
        kmax = int(groups.agg(F.max("k")).first()[0])
    groups = cut_lineage(groups)

    if init == "first":
        seeds = _first_samples(samples, groups)
    elif init == "k-means++":
        seeds = _plus_plus_seeds(feats, samples, groups, kmax, seed)
    else:
        raise ValueError(f"unknown init {init!r}")
    centres = cut_lineage(_centres_from_seeds(feats, seeds, kmax), keep_partitioning=True)

    iterations = 0
    while True:
        centres, assign, updates = _settled(feats, centres, kmax, max_iter - iterations, n_samples)
        iterations += updates
        dist = cut_lineage(_distances(feats, centres, kmax))
        nearest = _nearest(dist)
        refilled = _refilled(feats, centres, nearest, groups, kmax) if init == "k-means++" else None
        if refilled is None:
            break
        centres = refilled
    if assign is None:
        assign = nearest
    # What is returned rests on checkpoints of samples and centres, not on the features.
    for df in (samples, feats):
        df.unpersist()
    assignment = assign.select(G, S, "cluster").join(dist, [G, S, "cluster"]).select(G, S, "cluster", "sq_distance")
    summary = (
        nearest.groupBy(G)
        .agg(F.sum("sq_distance").alias("cost"), F.count_distinct("cluster").cast("int").alias("n_nonempty"))
        .join(groups, G)
        .select(G, "k", "cost", "n_nonempty")
    )
    long_centres = centres.select(G, FI, F.posexplode("vals").alias("cluster", "value")).where(
        F.col("value").isNotNull()
    )
    return KMeansFit(
        centres=long_centres.select(G, F.col("cluster").cast("int").alias("cluster"), FI, "value"),
        assignment=assignment,
        nearest=nearest,
        distances=dist,
        summary=summary,
        iterations=iterations,
    )


def renumbering(fit_result: KMeansFit) -> DataFrame:
    """Map centre slots to cluster numbers ordered by each cluster's smallest sample_id.

    Columns grp, cluster (slot), new_cluster.  Clusters that received no
    sample are numbered after the others, in slot order.
    """
    slots = fit_result.centres.select(G, "cluster").distinct()
    firsts = fit_result.nearest.groupBy(G, "cluster").agg(F.min(S).alias("first_sample"))
    w = Window.partitionBy(G).orderBy(F.col("first_sample").isNull(), "first_sample", "cluster")
    return (
        slots.join(firsts, [G, "cluster"], "left")
        .withColumn("new_cluster", (F.row_number().over(w) - 1).cast("int"))
        .select(G, "cluster", "new_cluster")
    )


def renumbered(fit_result: KMeansFit) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(centres, predictions, mapping) with clusters numbered by smallest sample_id."""
    mapping = renumbering(fit_result).persist()
    m = F.broadcast(mapping)  # k rows per group
    centres = fit_result.centres.join(m, [G, "cluster"]).select(G, F.col("new_cluster").alias("cluster"), FI, "value")
    # Nearest centre under the new numbers, so exact ties go to the smaller
    # renumbered cluster.
    renamed = fit_result.distances.join(m, [G, "cluster"]).select(
        G, S, F.col("new_cluster").alias("cluster"), "sq_distance"
    )
    preds = _nearest(renamed)
    return centres, preds, mapping
