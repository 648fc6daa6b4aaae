"""Dosage features of a cohort: numbering of kept variants and vectors.

Features are kept long, one row per (sample, feature), so the number of
variants is never limited by what one row or one task can hold.  Dense
per-sample vectors are assembled only where a caller needs them, block by
block in variant order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from popstrat.functions.genotype import dosage
from popstrat.operators.cohort import complete_keys, count_samples
from popstrat.schemas import KEY
from popstrat.session import bounded_broadcast

# Width, in base pairs, of the position blocks used to number features and to
# assemble vectors: large enough to keep the block table small, small enough
# that one block of one contig fits easily in a task.
BLOCK_BP = 1_000_000


class NoFeaturesError(ValueError):
    """No variant is complete in the cohort, so there is nothing to cluster."""


def _block() -> F.Column:
    return F.floor(F.col("start_pos") / F.lit(BLOCK_BP)).cast("long")


def number_keys(keys: DataFrame) -> DataFrame:
    """Give KEYs a dense feature_index from 0 in (contig, start_pos, end_pos) order.

    Contigs compare as strings.  Instead of one global window (one task for
    all keys), keys are counted per (contig, position block); a running sum
    over that small block table gives each block's offset, and a window per
    block numbers the keys inside it.
    """
    blocked = keys.select(*KEY).withColumn("block", _block())
    counts = blocked.groupBy("contig", "block").agg(F.count("*").alias("n"))
    offsets = counts.withColumn(
        "offset",
        F.sum("n").over(
            Window.orderBy("contig", "block").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("contig", "block", F.coalesce("offset", F.lit(0)).alias("offset"))
    within = Window.partitionBy("contig", "block").orderBy("start_pos", "end_pos")
    numbered = blocked.withColumn("rn", F.row_number().over(within))
    # The block table grows with the genomic span covered, so its size is checked.
    return numbered.join(bounded_broadcast(offsets), ["contig", "block"]).select(
        *KEY, (F.col("offset") + F.col("rn") - 1).cast("int").alias("feature_index")
    )


def cohort_features(cohort: DataFrame, no_call: str = "count") -> tuple[DataFrame, DataFrame, int]:
    """Long features of the complete variants of a cohort.

    Returns ``(features, keys, n_samples)`` where features has columns
    sample_id, feature_index, dosage (exactly one row per cohort sample and
    kept variant) and keys maps feature_index to its KEY.  Raises
    NoFeaturesError when no variant is kept.
    """
    n = count_samples(cohort)
    if n == 0:
        raise NoFeaturesError("the cohort has no genotype rows")
    # Both tables have one row per variant and are read several times.
    kept = complete_keys(cohort, n, no_call_missing=(no_call == "missing")).persist()
    keys = number_keys(kept).persist()
    if keys.isEmpty():
        raise NoFeaturesError("no variant has exactly one row for every cohort sample")
    features = cohort.join(keys, KEY, "inner").select(
        "sample_id", "feature_index", dosage("alleles", no_call).alias("dosage")
    )
    return features, keys, n


def assemble_vectors(features: DataFrame, keys: DataFrame) -> DataFrame:
    """One dense ``dosages`` array per sample, in feature order.

    Arrays are first built per (sample, position block), then the block
    arrays of a sample are concatenated in block order, so no step sorts a
    whole vector of structs at once.
    """
    with_block = features.join(keys.select("feature_index", "contig", _block().alias("block")), "feature_index")
    per_block = with_block.groupBy("sample_id", "contig", "block").agg(
        F.array_sort(F.collect_list(F.struct("feature_index", "dosage"))).alias("cells")
    )
    per_sample = per_block.groupBy("sample_id").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("cells")[0]["feature_index"].alias("first"), F.col("cells").alias("cells")))
        ).alias("blocks")
    )
    return per_sample.select(
        "sample_id",
        F.flatten(F.transform("blocks", lambda b: F.transform(b["cells"], lambda c: c["dosage"]))).alias("dosages"),
    )


def sample_vectors(cohort: DataFrame, no_call: str = "count") -> DataFrame:
    """Dense dosage vector of every cohort sample over the kept variants.

    The cohort's narrow projection is cached (spilling to disk when large)
    for the sample count, the completeness test and the vectors, instead of
    scanning and filtering the store three times.
    """
    narrow = cohort.select("sample_id", *KEY, "alleles").persist(StorageLevel.MEMORY_AND_DISK)
    features, keys, _ = cohort_features(narrow, no_call)
    return assemble_vectors(features, keys)
