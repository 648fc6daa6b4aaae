"""Mixing sources to target weights with hash thresholds instead of a sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from popstrat.llm.ordering import add_index, in_order, stored
from popstrat.tables import table_path

#: Weights of the sources in their order, repeating.
WEIGHTS = (3, 1, 2)
#: The mix takes this share of all words, and each source at most so often.
SHARE, MOST_PASSES = 1.5, 2
SEED = 29

SPACES, BETWEEN_WORDS = " \t\n\x0b\x0c\r", r"[\x20\x09-\x0D]+"
#: Each histogram has 2 ** 12 buckets a source.
BUCKET_BITS = 12
#: Tables of sources up to this size are broadcast; larger ones are joined by shuffling.
BROADCAST_BYTES = 16 << 20


def _checked(sources: DataFrame) -> DataFrame:
    """``sources``, to be broadcast if all its rows together are small."""
    size = sources.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 8 * len(sources.columns))).first()[0]
    return F.broadcast(sources) if (size or 0) <= BROADCAST_BYTES else sources


def _of_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join by source; null is a source of its own."""
    sources = sources.withColumnRenamed("source", "of")
    return rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to sources with their ``source_size``.

    Sources are weighted in the order of their names, null last.  ``share`` of all
    words is dealt out by weight; what a source gets beyond ``most`` times its size
    goes to the others by weight, until none has too much.
    """
    ordered = add_index(stored(in_order(sizes, F.col("source").asc_nulls_last()), "sources"), "number")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights)).cast("int"))
    sources = stored(ordered.select("source", "source_size", weight.alias("weight")), "weighted-sources")
    limit = most * F.col("source_size")
    level = 0.0  # words for each unit of weight
    while True:
        full = F.col("weight") * level >= limit
        total, filled, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight:
            return sources.withColumn("target", limit)
        following = (share * total - (filled or 0.0)) / open_weight
        if following <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        level = following


def _thresholds(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each source of ``wanted`` the draw up to which its documents have ``rest`` words.

    Words are summed by source and bucket of draws.  Only the bucket in which the
    sum passes ``rest`` is divided again, until it holds a single draw.  Returns
    source, threshold and part: the share taken of the documents at the threshold.
    """
    done, shift = None, 64
    while True:
        shift = max(0, shift - BUCKET_BITS)
        bucket = F.shiftright("draw", shift)
        histogram = rows.groupBy("source", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("draw").alias("low"), F.max("draw").alias("high")
        )
        below = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        histogram = histogram.withColumn("before", F.coalesce(F.sum("words").over(below), F.lit(0)))
        passed = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))
        edge = _of_source(histogram, wanted).where(passed)
        edge = stored(edge.select("source", "bucket", "low", "high", "words", (F.col("rest") - F.col("before")).alias("rest")), "edges")
        found = edge.where("low = high").select("source", F.col("low").alias("threshold"), (F.col("rest") / F.col("words")).alias("part"))
        done = found if done is None else done.union(found)
        wanted = edge.where("low < high")
        if wanted.isEmpty():
            return done
        inside = _of_source(rows, _checked(wanted.select("source", "bucket"))).where(bucket == F.col("bucket"))
        rows, wanted = stored(inside.select("source", "size", "draw"), "edge-documents"), wanted.select("source", "rest")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST_PASSES,
    seed: int = SEED,
) -> DataFrame:
    """Choose how many words of each document a training mix takes.

    Every document draws a number from its id and text.  A source gives all its
    documents as often as they fit into its target, and once more those that drew
    less than a threshold, so a larger target only ever adds to a smaller one.  Of
    the document at the threshold the mix takes the first words that are missing.

    Columns read: doc_id, text, source; others are ignored.  A null text has no
    words, rows with a null source form a source of their own, and repeated rows
    count one by one; at the threshold they share what is missing.  An empty table
    gives no rows.  Returns doc_id, source, size, source_size, target, taken.
    """
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    size = F.when(text == "", 0).otherwise(F.size(F.split(text, BETWEEN_WORDS))).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    rows = stored(rows, "sized-documents")

    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("passes", passes)
    rest = sources.select("source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("rest"))
    edges = _thresholds(rows, _checked(rest.where("rest > 0"))).select(F.col("source").alias("of"), "threshold", "part")
    sources = sources.join(edges, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "weight")

    again = F.when(F.col("draw") < F.col("threshold"), F.col("size")).when(
        F.col("draw") == F.col("threshold"), F.floor(F.col("size") * F.col("part"))
    )
    taken = F.col("size") * F.col("passes") + F.coalesce(again, F.lit(0))
    return _of_source(rows, _checked(stored(sources, "source-targets"))).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: half as many words again as the corpus has, no source more than twice."""
    mixed = mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
