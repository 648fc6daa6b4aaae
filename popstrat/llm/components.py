"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstrat.llm.ordering import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: columns node, component.

    ``links`` has two columns of node numbers.  Two steps alternate until nothing
    changes: each node ties its larger neighbours to the smallest node it knows,
    then its smaller ones.  The edges left tie every node to its component.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        tied = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = tied.groupBy("u").agg(F.min("v").alias("low"))
        smaller = tied.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(smaller.union(lowest.select("u", "low")).distinct(), "links")
