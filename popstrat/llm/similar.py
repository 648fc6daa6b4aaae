"""Documents whose word shingles overlap, found through a matrix of shingles and groups.

Two documents link when their sets of 5-word shingles have a Jaccard similarity
of 0.8 or more.  No link is missed, and no bucket is compared pair by pair:

1. Equal sets become one.
2. Sets are gathered into groups around the earliest set that they resemble.
3. The matrix says which groups have which shingles.  It holds a slice of each
   set: with all shingles in one order, rare ones first, two sets that link share
   some of their first ones.  A set that shares too few with a whole group cannot
   link to any member, and the group stays closed.
4. In an open group, a set is compared with the centre.  Members that resemble
   the centre are connected through it.  A set that does not can only link to
   members that differ from the centre in the same shingles.  It is compared with
   the earliest set that has most of its differences and with the most typical
   member, which connects nearly all copies, and then only with sets that can have
   enough differences in common with it and are not connected to it yet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from popstrat.llm.components import connected_components
from popstrat.llm.ordering import stored
from popstrat.llm.words import shingle_sets
from popstrat.session import bounded_broadcast
from popstrat.tables import table_path

#: Shingles of documents counted together before their frequent ones are passed on.
COUNTED_TOGETHER = 4_000_000
#: A shingle is frequent when so many documents have it.  The most frequent ones go last in the order; how many
#: are known only affects speed, and bounds the list at 16 MB.
FREQUENT_DOCUMENTS = 100
FREQUENT_SHINGLES = 1_000_000
#: One more shared shingle is asked of slices for so many in the set.
SLACK = 16
TEXTS_AT_ONCE = 256


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[object, np.ndarray]]:
    """doc_id and shingle set of each row."""
    for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
        part = batch.slice(at, TEXTS_AT_ONCE)
        yield from zip(part.column(0).to_pylist(), shingle_sets([t or "" for t in part.column(1).to_pylist()]), strict=True)


def _count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(held), return_counts=True)
        often = n >= 4
        return pa.record_batch([pa.array(shingles[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    held, size = [], 0
    for batch in batches:
        for _, shingles in _sets(batch):
            held.append(shingles)
            size += len(shingles)
            if size >= COUNTED_TOGETHER:
                yield counted(held)
                held, size = [], 0
    if held:
        yield counted(held)


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in ascending order, and in how many documents they were counted."""
    counts = docs.select("doc_id", "text").mapInArrow(_count_frequent, "shingle long, n long").groupBy("shingle")
    most = counts.agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT_DOCUMENTS)
    rows = most.orderBy(F.desc("n")).limit(FREQUENT_SHINGLES).toArrow()
    shingles = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["n"].to_numpy()[order]


def _slicing(frequent: Broadcast):
    """doc_id, set_id, n_shingles and slice of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n_known = frequent.value
        for batch in batches:
            docs, set_ids, sizes, slices = [], [], [], []
            for doc_id, shingles in _sets(batch):
                n = len(shingles)
                length = min(n, n - (4 * n + 4) // 5 + 1 + n // SLACK)
                if len(known) and n:
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    how_frequent = np.where(known[at] == shingles, n_known[at], 0)
                    first = shingles[np.argsort(how_frequent, kind="stable")[:length]]
                else:
                    first = shingles[:length]
                docs.append(doc_id)
                sizes.append(n)
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
                set_ids.append(int.from_bytes(digest, "little", signed=True) if n else None)
                # 48 bits do for finding candidates and take less room on their way.
                slices.append((first >> np.uint64(16)).view(np.int64))
            yield pa.record_batch(
                [
                    pa.array(docs, pa.int64()),
                    pa.array(set_ids, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(slices, pa.list_(pa.int64())),
                ],
                ["doc_id", "set_id", "n_shingles", "slice"],
            )

    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [s.tobytes() for _, s in _sets(batch) if len(s)]
        ids = [int.from_bytes(hashlib.blake2b(r, digest_size=8).digest(), "little", signed=True) for r in rows]
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(rows, pa.binary())], ["of_set", "shingles"])


def _comparing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sets of (node, centre) pairs.

    ``marks`` name all differences from the centre; a shingle that only the centre
    has is named by its complement.  Two sets that link have one in common unless
    both link to the centre.
    """
    for batch in batches:
        rows = []
        for node, centre, a, b, at_least in zip(*batch.columns, strict=True):
            mine, its = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
            common = np.intersect1d(mine, its, assume_unique=True)
            union = len(mine) + len(its) - len(common)
            if 100 * len(common) < at_least.as_py() * union:
                continue
            added = np.setdiff1d(mine, common, assume_unique=True)
            lacking = ~np.setdiff1d(its, common, assume_unique=True)
            linked = 100 * len(common) >= 80 * union
            marks = np.concatenate([added, lacking]).view(np.int64)
            rows.append((node.as_py(), centre.as_py(), len(mine), linked, marks))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64())]
        yield pa.record_batch(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            ["node", "centre", "n", "linked", "marks"],
        )


def _compare(pairs: DataFrame, full: DataFrame, at_least: int | Column) -> DataFrame:
    """Compare (node, centre) pairs and keep those at least so many percent similar.

    A pair whose sizes rule that out, or whose sets are not in ``full``, drops out unread.
    """
    sizes = full.select("node", F.octet_length("shingles").alias("size"))
    pairs = (
        pairs.select("node", "centre", (F.lit(at_least) if isinstance(at_least, int) else at_least).alias("at_least"))
        .join(sizes, "node")
        .join(sizes.select(F.col("node").alias("centre"), F.col("size").alias("its_size")), "centre")
        .where(100 * F.least("size", "its_size") >= F.col("at_least") * F.greatest("size", "its_size"))
        .select("node", "centre", "at_least")
    )
    pairs = stored(pairs, "pairs")
    # Only the sets that are compared move; a list of them that is too long to broadcast is joined by shuffling.
    compared = bounded_broadcast(pairs.select("node").union(pairs.select("centre")).distinct())
    some = full.join(compared, "node", "left_semi")
    mine = some.select("node", F.col("shingles").alias("mine"))
    its = some.select(F.col("node").alias("centre"), F.col("shingles").alias("its"))
    return (
        pairs.join(mine, "node")
        .join(its, "centre")
        .select("node", "centre", "mine", "its", "at_least")
        .mapInArrow(_comparing, "node long, centre long, n long, linked boolean, marks array<long>")
    )


def link_similar(docs: DataFrame) -> DataFrame:
    """Component of each document among those linked by similar shingle sets.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    reach, for each row given.  Columns read: doc_id, text.  Documents without
    words link to nothing, repeated rows to each other.  Rows that share a doc_id
    but not their text are told apart; null doc_ids count as larger than others.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs))
    rows = stored(
        docs.mapInArrow(_slicing(frequent), "doc_id long, set_id long, n_shingles long, slice array<long>"), "slices"
    )

    # Equal sets become one node, numbered by its first doc_id where no other set has that number.
    having = rows.where("n_shingles > 0")
    sets = having.groupBy("set_id", F.col("n_shingles").alias("n")).agg(F.min("doc_id").alias("first_id"))
    shared_ids = rows.groupBy("doc_id").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a <> b")
    sets = sets.join(shared_ids.select(F.col("doc_id").alias("first_id"), "a"), "first_id", "left")
    node = F.when(F.col("first_id").isNull() | F.col("a").isNotNull(), F.col("set_id")).otherwise(F.col("first_id"))
    sets = stored(sets.select("set_id", "first_id", node.alias("node"), "n"), "sets")

    # Shingles that only one slice has link nothing.
    slices = having.groupBy("set_id").agg(F.first("slice").alias("slice")).join(sets, "set_id")
    entries = slices.select("node", "n", F.explode("slice").alias("shingle"))
    several = entries.groupBy("shingle").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("having"))
    several = several.where("having > 1").select("shingle", "first")
    entries = stored(entries.join(several, "shingle"), "shared-shingles")
    needed = F.expr(f"1 + (4 * n + 4) div 5 div {SLACK}")

    # Whole sets, of those only that share enough to link at all.
    able = entries.groupBy("node", "n").count().where(F.col("count") >= needed).select("node")
    wanted = stored(sets.join(able, "node", "left_semi"), "wanted")
    ids = bounded_broadcast(wanted.select(F.col("first_id").alias("of_doc")).distinct())
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["of_doc"]), "left_semi")
    full = texts.mapInArrow(_full_sets, "of_set long, shingles binary")
    full = full.groupBy("of_set").agg(F.first("shingles").alias("shingles"))
    full = full.join(wanted.select(F.col("set_id").alias("of_set"), "node"), "of_set").select("node", "shingles")
    full = stored(full, "full-sets")

    # Groups: each set joins the earliest set of most of its shingles, if they are similar.
    best = (
        entries.where("first <> node")
        .groupBy("node", "n", "first")
        .count()
        .where(F.col("count") >= needed)
        .groupBy("node")
        .agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("centre"))
    )
    members = stored(_compare(best, full, 60), "members")
    homes = sets.select("node").join(members.select("node", "centre"), "node", "left")
    homes = homes.select("node", F.coalesce("centre", "node").alias("home"))
    # A group's size counts its centre, which may itself be at home in another group.
    followers = members.groupBy(F.col("centre").alias("home")).agg(F.count(F.lit(1)).alias("followers"))

    # The matrix, and the sets that share enough with another group.  Of two groups the smaller one asks.
    placed = entries.select("shingle", "node", "n").join(homes.join(able, "node", "left_semi"), "node")
    placed = placed.join(bounded_broadcast(followers), "home", "left")
    placed = placed.withColumn("size", F.coalesce("followers", F.lit(0)) + 1).drop("followers")
    placed = stored(placed, "placed")
    matrix = placed.select("shingle", F.col("home").alias("centre"), F.col("size").alias("of")).distinct()
    asking = (F.col("size") < F.col("of")) | ((F.col("size") == F.col("of")) & (F.col("home") < F.col("centre")))
    opened = (
        placed.join(matrix, "shingle")
        .where(asking)
        .groupBy("node", "n", "centre", "of")
        .count()
        .where((F.col("count") >= needed) & (F.col("node") != F.col("centre")))
    )
    # A lone centre must link itself; members of a group may be up to 40 % away from theirs.
    visitors = stored(_compare(opened, full, F.when(F.col("of") == 1, 80).otherwise(40)), "visitors")

    # Inside a group, sets that do not link to the centre look for others with the same differences from it.  Sets that
    # link differ from each other in a quarter of either's size at most, so the rarest of their differences from the
    # centre, so many and one more, include one that both have.
    inside = members.union(visitors)
    marks = inside.select("centre", F.explode("marks").alias("mark"), "node", "n", "linked", F.size("marks").alias("n_marks"))
    marks = stored(marks, "marks")
    having = marks.groupBy("centre", "mark").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("having"))
    groups = inside.groupBy("centre").agg(F.count(F.lit(1)).alias("size"))
    having = having.where("having > 1").join(bounded_broadcast(groups), "centre")
    rarest = F.row_number().over(Window.partitionBy("centre", "node").orderBy(F.coalesce("having", F.lit(1)), "mark"))
    common = stored(
        marks.join(having, ["centre", "mark"], "left").withColumn("place", rarest).where("having > 1"), "common-marks"
    )
    rare = common.where("place <= n div 4 + 1").drop("having", "size")

    # Each first meets the earliest set that has most of them: copies that differ from the centre alike link through it.
    alike = (
        rare.where("not linked and first <> node")
        .groupBy("node", "first")
        .count()
        .groupBy("node")
        .agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("centre"))
    )
    # It also meets the most typical member, the one nearest to what most members have: when each copy has changes of its
    # own, the centre too, more of them link to that one.
    untypical = F.first("n_marks") - 2 * F.count_if(2 * F.col("having") > F.col("size"))
    typical = common.groupBy("centre", "node").agg(untypical.alias("far"))
    typical = typical.groupBy("centre").agg(F.min_by("node", F.struct("far", "node")).alias("typical"))
    to_typical = inside.where("not linked").join(typical, "centre").where("node <> typical").select("node", "typical")
    alike = alike.union(to_typical).distinct()
    links = inside.where("linked").select("node", "centre").union(_compare(alike, full, 80).select("node", "centre"))
    joined = stored(connected_components(links), "joined")

    # What is left to compare are sets with the same differences that are not connected yet.
    part = lambda df, name: df.join(joined.withColumnRenamed("node", name), name, "left").withColumn(
        "component", F.coalesce("component", name)
    )
    # Of a and b differences from the centre, sets that link have (a + b - d) / 2 in common, where d is a ninth of the sum
    # of their sizes.  So the first one in common comes early enough in both to leave room for the others.
    rare = stored(part(rare.drop("first"), "node"), "rare-marks")
    others = rare.select(
        "centre", "mark", *(F.col(c).alias(f"its_{c}") for c in ("component", "node", "n", "n_marks", "place"))
    )
    # Whether any set of a component can meet that, its extremes tell.  Of two sets without a link to the centre, only
    # the one of the later component asks.
    parts = rare.groupBy("centre", "mark", F.col("component").alias("its_component")).agg(
        F.min("n_marks").alias("fewest"),
        F.max("n_marks").alias("most"),
        F.min("place").alias("earliest"),
        F.max("n").alias("largest"),
        F.bool_or("linked").alias("any_linked"),
    )
    possible = F.expr(
        "component <> its_component and (component > its_component or any_linked)"
        " and 2 * (place - 1) <= (n + largest) div 9 + n_marks - fewest"
        " and 2 * (earliest - 1) <= (n + largest) div 9 + most - n_marks"
    )
    apart = rare.where("not linked").join(stored(parts, "parts"), ["centre", "mark"]).where(possible)
    early = F.expr(
        "2 * (place - 1) <= (n + its_n) div 9 + n_marks - its_n_marks"
        " and 2 * (its_place - 1) <= (n + its_n) div 9 + its_n_marks - n_marks"
    )
    pairs = apart.join(others, ["centre", "mark", "its_component"]).where(early)
    pairs = pairs.select(F.greatest("node", "its_node").alias("node"), F.least("node", "its_node").alias("centre")).distinct()
    late = part(_compare(pairs, full, 80).select("node", "centre"), "node").select(F.col("component").alias("a"), "centre")
    late = part(late, "centre").select("a", F.col("component").alias("b"))
    merged = connected_components(late).select(F.col("node").alias("component"), F.col("component").alias("whole"))

    reached = part(sets.select("set_id", "node", "first_id"), "node").join(merged, "component", "left")
    reached = stored(reached.select("set_id", "first_id", F.coalesce("whole", "component").alias("component")), "reached")
    smallest = reached.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = reached.join(smallest, "component").select("set_id", "component_id")
    return rows.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each component: the one that gives it its number.

    Documents without words all stay.
    """
    first = link_similar(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    kept = docs.join(first.select(F.col("doc_id").alias("_first")), F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
    # Only where a doc_id comes more than once can one document still be there twice.
    repeated = docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_again"))
    again = F.col("doc_id").eqNullSafe(F.col("_again"))
    return kept.join(repeated, again, "left_anti").union(kept.join(repeated, again, "left_semi").distinct())


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every document to those that are nearly the same."""
    return link_similar(spark.read.parquet(table_path(data_dir, "documents")))
