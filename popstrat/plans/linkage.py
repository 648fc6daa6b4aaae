"""Variants that do not repeat each other's information."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstrat.plans.matrix import spread_values
from popstrat.plans.relatives import UNKNOWN, known_dosages, list_matrix, sample_ids
from popstrat.schemas import KEY
from popstrat.session import bounded_broadcast, scratch_dir


def _choose(start: np.ndarray, dosages: np.ndarray, n_earlier: int, window: int, max_r2: Fraction) -> np.ndarray:
    """Which variants to select, going up by position; the first ``n_earlier`` are selected already."""
    chosen = np.arange(len(start)) < n_earlier
    # Sums of whole numbers this small are exact in single precision.
    known = (dosages != UNKNOWN).astype(np.float32)
    amount = (dosages * known).astype(np.float32)
    kept = np.flatnonzero(chosen).tolist()
    of_kept = np.zeros((3, len(start), dosages.shape[1]), np.float32)
    of_kept[:, :n_earlier] = known[:n_earlier], amount[:n_earlier], amount[:n_earlier] ** 2
    first = 0
    for i in range(n_earlier, len(start)):
        while first < len(kept) and start[kept[first]] <= start[i] - window:
            first += 1
        near = of_kept[:, first : len(kept)]
        n, x, xx = (near @ known[i]).astype(float)
        y, xy = (near[:2] @ amount[i]).astype(float)
        yy = (near[0] @ amount[i] ** 2).astype(float)
        together, spread = n * xy - x * y, (n * xx - x**2) * (n * yy - y**2)
        if not (max_r2.denominator * together**2 > max_r2.numerator * spread).any():
            of_kept[:, len(kept)] = known[i], amount[i], amount[i] ** 2
            kept.append(i)
            chosen[i] = True
    return chosen


def independent_variants(cohort: DataFrame, window: int = 1_000_000, max_r2: str = "0.2") -> DataFrame:
    """Select variants so that no two close ones say much the same; one row per KEY with a known dosage.

    Going up a contig, a KEY is selected unless its squared correlation with a selected
    one that starts less than ``window`` before it exceeds ``max_r2``.  Contigs are cut
    into blocks of that width, so a block depends only on what the one before selects.
    All blocks are done at once; then those whose predecessor has changed its selection
    are done again, until none has.  Each pass settles at least one more block of every
    contig, and usually nearly all, as a change seldom reaches far.
    """
    spark, limit = cohort.sparkSession, Fraction(max_r2)
    samples = sample_ids(cohort)
    dosages = known_dosages(cohort).where("value is not null")
    block = F.floor(F.col("start_pos") / window).alias("block")
    rows = spread_values(dosages, samples, UNKNOWN).select(*KEY, "values", block)
    schema = rows.select(*KEY, "block", F.lit(True).alias("selected"), "values").schema
    arrow_schema = pa.schema(
        [
            ("contig", pa.string()),
            ("start_pos", pa.int64()),
            ("end_pos", pa.int64()),
            ("block", pa.int64()),
            ("selected", pa.bool_()),
            ("values", pa.list_(pa.int32())),
        ]
    )
    columns = [*KEY, "block", "values"]

    def select_block(own: pa.Table, before: pa.Table) -> pa.Table:
        if not own.num_rows:
            return arrow_schema.empty_table()
        order = [("start_pos", "ascending"), ("end_pos", "ascending")]
        own = own.select(columns).sort_by(order)
        both = pa.concat_tables([before.select(columns).sort_by(order).cast(own.schema), own])
        values = list_matrix(both["values"], both.num_rows)
        chosen = _choose(both["start_pos"].to_numpy(), values, before.num_rows, window, limit)[before.num_rows :]
        kept = [v if c else None for v, c in zip(values[before.num_rows :], chosen, strict=True)]
        found = [*own.select([*KEY, "block"]).columns, pa.array(chosen), pa.array(kept, pa.list_(pa.int32()))]
        return pa.table(found, schema=arrow_schema)

    def done(of: DataFrame, before: DataFrame) -> DataFrame:
        return of.groupBy("contig", "block").cogroup(before.groupBy("contig", "block")).applyInArrow(select_block, schema)

    def written(state: DataFrame) -> tuple[DataFrame, dict[tuple[str, int], tuple]]:
        """The state read back, and a digest of each block's selection: a few thousand for a whole genome."""
        path = scratch_dir(spark, "independent-variants")
        state.write.parquet(path)
        state = spark.read.schema(schema).parquet(path)
        digest = state.where("selected").groupBy("contig", "block").agg(F.count("block"), F.bit_xor(F.xxhash64("start_pos", "end_pos")))
        return state, {(r[0], r[1]): (r[2], r[3]) for r in digest.collect()}

    state, digests = written(done(rows, rows.limit(0)))
    changed = set(digests)
    while again := [(contig, at + 1) for contig, at in changed if (contig, at + 1) in digests]:
        todo = bounded_broadcast(spark.createDataFrame(again, "contig string, block long"))
        selected = state.where("selected").withColumn("block", F.col("block") + 1)
        redone = done(rows.join(todo, ["contig", "block"], "left_semi"), selected.join(todo, ["contig", "block"], "left_semi"))
        before = digests
        state, digests = written(state.join(todo, ["contig", "block"], "left_anti").select(*schema.names).union(redone))
        # A block may select nothing once its predecessor is known; it stays in the list.
        digests = dict.fromkeys(before) | digests
        changed = {at for at in again if digests[at] != before[at]}
    return state.select(*KEY, "selected")
