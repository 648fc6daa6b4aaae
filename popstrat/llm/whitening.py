"""Whitening of embeddings: leading components with equal variance and no correlation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrat.llm.ordering import stored
from popstrat.tables import table_path

COMPONENTS = 4
#: Entries are rounded down to whole steps of 1 / 256, so that equal vectors are found and sums are exact.
STEPS = 256
#: Rounds of orthogonalisation; the second and third remove what the first one's shift leaves.
ROUNDS = 3
#: A direction counts as constant when its deviation is below this share of the largest one.
CONSTANT = 1e-9
#: So many partial sums reach the driver, each as large as the square of the number of dimensions.
PARTIAL_SUMS = 8


def _rows(column: pa.Array) -> np.ndarray:
    """A list column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: np.dtype) -> np.ndarray:
    """The sum of ``of`` over blocks of all vectors: within tasks, then by few tasks, then here."""

    def block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_rows(batch.column(0))) for batch in batches if batch.num_rows)
        if not isinstance(total, int):
            yield pa.record_batch([pa.array([total.astype(kind).tobytes()])], ["total"])

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(t.as_py(), kind) for batch in batches for t in batch.column(0))
        if not isinstance(total, int):
            yield pa.record_batch([pa.array([total.tobytes()])], ["total"])

    partial = vectors.mapInArrow(block_sums, "total binary").repartition(PARTIAL_SUMS)
    return sum(np.frombuffer(row.total, kind) for row in partial.mapInArrow(together, "total binary").collect())


def _orthogonal(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Rows times the inverse of each triangular factor in turn."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def _triangle(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper triangular R with R'R = gram, with a small shift where it is asked for or gram is singular."""
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    shift = len(gram) * np.finfo(float).eps * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project embeddings on their leading components, each scaled to variance 1.

    The fit weighs each distinct vector once.  Its centred vectors, the rows of a
    matrix, are made orthonormal in three rounds: each sums the products of the
    dimensions over all rows, takes the triangular factor of the sums and solves for
    the next round's rows.  The product of the factors has the singular values and
    directions of all rows, but only as many rows as there are dimensions.

    Columns read: vec_id, embedding; others are ignored.  Vectors that are null or
    hold null, infinite or not-a-number entries are left out; one that is shorter
    than others has zeros at its end.  Repeated rows are returned as they come.
    Components without variance are not returned, so a table whose vectors are all
    equal, or an empty one, gives no rows.  Returns one row for each vector and
    component: vec_id, component (from 1), n, deviation (null when it does not fit a
    long), whitened, explained, identity_error.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    rows = stored(vectors.where(finite).select("vec_id", whole.alias("x")), "whole-vectors")
    shortest, width = rows.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != width:
        rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), width - F.size("x"))))
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")

    sums = _summed(distinct, lambda x: np.append(x.sum(axis=0), len(x)), np.int64)
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n

    factors: list[np.ndarray] = []
    product, total = np.eye(width), 0.0
    for step in range(ROUNDS):
        def products(x: np.ndarray, factors=tuple(factors)) -> np.ndarray:
            q = _orthogonal(x - mean, factors)
            return (q.T @ q).ravel()

        gram = _summed(distinct, products, np.float64).reshape(width, width)
        if step == 0:
            total = np.trace(gram)
            if total == 0:
                return vectors.sparkSession.createDataFrame([], schema)
        factors.append(_triangle(gram, shifted=step == 0))
        product = factors[-1] @ product
    _, deviations, directions = np.linalg.svd(product)
    count = min(components, int((deviations > CONSTANT * deviations[0]).sum()))
    explained = deviations[:count] ** 2 / total
    scaled = directions[:count].T / deviations[:count] * np.sqrt(n)

    def covariance(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return (white.T @ white).ravel()

    spread = _summed(distinct, covariance, np.float64).reshape(count, count) / n
    error = float(np.abs(spread - np.eye(count)).max())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column(1))
            apart = n * x - sums
            fits = ((n * x.astype(float) - sums) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), count)
            same = lambda value, kind: pa.array(np.full(len(each), value), kind)
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    same(n, pa.int64()),
                    deviation.take(pa.array(each)),
                    pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    same(error, pa.float64()),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.select("vec_id", "x").mapInArrow(projected, schema)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
