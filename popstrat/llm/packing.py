"""Training sequences of fixed length, packed from similar documents.

Each document's hashed vector is projected to a few dimensions.  A Hilbert curve
visits every cell of that space, and cells near each other on the curve are near
each other in space, so sorting documents along it brings similar ones together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from popstrat.llm.ordering import add_before, stored
from popstrat.llm.output import END_ID, TOKEN_ROWS, TOKENIZER, tokenizing
from popstrat.llm.tokens import tokenizer_file
from popstrat.tables import table_path

SEQUENCE_TOKENS = 4096
VECTOR_SIZE = 512
DIMENSIONS = 4
BITS = 12  # for each dimension
PIECE_BYTES = 1 << 20

_PROJECTION = np.random.RandomState(7).normal(size=(VECTOR_SIZE, DIMENSIONS))


def document_vector(text: str) -> np.ndarray:
    """Counts of the text's hashed 3-byte runs, scaled to length 1."""
    data, counts = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), np.zeros(VECTOR_SIZE)
    for at in range(0, len(data), PIECE_BYTES):
        codes = data[at : at + PIECE_BYTES + 2].astype(np.uint32)
        runs = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
        counts += np.bincount((runs * np.uint32(0x27D4EB2F)) >> np.uint32(23), minlength=VECTOR_SIZE)
    return counts / max(1.0, np.sqrt((counts**2).sum()))


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of points with whole coordinates below 2**bits, one row each."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns and mirrorings of each level, largest cells first
        side = np.int64(1) << level
        for i in range(n):
            upper = (x[i] & side) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & (side - 1))
            x[0] ^= np.where(upper, side - 1, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        side = np.int64(1) << level
        flips ^= np.where(x[n - 1] & side, side - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def curve_keys(texts: pd.Series) -> pd.Series:
    """Place of each text on the curve; texts without three bytes share one cell."""
    if not len(texts):
        return pd.Series([], dtype="int64")
    flat = np.array([document_vector(t or "") for t in texts]) @ _PROJECTION
    # The projections have a spread of about 1; tanh spreads them over the whole range.
    return pd.Series(hilbert_keys(((np.tanh(flat) + 1) / 2 * (2**BITS - 1)).astype(np.int64)))


def cutting(length: int, with_ids: bool):
    """A function for mapInArrow that cuts documents, laid end to end, where a sequence ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, n, begin, ids in zip(*(batch.column(i) for i in range(4)), strict=True):
                doc_id, n, begin, ids = doc_id.as_py(), n.as_py(), begin.as_py(), ids.values.to_numpy()
                at = 0
                while at < n:
                    sequence, offset = divmod(begin + at, length)
                    piece = ids[at : at + length - offset].astype("<i4", copy=False)
                    row = (doc_id, at, len(piece), zlib.crc32(piece), n, sequence, offset)
                    rows.append((*row, piece) if with_ids else row)
                    at += len(piece)
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            columns = list(zip(*rows, strict=True)) or [()] * (len(names) + with_ids)
            arrays = [pa.array(c, pa.int64()) for c in columns[: len(names)]]
            if with_ids:
                arrays.append(pa.array(columns[-1], pa.list_(pa.int32())))
            yield pa.record_batch(arrays, [*names, "ids"][: len(arrays)])

    return run


def pack_along_curve(
    docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """Lay all documents end to end along the curve and cut them into sequences of ``length`` ids.

    Returns the pieces: doc_id, start and length in the document, ids_crc32,
    doc_tokens, sequence_id, offset in the sequence and, unless ``with_ids`` is
    off, the ids.  Only the last sequence is shorter than ``length``.

    Columns read: doc_id, text.  A null or empty text has the end id only.  Equal
    texts lie side by side, repeated rows included.  An empty table has no pieces.
    """
    ordered = (
        docs.select("doc_id", "text", pandas_udf(curve_keys, "long")("text").alias("key"))
        .repartitionByRange("key", "doc_id")
        .sortWithinPartitions("key", "doc_id")
        .select("doc_id", "text")
    )
    rows = ordered.mapInArrow(tokenizing(tokenizer, end_id), TOKEN_ROWS)
    rows = stored(rows.withColumn("position", F.monotonically_increasing_id()), "curve", compression="zstd")
    begin = F.col("earlier_in_part") + F.col("before_part")
    placed = add_before(rows, "before_part", F.col("n_tokens")).select("doc_id", "n_tokens", begin.alias("begin"), "ids")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return placed.mapInArrow(cutting(length, with_ids), schema + ", ids array<int>" * with_ids)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 4096 tokens beside similar documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_along_curve(docs, tokenizer_file(TOKENIZER), with_ids=False)
