"""Token ids as list columns of Parquet files that allow selective reads."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrat.llm.ordering import add_before
from popstrat.llm.tokens import token_ids, tokenizer_file
from popstrat.session import scratch_dir
from popstrat.tables import table_path

END_ID = 2
TOKENIZER = "word_bpe_49k.json"
#: Ids sent to Spark at once by a Python worker.
BATCH_IDS = 2_000_000

#: A reader of a few documents touches few pages: small pages with page indexes inside row groups of
#: bounded size.  Ids repeat, so they take dictionary encoding; doc_id, position and the running count
#: rise from row to row, so they take delta encoding.
FILE_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#position": "false",
    "parquet.enable.dictionary#earlier_in_part": "false",
    "compression": "zstd",
}


def tokenizing(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for mapInArrow from (doc_id, text) to a row of ids for each document, in the order given.

    ``earlier_in_part`` counts the ids of the documents before it in its partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, earlier = token_ids(path), 0
        end = np.array([end_id], "<u4")
        last, last_ids = "", end  # copies often follow each other

        def batch(docs: list, ids: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal earlier
            lengths = np.array([len(x) for x in ids], np.int64)
            ends = np.cumsum(lengths)
            rows = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.concatenate(ids).view("<i4"))
            )
            out = pa.record_batch(
                [pa.array(docs, pa.int64()), pa.array(lengths), pa.array(earlier + ends - lengths), rows],
                ["doc_id", "n_tokens", "earlier_in_part", "ids"],
            )
            earlier += int(ends[-1])
            return out

        for given in batches:
            docs, ids, held = [], [], 0
            for doc_id, text in zip(given.column(0), given.column(1), strict=True):
                text = text.as_py() or ""
                if text != last:
                    last, last_ids = text, np.concatenate([tokenizer.encode(text), end])
                docs.append(doc_id.as_py())
                ids.append(last_ids)
                held += len(last_ids)
                if held >= BATCH_IDS:
                    yield batch(docs, ids)
                    docs, ids, held = [], [], 0
            if docs:
                yield batch(docs, ids)

    return run


TOKEN_ROWS = "doc_id long, n_tokens long, earlier_in_part long, ids array<int>"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every document and write its ids as a list column, in ascending doc_id order.

    The text is sorted before it is encoded, so each text is encoded once.  Files
    are ordered by name, rows within them by ``position``.  Columns read: doc_id,
    text.  A null text is empty and has the end id only; rows with a null doc_id
    come first; rows with equal doc_ids are ordered by their text.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.mapInArrow(tokenizing(tokenizer, end_id), TOKEN_ROWS)
    rows.withColumn("position", F.monotonically_increasing_id()).write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it.  Selecting only the
    first three columns, or filtering on doc_id, reads none of the other pages.
    """
    rows = spark.read.schema(f"{TOKEN_ROWS}, position long").parquet(path)
    start = F.col("earlier_in_part") + F.col("before_part")
    return add_before(rows, "before_part", F.col("n_tokens")).select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )


def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: replaces the last column, ids, by their CRC-32 as little-endian 32-bit integers."""
    for batch in batches:
        sums = [zlib.crc32(ids.values.to_numpy().astype("<i4", copy=False)) for ids in batch.column("ids")]
        names = batch.schema.names[:-1]
        yield pa.record_batch([*batch.columns[:-1], pa.array(sums, pa.int64())], [*names, "ids_crc32"])


def export_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of every document to token files and describe what reading them back gives."""
    path = scratch_dir(spark, "token-files")
    write_tokens(spark.read.parquet(table_path(data_dir, "documents")), path, tokenizer_file(TOKENIZER))
    return read_tokens(spark, path).mapInArrow(
        checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
