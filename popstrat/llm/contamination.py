"""Benchmark passages in documents, edited ones included.

Texts are word sequences.  A CGK random walk reads a sequence and, at each step,
writes down the word it stands on and moves on or waits, as a random bit for that
step and word says.  Two walks over similar sequences soon stand on the same words
again, so few edits change few of the written words.  Sampling some steps then
finds similar stretches by equal keys; several walks and starts make up for edits
that hit the samples.  What is found is checked by its exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from popstrat.llm.words import PUNCTUATION, mix, word_hashes
from popstrat.tables import table_path

WALKS = 4
SAMPLES = 6
#: Steps of a walk that may be sampled, and words from one start in an item to the next.
REACH = 16
START_GAP = 4
#: Words changed, added or lost for each word of the item, up to which a stretch counts as the item.
MAX_EDITS = 0.2
#: Shorter items cannot be told from common phrases and must match word for word.
SHORT_WORDS = 8
#: Characters of items that tasks look for at once; more items take more passes over the documents.
BLOCK_CHARS = 8_000_000
BATCH_CHARS = 1_000_000

_FILTER_BITS = np.uint64(46)  # keys are first looked up by their upper 18 bits


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without regard to case and punctuation, and where each text begins in them."""
    return word_hashes([t.lower() for t in texts], PUNCTUATION)


def edits_within(item: np.ndarray, stretch: np.ndarray) -> int:
    """Fewest word edits between the item and any run of words inside the stretch."""
    places = np.arange(len(stretch) + 1)
    row = np.zeros(len(stretch) + 1, np.int64)
    for k, word in enumerate(item, 1):
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (stretch != word))
        new[0] = k
        row = np.minimum.accumulate(new - places) + places
    return int(row.min())


class ItemIndex:
    """Keys of the walks over a set of items."""

    def __init__(self, items: list[tuple[int, str]]):
        words, bounds = words_of([text for _, text in items])
        self.items = [(i, words[a:b]) for (i, _), a, b in zip(items, bounds[:-1], bounds[1:], strict=True)]
        random = np.random.RandomState(11)
        self.seeds = random.randint(0, 2**63, WALKS, dtype=np.int64).astype(np.uint64)
        self.classes = []  # items of at least REACH words share sampled steps; shorter ones have their own
        by_size: dict[int, list[int]] = {}
        for k, (_, item) in enumerate(self.items):
            if len(item):
                by_size.setdefault(min(REACH, 1 << int(math.log2(len(item)))), []).append(k)
        for reach, members in sorted(by_size.items()):
            padded, starts, owners = [], [], []
            at = 0
            for k in members:
                item = self.items[k][1]
                for offset in range(0, len(item), START_GAP):
                    starts.append(at + offset)
                    owners.append((k, offset))
                padded += [item, np.zeros(1, np.uint64)]
                at += len(item) + 1
            text = np.concatenate(padded)
            for seed in self.seeds:
                # The first word is always sampled: it rules out most starts before any step is taken.
                steps = np.sort(random.choice(reach - 1, min(SAMPLES, reach) - 1, replace=False) + 1)
                steps = np.concatenate([[0], steps]).astype(np.int64)
                # Walks that leave their item say nothing about it; those from its first word never do.
                inside = self._reached(text, np.array(starts), steps[-1], seed)
                mine = [owners[i] for i in inside]
                stages = list(self._walk(text, np.array(starts)[inside], steps, seed))
                filters = []
                for keys, _ in stages:
                    known = np.zeros(1 << 18, bool)
                    known[keys >> _FILTER_BITS] = True
                    filters.append(known)
                keys = stages[-1][0]
                order = np.argsort(keys, kind="stable")
                self.classes.append((seed, steps, filters, keys[order], [mine[i] for i in order]))

    @staticmethod
    def _reached(words: np.ndarray, starts: np.ndarray, steps: int, seed: np.uint64) -> np.ndarray:
        """Which walks are still in their item, which a zero ends, after so many steps."""
        moves, at = mix(words ^ seed), starts.copy()
        for step in range(steps):
            at += ((moves[at] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64) * (words[at] != 0)
        return np.flatnonzero(words[at] != 0)

    @staticmethod
    def _walk(words: np.ndarray, starts: np.ndarray, steps: np.ndarray, seed: np.uint64, filters=None, moves=None):
        """Keys after each sampled step, and the starts they belong to; ``filters`` drop starts on the way."""
        moves = mix(words ^ seed) if moves is None else moves
        at, keys, last, step = starts.copy(), np.zeros(len(starts), np.uint64), len(words) - 1, 0
        for stage, sampled in enumerate(steps):
            while step < sampled:
                at += ((moves[at] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
                np.minimum(at, last, out=at)
                step += 1
            keys = (keys ^ words[at]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
            if filters is not None:
                stay = np.flatnonzero(filters[stage][keys >> _FILTER_BITS])
                starts, at, keys = starts[stay], at[stay], keys[stay]
            yield keys, starts

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        """(text number, item_id, edits, words of the item) for each item found in each text."""
        words, bounds = words_of(texts)
        if not len(words):
            return []
        every, suspects = np.arange(len(words)), set()
        moves = {int(seed): mix(words ^ seed) for seed in self.seeds}
        for seed, steps, filters, known, owners in self.classes:
            for keys, starts in self._walk(words, every, steps, seed, filters, moves[int(seed)]):
                pass
            first, end = np.searchsorted(known, keys), np.searchsorted(known, keys, "right")
            hits = np.flatnonzero(end > first)
            texts_hit = np.searchsorted(bounds, starts[hits], "right") - 1
            for i, text in zip(hits, texts_hit, strict=True):
                for k, offset in owners[first[i] : end[i]]:
                    suspects.add((int(text), k, int(starts[i]) - offset))
        best: dict[tuple[int, int], int] = {}
        for text, k, start in sorted(suspects):
            item = self.items[k][1]
            allowed = int(MAX_EDITS * len(item)) if len(item) >= SHORT_WORDS else 0
            if best.get((text, k)) == 0:
                continue
            stretch = words[max(bounds[text], start - allowed) : min(bounds[text + 1], start + len(item) + allowed)]
            exact = words[max(0, start) : start + len(item)]
            inside = start >= bounds[text] and start + len(item) <= bounds[text + 1]
            if inside and np.array_equal(exact, item):
                edits = 0
            elif np.isin(item, stretch, invert=True).sum() > allowed:
                continue
            else:
                edits = edits_within(item, stretch)
            if edits <= allowed:
                best[text, k] = min(edits, best.get((text, k), edits))
        return [(text, self.items[k][0], edits, len(self.items[k][1])) for (text, k), edits in best.items()]


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[ItemIndex]:
    """Indexes over all items, each of a bounded number of characters."""
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for k in range(blocks):
        yield ItemIndex([(r.item_id, r.text) for r in items.where(block == k).collect()])


def _batches(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about BATCH_CHARS characters, each with the number of its first text."""
    first, held = 0, 0
    for k, text in enumerate(texts):
        held += len(text)
        if held >= BATCH_CHARS:
            yield first, texts[first : k + 1]
            first, held = k + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def _finding(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_pylist()
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = [(docs[at + k], *rest) for at, part in _batches(texts) for k, *rest in index.find(part)]
            columns = list(zip(*found, strict=True)) or [()] * 4
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits", "item_words"])

    return run


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The items that each document holds, with up to one word in five edited.

    Returns doc_id, item_id, edits (fewest over the document) and item_words.
    Case and punctuation do not count.  Items without words are found nowhere;
    null texts hold nothing; repeated rows give repeated results.
    """
    schema = "doc_id long, item_id long, edits long, item_words long"
    found = [docs.select("doc_id", "text").mapInArrow(_finding(index), schema) for index in item_blocks(items)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _holding(index: ItemIndex):
    def holds_item(texts: pd.Series) -> pd.Series:
        given = [t or "" for t in texts]
        holding = np.zeros(len(given), bool)
        for at, part in _batches(given):
            holding[[at + k for k, *_ in index.find(part)]] = True
        return pd.Series(holding)

    return pandas_udf(holds_item, "boolean")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold none of the items; all their columns stay."""
    for index in item_blocks(items):
        docs = docs.where(~_holding(index)("text"))
    return docs


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every benchmark item in every document."""
    return find_items(
        spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark"))
    )
