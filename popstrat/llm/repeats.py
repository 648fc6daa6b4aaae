"""Stretches of text that repeat themselves: the same words, over and over."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstrat.llm.words import mix

#: A run has at least so many words and so many times its period.
MIN_WORDS, MIN_TIMES = 24, 3

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


class SquareCatcher:
    """Finds the runs of a growing sequence of words.

    Completed blocks of 8, 16, 32 ... words each have a catcher.  That of a block of
    m words waits for the block to come again m to 2m - 1 words later (the smallest
    ones: 1 to 15 words later), so at each size an appended word completes one
    comparison: the last m words against one earlier block.  Where they are equal,
    the two are followed to both sides.  What is found is a stretch with a period;
    stretches that reach the end grow with the words appended next.

    A run of period q has 2q words or more that come again q words later, which
    always include a whole block of the size that looks at distance q.
    """

    SMALLEST = 8

    def __init__(self, capacity: int):
        self.words = np.zeros(capacity, np.int64)
        self.powers = np.full(capacity + 1, _BASE, np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(capacity + 1, np.uint64)
        self.n = 0
        self.ends: dict[tuple[int, int], int] = {}  # (start, period) to end

    def append(self, words: np.ndarray) -> None:
        """Add words, given as numbers."""
        before, self.n = self.n, self.n + len(words)
        self.words[before : self.n] = words
        values = mix(words.astype(np.uint64) + np.uint64(1)) * self.powers[before : self.n]
        self.sums[before + 1 : self.n + 1] = self.sums[before] + np.cumsum(values)
        self._keep(*self._open(before))
        size = self.SMALLEST
        while MIN_TIMES * size <= len(self.words):
            self._catch(size, before)
            size *= 2

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of every run, by start and period."""
        smallest: dict[tuple[int, int], int] = {}
        for (start, period), end in self.ends.items():
            # Hashes have led here; the words themselves decide.
            again = self.words[start + period : end]
            if end - start >= max(MIN_WORDS, MIN_TIMES * period) and np.array_equal(self.words[start : end - period], again):
                smallest[start, end] = min(period, smallest.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in smallest.items())

    def _same(self, i: np.ndarray, j: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` words from i and from j >= i are equal."""
        here, there = self.sums[i + length] - self.sums[i], self.sums[j + length] - self.sums[j]
        return here * self.powers[j - i] == there

    def _agreement(self, i: np.ndarray, j: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
        """How many words, ``room`` at most, agree from i and j on, or before them."""
        length = np.zeros(len(i), np.int64)
        step = 1 << int(room.max(initial=0)).bit_length() >> 1
        while step:
            fits = length + step <= room
            moved = -length - step if back else length
            length += step * (fits & self._same(np.where(fits, i + moved, 0), np.where(fits, j + moved, 0), step))
            step >>= 1
        return length

    def _open(self, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out the stretches that reached ``end`` and follow them to the new end."""
        keys = [key for key, known in self.ends.items() if known == end]
        for key in keys:
            del self.ends[key]
        starts, periods = np.array(keys, np.int64).reshape(-1, 2).T
        ends = np.full(len(keys), end)
        return starts, periods, ends + self._agreement(ends - periods, ends, self.n - ends, back=False)

    def _keep(self, starts: np.ndarray, periods: np.ndarray, ends: np.ndarray) -> None:
        """Remember runs, and stretches that may still become one."""
        long = ends - starts >= np.maximum(MIN_WORDS, MIN_TIMES * periods)
        found = np.stack([starts, periods, ends], axis=1)[long | (ends == self.n)]
        for start, period, end in np.unique(found, axis=0).tolist():
            self.ends[start, period] = end

    def _catch(self, size: int, before: int) -> None:
        """Compare each window of ``size`` words that the last words completed with the block that waits for it."""
        nearest = 0 if size == self.SMALLEST else 1
        at = np.arange(max(before - size + 1, 1), self.n - size + 1)
        blocks, windows = [], []
        for back in range(nearest, 2):
            block = (at // size - back) * size
            waits = (block >= 0) & (block < at)
            block, window = block[waits], at[waits]
            equal = self._same(block, window, size)
            blocks.append(block[equal])
            windows.append(window[equal])
        block, window = np.concatenate(blocks), np.concatenate(windows)
        if len(block):
            known = self._known(int(block.min()), size)[block - block.min()]
            block, window = block[known < window + size], window[known < window + size]
            starts = block - self._agreement(block, window, block, back=True)
            ends = window + self._agreement(block, window, self.n - window, back=False)
            self._keep(starts, window - block, ends)

    def _known(self, first: int, size: int) -> np.ndarray:
        """For each word from ``first`` on, how far a stretch over it goes that has a period below ``size``.

        Equal words inside such a stretch only show multiples of its period.
        """
        known = np.zeros(self.n - first, np.int64)
        for (start, period), end in self.ends.items():
            if period < size and end > first:
                over = known[max(0, start - first) : end - first]
                np.maximum(over, end, out=over)
        return known


def numbered_words(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The words of a text as numbers, and the distinct words in the order of their numbers."""
    known: defaultdict[bytes, int] = defaultdict()
    known.default_factory = known.__len__
    pieces, at = [np.zeros(0, np.int32)], 0
    while at < len(text):
        space = _SPACE.search(text, at + _PIECE_BYTES)
        end = space.end() if space else len(text)
        words = text[at:end].split()
        pieces.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
        at = end
    return np.concatenate(pieces), list(known)


def runs_of(words: np.ndarray, step: int = 1 << 16) -> list[tuple[int, int, int]]:
    """Start, length and period of the runs of numbered words, ``step`` of which are appended at a time."""
    if len(words) < MIN_WORDS:
        return []
    catcher = SquareCatcher(len(words))
    for at in range(0, len(words), step):
        catcher.append(words[at : at + step])
    return catcher.runs()


def collapsed(words: np.ndarray, distinct: list[bytes], runs: list[tuple[int, int, int]], step: int = 1 << 18) -> bytes:
    """The text with only the first period of each run, its words joined by one space."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    kept = words[np.cumsum(edges[:-1]) == 0] if runs else words
    pieces = (kept[at : at + step].tolist() for at in range(0, len(kept), step))
    return b" ".join(b" ".join(map(distinct.__getitem__, piece)) for piece in pieces)


_FOUND = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_BATCH_BYTES = 4 << 20


def _finding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        ids, runs, texts = zip(*rows, strict=True)
        runs = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
        return pa.record_batch([pa.array(ids, id_type), pa.array(runs, _FOUND), pa.array(texts)], ["doc_id", "runs", "collapsed"])

    rows, held = [], 0
    for batch in batches:
        id_type = batch.column(0).type
        for doc_id, text in zip(*batch.columns, strict=True):
            words, distinct = numbered_words(text.as_py())
            runs = runs_of(words)
            rows.append((doc_id.as_py(), runs, collapsed(words, distinct, runs)))
            held += len(rows[-1][2]) + 100
            if held > _BATCH_BYTES:
                yield batch_of(rows)
                rows, held = [], 0
    if rows:
        yield batch_of(rows)


def find_runs(docs: DataFrame) -> DataFrame:
    """Find what each text repeats at once, three times or more, and take the repeats out.

    A run is a stretch of 24 words or more that holds its smallest period at least
    three times and that no neighbouring word extends.  Words are what white space
    separates; case and marks count.  ``collapsed`` is the text without the words
    that a run has after its first period.

    Columns read: doc_id, text; others are ignored.  A null text is empty.  Each row
    stands alone: repeated rows and null ids are returned as they come, and an empty
    table gives no rows.  Time grows little faster than a text's length, and memory
    with its length.  Returns doc_id, runs (start, length, period; words count from 0)
    and collapsed.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(
        _finding, f"doc_id {doc_id}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"
    )
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the one that repeats most often, and digests of all runs and the collapsed text.

    Of runs that repeat equally often the first counts; without runs its columns are null.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    listed = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return find_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
