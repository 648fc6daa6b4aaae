"""Runs of repeated words against a search of all periods."""

import random

import numpy as np
import pytest

from popstrat.llm import repeats


def all_runs(words):
    """Every run, from the places at which each period holds."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i + period - start
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def sequences():
    random.seed(5)
    for _ in range(250):
        words = []
        while len(words) < random.choice([30, 100, 400]):
            root = [random.randrange(random.choice([1, 2, 3, 50])) for _ in range(random.choice([1, 2, 5, 7, 8, 9, 15, 16, 17, 40]))]
            words += root * random.choice([1, 1, 2, 3, 4, 9])
            words += root[: random.randrange(len(root) + 1)]
        yield words
    yield [0] * 500
    yield ([0] * 40 + [1]) * 9
    yield [bin(i).count("1") % 2 for i in range(4096)]  # never repeats anything three times


@pytest.mark.parametrize("step", [1 << 16, 37])
def test_runs_equal_those_of_a_full_search(step):
    total = 0
    for words in sequences():
        got = repeats.runs_of(np.array(words), step)
        assert got == all_runs(words), words
        total += len(got)
    assert total > 200


def test_long_repetition_takes_little_time():
    words = np.tile(np.arange(3), 200_000)
    assert repeats.runs_of(words) == [(0, 600_000, 3)]


def test_texts(spark):
    song = "la  la\tLa " * 9
    rows = [
        (1, "before " + song + "after", "x"),
        (2, None, "x"),
        (2, "", "x"),
        (None, " \n", "x"),
        (3, "only once", "x"),
        (3, "only once", "x"),
        (4, "word " * 300_000, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")  # an extra column is ignored
    found = repeats.find_runs(docs).collect()
    assert sorted((r.doc_id or 0, tuple(map(tuple, r.runs)), r.collapsed) for r in found) == [
        (0, (), ""),
        (1, ((1, 27, 3),), "before la la La after"),
        (2, (), ""),
        (2, (), ""),
        (3, (), "only once"),
        (3, (), "only once"),
        (4, ((0, 300_000, 1),), "word"),
    ]
    first = repeats.summarize_runs(docs).where("doc_id = 1").first()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 1, 27, 3, 9000)
    assert repeats.summarize_runs(docs.limit(0)).collect() == []
