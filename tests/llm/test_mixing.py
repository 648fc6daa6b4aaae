"""Mixtures against targets worked out one source at a time."""

import pytest

from popstrat.llm import mixing


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Deal words out by weight and take back what is too much, until nothing is."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, open_sources, left = {}, set(sizes), share * sum(sizes.values())
    while open_sources:
        dealt = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        over = {s for s in open_sources if dealt[s] >= most * sizes[s]}
        if not over:
            return target | dealt
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_sources -= over
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i % 40), ["a", "b", "c", "d", None][min(i % 9, 4)], 1) for i in range(3000)]
    rows += [(5000, "long " * 30_000, "e", 1), (5001, None, "f", 1), (5002, " \n", "f", 1), (None, "no id", "é", 1)]
    rows += [(6000, "same row", "g", 1)] * 7
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_every_source_meets_its_target(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    want = expected_targets(sizes)
    for source, size in sizes.items():
        assert target[source] == pytest.approx(want[source])
        assert abs(taken[source] - target[source]) <= 7, source  # repeated rows are cut to whole words each
    assert {r.source_size for r in rows if r.source == "e"} == {30_000}
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_larger_shares_only_add(docs):
    small, large = ({(r.doc_id, r.source): r.taken for r in mixing.mix_sources(docs, share=s).collect()} for s in (0.4, 0.7))
    assert all(large[k] >= small[k] for k in small)
    assert sum(v > 0 for v in small.values()) < len(small)


def test_tables_without_words(docs):
    assert mixing.mix_sources(docs.limit(0)).collect() == []
    assert [(r.target, r.taken) for r in mixing.mix_sources(docs.where("source = 'f'")).collect()] == [(0.0, 0), (0.0, 0)]
