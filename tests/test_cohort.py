import pytest

from popstrat.operators import cohort as co
from popstrat.operators.features import NoFeaturesError, number_keys, sample_vectors
from popstrat.schemas import GENOTYPES


def row(sample, start, alleles=("Ref", "Alt"), alt="G", contig="6"):
    return (sample, contig, start, start + 1, None, "A", alt, list(alleles), True, None, None)


def frame(spark, rows):
    return spark.createDataFrame(rows, GENOTYPES)


def test_row_count_must_equal_sample_count(spark):
    # three samples; variants with 2, 3 and 4 rows
    rows = [row("A", 10), row("B", 10)]
    rows += [row(s, 20) for s in "ABC"]
    rows += [row(s, 30) for s in "ABC"] + [row("A", 30)]
    got = {r.start_pos: r.n_calls for r in co.incomplete_variants(frame(spark, rows)).collect()}
    assert got == {10: 2, 30: 4}


def test_repeat_cannot_cancel_an_absence(spark):
    rows = [row(s, 20) for s in "ABC"] + [row("A", 30), row("A", 30), row("B", 30)]
    got = {r.start_pos for r in co.incomplete_variants(frame(spark, rows)).collect()}
    assert got == {30}
    kept = co.drop_variants(frame(spark, rows)).collect()
    assert sorted((r.sample_id, r.start_pos) for r in kept) == [("A", 20), ("B", 20), ("C", 20)]


def test_panel_members_without_rows_do_not_count(spark):
    panel = spark.createDataFrame([("A", "KEL"), ("B", "KEL"), ("Z", "KEL")], "sample_id string, population string")
    g = frame(spark, [row(s, 20) for s in "AB"] + [row("Q", 20)])
    cohort = co.select_cohort(g, panel)
    assert co.incomplete_variants(cohort).count() == 0
    assert co.cohort_counts(cohort).first().asDict() == {"n_rows": 2, "n_samples": 2, "n_variants": 1}


def test_two_alts_on_one_span_are_one_incomplete_variant(spark):
    rows = [row(s, 20, alt="G") for s in "AB"] + [row(s, 20, alt="T") for s in "AB"]
    variants = co.distinct_variants(frame(spark, rows)).collect()
    assert [(v.variant_id) for v in variants] == ["6:20:21"]
    assert co.incomplete_variants(frame(spark, rows)).count() == 1


def test_empty_cohort_counts_zero_and_vectors_fail(spark):
    empty = frame(spark, [])
    assert co.cohort_counts(empty).first().asDict() == {"n_rows": 0, "n_samples": 0, "n_variants": 0}
    with pytest.raises(NoFeaturesError):
        sample_vectors(empty).collect()
    with pytest.raises(NoFeaturesError):
        sample_vectors(frame(spark, [row("A", 10), row("B", 20)])).collect()


def test_vectors_follow_key_order_whatever_the_row_order(spark):
    rows = []
    for s, doses in {"A": (0, 1, 2), "B": (2, 2, 0)}.items():
        for start, d in zip((500, 20, 1_500_000), doses):
            alleles = ["Alt"] * d + ["Ref"] * (2 - d)
            rows.append(row(s, start, alleles, contig="10" if start == 1_500_000 else "6"))
    g = frame(spark, rows)
    # contig "10" sorts before "6" as a string
    want = {"A": [2.0, 1.0, 0.0], "B": [0.0, 2.0, 2.0]}
    for parts in (1, 4):
        got = {r.sample_id: r.dosages for r in sample_vectors(g.repartition(parts)).collect()}
        assert got == want


def test_feature_numbering_is_dense_in_key_order(spark):
    keys = spark.createDataFrame(
        [("X", 5, 6), ("10", 3_000_000, 3_000_001), ("10", 7, 8), ("2", 9, 10), ("10", 7, 9)],
        "contig string, start_pos long, end_pos long",
    )
    got = sorted((r.feature_index, r.contig, r.start_pos, r.end_pos) for r in number_keys(keys).collect())
    assert got == [
        (0, "10", 7, 8),
        (1, "10", 7, 9),
        (2, "10", 3_000_000, 3_000_001),
        (3, "2", 9, 10),
        (4, "X", 5, 6),
    ]
