import os

import pytest

from popstrat.schemas import GENOTYPES
from popstrat.sources import store
from tests.compare import formatted_plan, normalized

ROWS = [
    ("S1", "6", 100, 101, "rs1", "A", "G", ["Ref", "Alt"], True, 1.0, 20),
    ("S1", "6", 100, 101, "rs1", "A", "G", ["Ref", "Alt"], True, 1.0, 20),
    ("S2", "X", 199, 200, None, "C", "T", ["NoCall", "NoCall"], False, None, None),
    ("S2", "MT", 99, 101, "rs3", "CA", "C", ["Alt"], False, 1.0, 5),
    ("S3", "10", 199, 201, "rs4", "C", "CT", ["Alt", "Ref"], True, 1.0, 7),
]


@pytest.fixture()
def genotypes(spark):
    return spark.createDataFrame(ROWS, GENOTYPES)


def test_round_trip_keeps_rows_types_and_order_of_alleles(spark, genotypes, scratch):
    path = os.path.join(scratch, "store")
    store.write_genotypes(genotypes, path)
    back = store.read_genotypes(spark, path)
    assert back.schema == GENOTYPES
    assert normalized(back.collect()) == normalized(genotypes.collect())
    assert os.path.exists(os.path.join(path, "_complete"))
    assert os.path.isdir(os.path.join(path, "contig=MT"))
    with pytest.raises(Exception):
        store.write_genotypes(genotypes, path)


def test_partial_store_is_refused(spark, genotypes, scratch):
    path = os.path.join(scratch, "store")
    store.write_genotypes(genotypes, path)
    # A folder whose write never finished has neither marker.
    os.remove(os.path.join(path, "_SUCCESS"))
    os.remove(os.path.join(path, "_complete"))
    assert store.store_state(spark, path) == "partial"
    with pytest.raises(store.PartialStoreError):
        store.read_genotypes(spark, path)
    with pytest.raises(store.PartialStoreError):
        store.load_or_convert(spark, path, os.path.join(scratch, "no-such-lines"))


def test_delivered_folder_of_files_needs_no_marker(spark, genotypes, scratch):
    path = os.path.join(scratch, "genotypes.parquet")
    genotypes.repartition(3).write.parquet(path)
    os.remove(os.path.join(path, "_SUCCESS"))
    assert normalized(store.read_genotypes(spark, path).collect()) == normalized(genotypes.collect())
    assert store.load_or_convert(spark, path, os.path.join(scratch, "no-such-lines")).count() == len(ROWS)
    # A write that has not ended keeps its temporary folder.
    os.mkdir(os.path.join(path, "_temporary"))
    assert store.store_state(spark, path) == "partial"


def test_complete_store_is_reused_without_reading_vcf(spark, genotypes, scratch):
    path = os.path.join(scratch, "store")
    store.write_genotypes(genotypes, path)
    got = store.load_or_convert(spark, path, os.path.join(scratch, "no-such-lines"))
    assert got.count() == len(ROWS)


def test_region_is_containment(spark):
    rows = [("S", c, s, e, None, "A", "G", ["Ref"], True, None, None) for c in ("1", "2") for s, e in [(100, 101), (199, 200), (99, 101), (199, 201)]]
    g = spark.createDataFrame(rows, GENOTYPES)
    got = sorted((r.contig, r.start_pos, r.end_pos) for r in store.filter_region(g, 100, 200).collect())
    assert got == [("1", 100, 101), ("1", 199, 200), ("2", 100, 101), ("2", 199, 200)]
    one = sorted((r.contig, r.start_pos) for r in store.filter_region(g, 100, 200, "2").collect())
    assert one == [("2", 100), ("2", 199)]
    assert store.filter_region(g, 300, 200).count() == 0


def test_region_filters_reach_the_scan(spark, genotypes, scratch):
    path = os.path.join(scratch, "store")
    store.write_genotypes(genotypes, path)
    df = store.filter_region(store.read_genotypes(spark, path), 100, 200, "6")
    plan = formatted_plan(df)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(start_pos,100)" in plan
    assert "LessThanOrEqual(end_pos,200)" in plan
    assert "PartitionFilters" in plan and "contig" in plan


def test_merge_replaces_keys_and_is_idempotent(spark, scratch):
    import datetime as dt

    from popstrat.schemas import VCF_LINES

    hdr = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1\tS2"
    t0 = dt.datetime(2026, 3, 1)
    # Deliveries made up for the test: an old and a corrected delivery of one file.
    lines = spark.createDataFrame(
        [
            (1, "a.vcf", 1, hdr, t0),
            (1, "a.vcf", 2, "6\t101\trs1\tA\tG\t5\tPASS\tAC=1\tGT\t0|1\t0|0", t0),
            (2, "a.vcf", 1, hdr, t0 + dt.timedelta(days=1)),
            (2, "a.vcf", 2, "6\t101\trs1\tA\tG\t5\tPASS\tAC=1\tGT\t1|1\t0|0", t0 + dt.timedelta(days=1)),
        ],
        VCF_LINES,
    )
    base = spark.createDataFrame(
        [
            ("S1", "6", 100, 101, "rs1", "A", "G", ["Ref", "Ref"], True, None, None),
            ("S3", "6", 100, 101, "rs1", "A", "G", ["Ref", "Ref"], True, None, None),
            ("S3", "6", 100, 101, "rs1", "A", "G", ["Ref", "Ref"], True, None, None),
        ],
        GENOTYPES,
    )
    merged = store.merge_deliveries(base, lines)
    got = sorted((r.sample_id, tuple(r.alleles)) for r in merged.collect())
    assert got == [("S1", ("Alt", "Alt")), ("S2", ("Ref", "Ref")), ("S3", ("Ref", "Ref")), ("S3", ("Ref", "Ref"))]
    again = store.merge_deliveries(merged, lines)
    assert normalized(again.collect()) == normalized(merged.collect())


def test_absent_store_is_converted_written_and_read_back(spark, scratch):
    from popstrat.sources import vcf
    from tests.test_vcf import make_lines

    lines = make_lines(spark, repeat=(2,))
    lines_path = os.path.join(scratch, "lines")
    lines.write.parquet(lines_path)
    path = os.path.join(scratch, "store")
    got = store.load_or_convert(spark, path, lines_path)
    assert store.store_state(spark, path) == "complete"
    assert normalized(got.collect()) == normalized(vcf.convert_vcf(lines).collect())
