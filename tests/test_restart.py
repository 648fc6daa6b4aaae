"""Restartable conversion and streaming ingest end with each delivery exactly once."""

import datetime as dt
import os

from pyspark.sql import functions as F

from popstrat.plans import jobs, resume
from popstrat.sources import store, vcf
from popstrat.streaming import vcf_ingest
from tests.compare import normalized
from tests.test_vcf import FILES, HDR, T0, make_lines


def test_resume_in_slices_and_after_a_broken_write(spark, scratch):
    lines = make_lines(spark, repeat=(1,))
    want = normalized(vcf.convert_vcf(lines).collect())
    root = os.path.join(scratch, "conv")
    assert resume.convert_pending(lines, root, max_deliveries=1) == 1
    # Simulate a run stopped during the next delivery: a stray part file
    # without a completion marker must never become visible.
    stray = os.path.join(root, "parts", "delivery_id=2")
    os.makedirs(stray, exist_ok=True)
    with open(os.path.join(stray, "part-broken.parquet"), "wb") as f:
        f.write(b"not parquet")
    assert normalized(resume.converted_store(spark, root, lines).where("contig = 'X'").collect()) == normalized([])
    while resume.convert_pending(lines, root, max_deliveries=1):
        pass
    assert resume.convert_pending(lines, root) == 0
    assert normalized(resume.converted_store(spark, root, lines).collect()) == want


def write_lines(spark, files, folder):
    """Land new Parquet files in the watched folder."""
    make_lines(spark, files).write.mode("append").parquet(folder)


def test_stream_ingest_restarts_and_late_deliveries_do_not_win(spark, scratch):
    src = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "ingest")
    newer = {(7, "a.vcf", T0 + dt.timedelta(days=3)): [HDR + "\tS1", "6\t101\trs1\tA\tG\t50\tPASS\tAC=2\tGT\t1|1"]}
    write_lines(spark, newer, src)
    vcf_ingest.run_ingest(spark, src, root)
    first = vcf_ingest.ingested_store(spark, root).collect()
    assert [(r.sample_id, r.alleles) for r in first] == [("S1", ["Alt", "Alt"])]
    # Earlier deliveries of a.vcf (and other files) arrive late, in a new file.
    write_lines(spark, FILES, src)
    vcf_ingest.run_ingest(spark, src, root)
    # A restart with nothing new changes nothing.
    vcf_ingest.run_ingest(spark, src, root)
    got = vcf_ingest.ingested_store(spark, root)
    everything = make_lines(spark, {**FILES, **newer})
    assert normalized(got.collect()) == normalized(vcf.convert_vcf(everything).collect())
    a_rows = got.where(F.col("start_pos") == 100).collect()
    assert [(r.sample_id, r.alleles) for r in a_rows] == [("S1", ["Alt", "Alt"])]
    reasons = {r.reason for r in vcf_ingest.ingest_quarantine(spark, root).collect()}
    assert reasons == {"no_header", "short_record"}


def test_header_that_arrives_late_clears_the_quarantine(spark, scratch):
    # A delivery made up for the test, whose record lands one batch before its header.
    src, root = os.path.join(scratch, "landing"), os.path.join(scratch, "ingest")
    lines = make_lines(spark, {(1, "a.vcf", T0): [HDR + "\tS1", "6\t101\trs1\tA\tG\t50\tPASS\tAC=2\tGT\t1|1"]})
    lines.where("line_no = 2").write.mode("append").parquet(src)
    vcf_ingest.run_ingest(spark, src, root)
    assert [r.reason for r in vcf_ingest.ingest_quarantine(spark, root).collect()] == ["no_header"]
    lines.where("line_no = 1").write.mode("append").parquet(src)
    vcf_ingest.run_ingest(spark, src, root)
    assert vcf_ingest.ingest_quarantine(spark, root).count() == 0
    assert [r.sample_id for r in vcf_ingest.ingested_store(spark, root).collect()] == ["S1"]


def test_finished_stores_open_like_any_other(spark, small_dir, scratch):
    for job in (jobs.resume_conversion, jobs.stream_vcf_ingest):
        path = os.path.join(scratch, job.__name__)
        rows = job(spark, small_dir, store_path=path)
        assert store.store_state(spark, path) == "complete"
        assert store.read_genotypes(spark, path, ["6"]).count() == rows.where("contig = '6'").count() > 0
