"""Exported, sliced and re-delivered VCF files.  All records here are made up for the tests."""

import datetime as dt
import os

from popstrat.plans import redelivery
from popstrat.schemas import VCF_LINES
from popstrat.sources import vcf

HEADER = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"


def test_changed_calls_of_a_file_that_came_again(spark, scratch):
    day = lambda n: dt.datetime(2026, 3, n)
    record = lambda pos, calls, form="GT": f"6\t{pos}\t.\tA\tG\t9\tPASS\t.\t{form}\t" + "\t".join(calls)
    deliveries = {
        (3, "a.vcf", day(1)): [HEADER + "\tS\tT", record(1, ["0|1", "0|0"]), record(2, ["0|0", "1|1"]), record(3, ["0|0", "0|0"])],
        (2, "a.vcf", day(2)): [HEADER + "\tT\tS\tU", record(1, ["0|0:9", "0/1:9", "1|1:9"], "GT:DS"), record(2, ["1|1", "0|0", "0|0"]), record(2, ["0|0"] * 3), record(4, ["0|0"] * 3), record(5, ["0|0"])],
        (4, "a.vcf", day(3)): [record(1, ["0|0"])],
        (5, "once.vcf", day(1)): [HEADER + "\tS", record(1, ["0|0"])],
    }
    rows = [(d, name, i, line + "\r", at) for (d, name, at), lines in deliveries.items() for i, line in enumerate(lines, 1)]
    rows += [r for r in rows if r[0] == 2]  # landed twice
    got = redelivery.changed_calls(spark.createDataFrame(rows, VCF_LINES), f"{scratch}/changes").collect()
    assert sorted(tuple(r)[1:] for r in got) == [
        (2, 4, "S", 0, 0, 0, 3),
        (2, 4, "T", 0, 0, 0, 3),
        (2, 4, "U", 0, 0, 0, 3),
        (3, 2, "S", 1, 1, 1, 1),
        (3, 2, "T", 2, 0, 1, 1),
        (3, 2, "U", 0, 0, 3, 0),
    ]
    changed = spark.read.parquet(f"{scratch}/changes").where("kind = 'changed'").collect()
    assert [(r.sample_id, r.pos, r.old_gt, r.new_gt) for r in changed] == [("S", "1", "0|1", "0/1")]


def test_only_copied_deliveries_are_searched_for_copies(spark):
    rows = [(d, "f", i, f"line {i}\r", dt.datetime(2026, 3, 1)) for d, times in ((1, 1), (2, 2)) for i in (1, 2, 3) for _ in range(times)]
    lines = vcf.distinct_lines(spark.createDataFrame(rows, VCF_LINES)).collect()
    assert sorted((r.delivery_id, r.line_no, r.line) for r in lines) == [(d, i, f"line {i}") for d in (1, 2) for i in (1, 2, 3)]
