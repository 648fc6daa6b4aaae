"""VCF and panel text files as input.  All files here are made up for the tests."""

import gzip
import os

import pytest

from popstrat.plans import jobs
from popstrat.sources import vcf

HEADER = "##fileformat=VCFv4.1\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t"


def write(folder, name, content):
    path = os.path.join(folder, name)
    opened = gzip.open(path, "wt") if name.endswith(".gz") else open(path, "w")
    with opened as f:
        f.write(content)
    return path


def test_stratify_from_files(spark, scratch):
    record = lambda contig, pos, calls: f"{contig}\t{pos}\t.\tA\tG\t9\tPASS\t.\tGT\t" + "\t".join(calls) + "\n"
    plain = HEADER + "A1\tA2\tB1\tB2\n" + record("6", 101, ["0|0", "0|0", "1|1", "1|1"]) + record("6", 201, ["0|0", "0|1", "1|1", "1|1"])
    packed = HEADER + "B2\tB1\tA2\tA1\n" + record("7", 11, ["1|1", "1|1", "0|0", "0|0"]) + record("7", 21, ["1|1"])
    files = [write(scratch, "six.vcf", plain), write(scratch, "seven.vcf.gz", packed)]
    panel = write(scratch, "some.panel", "A1\tKEL\tN\tx\nA2\tKEL\tN\tx\nB1\tTAB\tS\tx\nB2\tTAB\tS\tx\nC1\tZZZ\tS\tx\n")
    out = os.path.join(scratch, "out")
    got = {r.sample_id: (r.cluster, r.population) for r in jobs.stratify_files(spark, files, panel, out_dir=out).collect()}
    assert got == {"A1": (0, "KEL"), "A2": (0, "KEL"), "B1": (1, "TAB"), "B2": (1, "TAB")}
    rejected = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.line_no, r.reason) for r in rejected] == [(4, "short_record")]
