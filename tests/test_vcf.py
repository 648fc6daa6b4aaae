import datetime as dt


from popstrat.schemas import VCF_LINES
from popstrat.sources import vcf

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
HDR = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"

# VCF deliveries made up for the test: two files with different sample order,
# a multi-allelic record, CRLF line ends, INFO END, a truncated record, a
# delivery without header, a double landing and a later re-delivery.
FILES = {
    (1, "a.vcf", T0): [
        "##fileformat=VCFv4.1",
        HDR + "\tS1\tS2",
        "6\t101\trs1\tA\tG\t50\tPASS\tAC=2;AN=4\tGT:DS\t0|1:1.0\t1|0:.",
        "6\t201\t.\tC\tA,T\t.\tq10;lowq\tAC=1,2;DB\tGT:DS:GQ\t1/2:1.5:30\t2/2",
        "6\t301\trs3\tG\t<DEL>\t9\tPASS\tEND=350;AC=0\tGT\t0|0\t./.",
        "6\t401\trs4\tT\tC\t9\tPASS\tAC=1\tGT\t0|1",
    ],
    (2, "b.vcf", T0): [
        HDR + "\tS2\tS1\r",
        "X\t11\trs9\tA\tC\t1\tPASS\tAC=1\tGT\t1\t0\r",
    ],
    (3, "c.vcf", T0): ["X\t5\trs0\tA\tC\t1\tPASS\tAC=1\tGT\t1\t0"],
}


def make_lines(spark, files=FILES, repeat=()):
    rows = []
    for (did, name, at), lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((did, name, i, line, at))
            if did in repeat:
                rows.append((did, name, i, line, at))
    return spark.createDataFrame(rows, VCF_LINES)


def test_sites_follow_their_own_header(spark):
    sites = {(r.delivery_id, r.line_no): r for r in vcf.read_vcf(make_lines(spark, repeat=(1,))).collect()}
    assert set(sites) == {(1, 3), (1, 4), (1, 5), (2, 2)}
    s = sites[(1, 4)]
    assert (s.contig, s.start_pos, s.end_pos, s.variant_name) == ("6", 200, 201, None)
    assert s.alts == ["A", "T"] and s.qual is None and s.filters == ["q10", "lowq"]
    assert s.info == {"AC": "1,2", "DB": None}
    assert [c.sample_id for c in s.calls] == ["S1", "S2"]
    assert s.calls[1].fields == {"GT": "2/2"}
    assert sites[(1, 5)].end_pos == 350
    b = sites[(2, 2)]
    assert [(c.sample_id, c.fields["GT"]) for c in b.calls] == [("S2", "1"), ("S1", "0")]


def test_quarantine_reasons(spark):
    got = {(r.delivery_id, r.line_no): r.reason for r in vcf.record_quarantine(make_lines(spark)).collect()}
    assert got == {(1, 6): "short_record", (3, 1): "no_header"}


def test_explode_gives_one_row_per_sample_and_alt(spark):
    rows = vcf.explode_sites(vcf.read_vcf(make_lines(spark))).collect()
    # sites: 1 alt x 2, 2 alts x 2, 1 alt x 2, 1 alt x 2
    assert len(rows) == 10
    multi = {(r.sample_id, r.alt): r for r in rows if r.start_pos == 200}
    assert multi[("S1", "A")].alleles == ["Alt", "OtherAlt"]
    assert multi[("S1", "T")].alleles == ["OtherAlt", "Alt"]
    assert multi[("S2", "T")].alleles == ["Alt", "Alt"]
    assert multi[("S1", "A")].dosage == 1.5 and multi[("S1", "A")].genotype_quality == 30
    assert multi[("S2", "A")].dosage is None and multi[("S2", "A")].phased is False
    first = {r.sample_id: r for r in rows if r.start_pos == 100}
    assert first["S1"].phased is True and first["S2"].dosage is None


def test_conversion_keeps_only_latest_delivery(spark):
    files = dict(FILES)
    files[(4, "a.vcf", T0 + dt.timedelta(days=2))] = [
        HDR + "\tS1",
        "6\t101\trs1\tA\tG\t50\tPASS\tAC=2\tGT\t1|1",
    ]
    rows = vcf.convert_vcf(make_lines(spark, files, repeat=(2,))).collect()
    got = sorted((r.sample_id, r.contig, r.start_pos, tuple(r.alleles)) for r in rows)
    assert got == [
        ("S1", "6", 100, ("Alt", "Alt")),
        ("S1", "X", 10, ("Ref",)),
        ("S2", "X", 10, ("Alt",)),
    ]


def test_allele_count_check(spark):
    got = {(r.delivery_id, r.line_no, r.alt_index): (r.reported, r.computed) for r in vcf.allele_count_check(make_lines(spark)).collect()}
    assert got == {(1, 4, 2): (2, 3)}


def test_malformed_and_long_records_are_rejected(spark):
    # Deliveries made up for the test: a record with too few fixed fields, one
    # with a non-numeric POS, one with POS 0 and one with an extra sample field.
    files = {
        (9, "d.vcf", T0): [
            HDR + "\tS1",
            "6\t101\trs1\tA",
            "6\tx\trs1\tA\tG\t5\tPASS\tAC=1\tGT\t0|1",
            "6\t0\trs1\tA\tG\t5\tPASS\tAC=1\tGT\t0|1",
            "6\t101\trs1\tA\tG\t5\tPASS\tAC=1\tGT\t0|1\t1|1",
            "6\t101\trs1\tA\tG\t5\tPASS\tAC=1\tGT\t0|1",
        ]
    }
    lines = make_lines(spark, files)
    got = {r.line_no: r.reason for r in vcf.record_quarantine(lines).collect()}
    assert got == {2: "bad_fields", 3: "bad_fields", 4: "bad_fields", 5: "extra_fields"}
    rows = vcf.convert_vcf(lines).collect()
    assert [(r.sample_id, r.start_pos, r.alleles) for r in rows] == [("S1", 100, ["Ref", "Alt"])]


def test_converted_rows_come_in_position_order(spark):
    # Records made up for the test, last position first; the last sample has a call without its other parts.
    header = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1\tS2\tS3"
    record = "6\t{}\t.\tA\tG,T\t.\tPASS\t.\tGT:DS:GQ\t0|1:1.5:7\t2/1:.:.\t1"
    texts = [header, *(record.format(pos) for pos in range(40, 0, -1))]
    lines = spark.createDataFrame([(1, "a.vcf", i, t, dt.datetime(2026, 3, 1)) for i, t in enumerate(texts, 1)], VCF_LINES)
    rows = vcf.convert_vcf(lines).collect()
    assert [r.start_pos for r in rows] == [pos for pos in range(40) for _ in range(6)]
    got = {(r.sample_id, r.alt): (r.alleles, r.phased, r.dosage, r.genotype_quality) for r in rows}
    assert got == {
        ("S1", "G"): (["Ref", "Alt"], True, 1.5, 7),
        ("S1", "T"): (["Ref", "OtherAlt"], True, 1.5, 7),
        ("S2", "G"): (["OtherAlt", "Alt"], False, None, None),
        ("S2", "T"): (["Alt", "OtherAlt"], False, None, None),
        ("S3", "G"): (["Alt"], False, None, None),
        ("S3", "T"): (["OtherAlt"], False, None, None),
    }


def test_tasks_follow_from_the_size_of_the_text(spark, monkeypatch):
    # Records made up for the test; a little text must not become one task's work when it makes many rows.
    header = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1"
    texts = [header, *(f"6\t{pos}\t.\tA\tG\t.\tPASS\t.\tGT\t0|1" for pos in range(400, 0, -1))]
    lines = spark.createDataFrame([(1, "a.vcf", i, t, dt.datetime(2026, 3, 1)) for i, t in enumerate(texts, 1)], VCF_LINES)
    monkeypatch.setattr(vcf, "TASK_TEXT_BYTES", sum(map(len, texts[1:])) // 10 + 1)
    parts = vcf.convert_vcf(lines).rdd.glom().map(len).collect()
    assert len(parts) == 10 and sum(parts) == 400 and max(parts) < 100
