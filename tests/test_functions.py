from pyspark.sql import functions as F

from popstrat.functions import alleles_from_gt, dosage, java_string_hash, normalize_sample_id


def test_dosage_counts_every_non_reference_allele(spark):
    rows = [
        (["Ref", "Ref"],),
        (["Ref", "Alt"],),
        (["Alt", "Alt"],),
        (["Alt"],),
        (["NoCall", "NoCall"],),
        (["Ref", "NoCall"],),
        (["OtherAlt", "Alt"],),
    ]
    df = spark.createDataFrame(rows, "alleles array<string>")
    got = [r[0] for r in df.select(dosage("alleles")).collect()]
    assert got == [0.0, 1.0, 2.0, 1.0, 2.0, 1.0, 2.0]
    missing_rule = [r[0] for r in df.select(dosage("alleles", "missing")).collect()]
    assert missing_rule == [0.0, 1.0, 2.0, 1.0, 0.0, 0.0, 2.0]


def test_identity_hash_matches_known_values(spark):
    cases = {
        "6:30000:30001": 491671017,
        "6:8495156:8495157": 732183095,
        "6:10575952:10575953": 732183095,
        "6:133017705:133017706": -1922329871,
        "6:54438:54439": 1212327031,
        "6:134398:134399": 1212327031,
        "": 0,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.h for r in df.select("s", java_string_hash("s").alias("h")).collect()}
    assert got == cases


def test_hash_agrees_with_java_rule_on_random_text(spark):
    import random

    rnd = random.Random(7)
    texts = ["".join(rnd.choice("0123456789:XYMTchr") for _ in range(rnd.randint(1, 40))) for _ in range(200)]

    def java_hash(s):
        h = 0
        for ch in s:
            h = (31 * h + ord(ch)) % (1 << 32)
        return h - (1 << 32) if h >= (1 << 31) else h

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.h for r in df.select("s", java_string_hash("s").alias("h")).collect()}
    assert got == {t: java_hash(t) for t in texts}


def test_gt_tokens_per_alt_row(spark):
    df = spark.createDataFrame(
        [("1/2", 1), ("1/2", 2), ("0|1", 1), ("./.", 1), ("0/.", 1), ("1", 1), ("2|0", 1)],
        "gt string, i int",
    )
    got = [r[0] for r in df.select(alleles_from_gt("gt", F.col("i"))).collect()]
    assert got == [
        ["Alt", "OtherAlt"],
        ["OtherAlt", "Alt"],
        ["Ref", "Alt"],
        ["NoCall", "NoCall"],
        ["Ref", "NoCall"],
        ["Alt"],
        ["OtherAlt", "Ref"],
    ]


def test_sample_id_normalization(spark):
    df = spark.createDataFrame([(" qa01234\t",), ("QB00001",), ("  ",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_sample_id("s")).collect()]
    assert got == ["QA01234", "QB00001", None, None]
