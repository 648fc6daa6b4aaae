"""Declared schemas of every table the library reads or writes.

Schemas are never inferred: a contig such as ``6`` must stay a string and
positions must stay 64-bit whatever the files hold.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Variant identity: 0-based, half-open span on a contig.
KEY = ["contig", "start_pos", "end_pos"]

GENOTYPES = StructType(
    [
        StructField("sample_id", StringType()),
        StructField("contig", StringType()),
        StructField("start_pos", LongType()),
        StructField("end_pos", LongType()),
        StructField("variant_name", StringType()),
        StructField("ref", StringType()),
        StructField("alt", StringType()),
        StructField("alleles", ArrayType(StringType())),
        StructField("phased", BooleanType()),
        StructField("dosage", DoubleType()),
        StructField("genotype_quality", IntegerType()),
    ]
)
GENOTYPE_COLUMNS = [f.name for f in GENOTYPES.fields]

VCF_LINES = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("delivered_at", TimestampType()),
    ]
)

PANEL_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

SCORING_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("sample_id", StringType()),
        StructField("model_id", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

SAVED_CENTROIDS = StructType(
    [
        StructField("model_id", StringType()),
        StructField("cluster", IntegerType()),
        StructField("feature_index", IntegerType()),
        StructField("contig", StringType()),
        StructField("start_pos", LongType()),
        StructField("end_pos", LongType()),
        StructField("value", DoubleType()),
    ]
)

SAVED_VARIANT_LISTS = StructType(
    [
        StructField("model_id", StringType()),
        StructField("list_name", StringType()),
        StructField("variant_hash", IntegerType()),
    ]
)

REGIONS_OF_INTEREST = StructType(
    [
        StructField("region_id", LongType()),
        StructField("name", StringType()),
        StructField("contig", StringType()),
        StructField("start_pos", LongType()),
        StructField("end_pos", LongType()),
    ]
)

PANEL = StructType(
    [
        StructField("sample_id", StringType()),
        StructField("population", StringType()),
        StructField("super_population", StringType()),
        StructField("platforms", ArrayType(StringType())),
    ]
)

CALL = StructType(
    [
        StructField("sample_id", StringType()),
        StructField("fields", MapType(StringType(), StringType())),
    ]
)

SITES = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("line_no", LongType()),
        StructField("contig", StringType()),
        StructField("start_pos", LongType()),
        StructField("end_pos", LongType()),
        StructField("variant_name", StringType()),
        StructField("ref", StringType()),
        StructField("alts", ArrayType(StringType())),
        StructField("qual", DoubleType()),
        StructField("filters", ArrayType(StringType())),
        StructField("info", MapType(StringType(), StringType())),
        StructField("calls", ArrayType(CALL)),
    ]
)

CENTROIDS = StructType(
    [
        StructField("cluster", IntegerType()),
        StructField("feature_index", IntegerType()),
        StructField("contig", StringType()),
        StructField("start_pos", LongType()),
        StructField("end_pos", LongType()),
        StructField("value", DoubleType()),
    ]
)

PREDICTIONS = StructType(
    [
        StructField("sample_id", StringType()),
        StructField("cluster", IntegerType()),
        StructField("population", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "genotypes": GENOTYPES,
    "vcf_lines": VCF_LINES,
    "panel_lines": PANEL_LINES,
    "scoring_requests": SCORING_REQUESTS,
    "saved_centroids": SAVED_CENTROIDS,
    "saved_variant_lists": SAVED_VARIANT_LISTS,
    "regions_of_interest": REGIONS_OF_INTEREST,
}


def extended(schema: StructType, *fields: tuple[str, str]) -> StructType:
    """A copy of ``schema`` with extra (name, type) fields appended."""
    from pyspark.sql.types import _parse_datatype_string

    return StructType(list(schema.fields) + [StructField(n, _parse_datatype_string(t)) for n, t in fields])
