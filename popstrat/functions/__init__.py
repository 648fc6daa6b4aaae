"""Column expressions over genotype rows; all are built-in Spark SQL, no UDFs."""

from popstrat.functions.genotype import (
    alleles_from_gt,
    dosage,
    java_string_hash,
    try_cast,
    normalize_sample_id,
    strip_ws,
    variant_hash,
    variant_id,
)

__all__ = [
    "alleles_from_gt",
    "dosage",
    "java_string_hash",
    "try_cast",
    "normalize_sample_id",
    "strip_ws",
    "variant_hash",
    "variant_id",
]
