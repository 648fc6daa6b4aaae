"""Scalar functions on genotype rows.

Each function returns a ``Column`` so it stays inside whole-stage codegen
(array lambdas are interpreted but remain in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allele codes of one haplotype in the ``alleles`` list.
REF, ALT, OTHER_ALT, NO_CALL = "Ref", "Alt", "OtherAlt", "NoCall"

# How a no-call counts towards dosage: "count" scores it like an alternate
# allele (a './.' call has dosage 2); "missing" scores only Alt and OtherAlt
# and lets the caller treat variants with no-calls as incomplete.
NO_CALL_RULES = ("count", "missing")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dosage(alleles="alleles", no_call: str = "count") -> Column:
    """Number of alleles that are not the reference, as a double.

    Written with ``array_remove`` rather than a lambda so the expression
    stays inside generated code.
    """
    a = _col(alleles)
    if no_call == "count":
        kept = F.array_remove(a, REF)
    elif no_call == "missing":
        kept = F.array_remove(F.array_remove(a, REF), NO_CALL)
    else:
        raise ValueError(f"no_call must be one of {NO_CALL_RULES}, got {no_call!r}")
    return F.size(kept).cast("double")


def count_of(alleles, code: str) -> Column:
    """How many entries of an allele list equal ``code`` (codegen-friendly)."""
    a = _col(alleles)
    return (F.size(a) - F.size(F.array_remove(a, code))).cast("long")


def variant_id(contig="contig", start="start_pos", end="end_pos") -> Column:
    """Text identity ``contig:start:end``; null when any part is null."""
    return F.concat(
        _col(contig), F.lit(":"), _col(start).cast("string"), F.lit(":"), _col(end).cast("string")
    )


def java_string_hash(text) -> Column:
    """Signed 32-bit ``h = 31*h + u`` over the UTF-16 code units of ``text``.

    This is the hash that saved variant lists store.  The running value is
    kept modulo 2**32 in a long, then read back as a signed integer.  The
    expression is null only when ``text`` is, so for a non-null identity the
    optimizer infers no null filter that it could push below a distinct.
    """
    t = _col(text)
    two32 = F.lit(1 << 32).cast("long")
    return F.aggregate(
        F.split(t, ""),
        F.lit(0).cast("long"),
        lambda acc, c: (acc * 31 + F.ascii(c).cast("long")).bitwiseAND(F.lit(0xFFFFFFFF).cast("long")),
        lambda h: F.when(h >= F.lit(1 << 31), h - two32).otherwise(h).cast("int"),
    )


def variant_hash(contig="contig", start="start_pos", end="end_pos") -> Column:
    """32-bit hash of the variant identity, as stored in saved variant lists."""
    return java_string_hash(variant_id(contig, start, end))


def alleles_from_gt(gt, alt_index) -> Column:
    """Map a GT value to allele codes for the row of the ``alt_index``-th ALT (1-based).

    GT is split on ``|`` or ``/``; token ``0`` is Ref, the row's own ALT
    index is Alt, ``.`` is NoCall and any other index is OtherAlt.  Nearly
    all calls are one of a few pairs, which are compared as they are; other
    calls are split and mapped, whatever the ploidy.
    """
    gt, alt_index = _col(gt), _col(alt_index)
    idx = alt_index.cast("string")
    tokens = F.transform(
        F.split(gt, "[|/]"),
        lambda t: F.when(t == "0", F.lit(REF))
        .when(t == idx, F.lit(ALT))
        .when(t == ".", F.lit(NO_CALL))
        .otherwise(F.lit(OTHER_ALT)),
    )
    pair = lambda first, second: F.array(F.lit(first), F.lit(second))
    usual = F.when(gt.isin("0|0", "0/0"), pair(REF, REF)).when(gt.isin(".|.", "./."), pair(NO_CALL, NO_CALL))
    for first, second, codes in (("0", "1", (REF, ALT)), ("1", "0", (ALT, REF)), ("1", "1", (ALT, ALT))):
        usual = usual.when(gt.isin(f"{first}|{second}", f"{first}/{second}") & (alt_index == 1), pair(*codes))
    return usual.otherwise(tokens)


def strip_ws(text) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def normalize_sample_id(text) -> Column:
    """Trim white space and upper-case a sample id; empty becomes null."""
    s = F.upper(strip_ws(text))
    return F.when(s == "", None).otherwise(s)


def try_cast(value, to: str) -> Column:
    """Cast that yields null instead of failing when the value does not parse."""
    return _col(value).try_cast(to)
