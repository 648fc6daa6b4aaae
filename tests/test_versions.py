"""Stores that keep their versions, and stores laid out for lookups."""

import os

import pytest

from popstrat.plans import jobs
from popstrat.schemas import GENOTYPES
from popstrat.sources import lookup
from tests.compare import normalized


def rows(spark, calls):
    """Genotype rows of (sample, contig, start, alleles)."""
    return spark.createDataFrame([(s, c, at, at + 1, None, "A", "G", a, True, None, None) for s, c, at, a in calls], GENOTYPES)


def calls_of(df):
    return sorted((r.sample_id, r.contig, r.start_pos, tuple(r.alleles)) for r in df.collect())


def rows_scanned(df):
    """Rows that the scan of a finished query gave on."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_lookups_read_a_small_part(spark, data_root, scratch):
    source = jobs.genotypes(spark, f"{data_root}/sf0.01")
    path = f"{scratch}/store"
    lookup.write_lookup_store(source, path)
    total = source.count()
    sample = source.first().sample_id
    one = lookup.rows_of_sample(spark, path, sample)
    assert rows_scanned(one) < 0.15 * total
    assert normalized(one.collect()) == normalized(source.where(source.sample_id == sample).collect())
    assert lookup.rows_of_sample(spark, path, sample.lower()).count() == 0
    span = lookup.rows_in_range(spark, path, "6", 100_000, 200_000)
    inside = source.where("contig = '6' and start_pos >= 100000 and end_pos <= 200000")
    assert inside.count() > 0 and normalized(span.collect()) == normalized(inside.collect())
    assert rows_scanned(span) < 0.15 * total
