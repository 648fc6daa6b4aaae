"""Selection of independent variants against a plain pass over each contig."""

from fractions import Fraction

import numpy as np
import pytest

from popstrat.plans import linkage
from popstrat.schemas import GENOTYPES


def plain_selection(dosages, window, limit):
    """Selected KEYs; ``dosages`` maps each KEY to the known dosages by sample."""
    selected = []
    for key in sorted(dosages):
        for other in selected:
            if other[0] == key[0] and other[1] > key[1] - window:
                both = [(dosages[key][s], dosages[other][s]) for s in dosages[key].keys() & dosages[other].keys()]
                n, x, y = len(both), sum(a for a, _ in both), sum(b for _, b in both)
                together = n * sum(a * b for a, b in both) - x * y
                spread = (n * sum(a * a for a, _ in both) - x * x) * (n * sum(b * b for _, b in both) - y * y)
                if spread and Fraction(together**2, spread) > limit:
                    break
        else:
            selected.append(key)
    return set(selected)


@pytest.mark.parametrize("window", [10, 1000])
def test_selection_matches_a_plain_pass(spark, window):
    random = np.random.RandomState(8)
    samples = [f"s{i}" for i in range(12)]
    rows, dosages = [], {}
    for contig in ("1", "X"):
        haplotypes = random.randint(0, 2, (12, 2))
        for at in range(0, 120, 2):
            fresh = random.rand(12, 2) < 0.25  # neighbours are mostly inherited together
            haplotypes = np.where(fresh, random.randint(0, 2, (12, 2)), haplotypes)
            for s, pair in zip(samples, haplotypes):
                if random.rand() < 0.08:
                    continue
                alleles = [["Ref", "Alt"][a] for a in pair]
                if random.rand() < 0.05:
                    alleles[0] = "NoCall"
                times = 2 if random.rand() < 0.05 else 1
                rows += [(s, contig, at, at + 1, None, "A", "G", alleles, True, None, None)] * times
                if times == 1 and "NoCall" not in alleles:
                    dosages.setdefault((contig, at, at + 1), {})[s] = int(pair.sum())
    got = linkage.independent_variants(spark.createDataFrame(rows, GENOTYPES), window).collect()
    assert len(got) == len(dosages)
    assert {tuple(r)[:3] for r in got if r.selected} == plain_selection(dosages, window, Fraction(1, 5))
    assert 2 < sum(r.selected for r in got) < len(got)


def test_no_rows_give_no_variants(spark):
    assert linkage.independent_variants(spark.createDataFrame([], GENOTYPES)).collect() == []
