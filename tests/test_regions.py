from popstrat.operators.summaries import region_rows, region_variant_counts
from popstrat.schemas import GENOTYPES, REGIONS_OF_INTEREST


def test_regions_across_bin_edges_any_contig_and_inverted(spark):
    def g(sample, contig, start, end):
        return (sample, contig, start, end, None, "A", "G", ["Ref", "Alt"], True, None, None)

    rows = [
        g("S1", "6", 999_995, 999_996),
        g("S1", "6", 999_999, 1_000_001),
        g("S2", "6", 1_000_005, 1_000_006),
        g("S2", "6", 1_000_019, 1_000_021),
        g("S1", "X", 999_995, 999_996),
    ]
    regions = [
        (1, "edge", "6", 999_990, 1_000_020),
        (2, "anywhere", None, 999_990, 999_997),
        (3, "inverted", "6", 1_000_020, 999_990),
        (4, "empty", "2", 0, 10),
    ]
    gdf = spark.createDataFrame(rows, GENOTYPES)
    rdf = spark.createDataFrame(regions, REGIONS_OF_INTEREST)
    tagged = sorted((r.region_id, r.contig, r.start_pos) for r in region_rows(gdf, rdf).collect())
    assert tagged == [
        (1, "6", 999_995),
        (1, "6", 999_999),
        (1, "6", 1_000_005),
        (2, "6", 999_995),
        (2, "X", 999_995),
    ]
    counts = {r.region_id: (r.n_variants, r.n_rows, r.n_samples) for r in region_variant_counts(gdf, rdf).collect()}
    assert counts == {1: (3, 3, 2), 2: (2, 2, 1), 3: (0, 0, 0), 4: (0, 0, 0)}
