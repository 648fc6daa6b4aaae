SELECT r.region_id,
       count(DISTINCT CASE WHEN g.sample_id IS NOT NULL THEN g.contig || ':' || g.start_pos || ':' || g.end_pos END) AS n_variants,
       count(g.sample_id) AS n_rows,
       count(DISTINCT g.sample_id) AS n_samples
FROM regions_of_interest r
LEFT JOIN genotypes g
  ON (r.contig IS NULL OR g.contig = r.contig) AND g.start_pos >= r.start_pos AND g.end_pos <= r.end_pos
GROUP BY r.region_id
