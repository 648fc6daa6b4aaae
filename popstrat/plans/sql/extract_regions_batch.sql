SELECT r.region_id, g.sample_id, g.contig, g.start_pos, g.end_pos, g.alt, g.alleles
FROM regions_of_interest r
JOIN genotypes g
  ON (r.contig IS NULL OR g.contig = r.contig) AND g.start_pos >= r.start_pos AND g.end_pos <= r.end_pos
