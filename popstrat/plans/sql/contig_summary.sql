SELECT contig, count(DISTINCT start_pos || ':' || end_pos) AS n_variants, count(*) AS n_rows,
       count(DISTINCT sample_id) AS n_samples, min(start_pos) AS min_start, max(end_pos) AS max_end
FROM genotypes GROUP BY contig
