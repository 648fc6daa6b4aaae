WITH n AS (SELECT count(DISTINCT sample_id) AS n FROM genotypes)
SELECT contig, start_pos, end_pos, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples,
       (SELECT n FROM n) - count(DISTINCT sample_id) AS n_absent,
       sum(CASE WHEN list_contains(alleles, 'NoCall') THEN 1 ELSE 0 END) AS n_no_call,
       ((SELECT n FROM n) - count(DISTINCT sample_id)) / (SELECT n FROM n) AS absent_fraction
FROM genotypes GROUP BY contig, start_pos, end_pos
