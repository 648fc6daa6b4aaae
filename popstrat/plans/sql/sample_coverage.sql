WITH model_keys AS (
  SELECT DISTINCT contig, start_pos, end_pos FROM saved_centroids WHERE model_id = 'km2-kel-tab-v1'
),
width AS (SELECT count(*) AS width FROM model_keys),
per_key AS (
  SELECT g.sample_id, count(*) AS n FROM genotypes g JOIN model_keys k USING (contig, start_pos, end_pos)
  GROUP BY g.sample_id, g.contig, g.start_pos, g.end_pos
),
per_sample AS (SELECT sample_id, sum(n) AS n_rows, count(*) AS n_variants FROM per_key GROUP BY sample_id),
samples AS (SELECT DISTINCT sample_id FROM genotypes)
SELECT s.sample_id, coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_variants, 0) AS n_variants,
       (SELECT width FROM width) AS width,
       CASE WHEN coalesce(p.n_variants, 0) < (SELECT width FROM width) THEN 'missing_variants'
            WHEN coalesce(p.n_rows, 0) > (SELECT width FROM width) THEN 'duplicate_calls'
            ELSE 'ok' END AS status
FROM samples s LEFT JOIN per_sample p USING (sample_id)
