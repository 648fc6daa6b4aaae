WITH model_keys AS (
  SELECT DISTINCT contig, start_pos, end_pos FROM saved_centroids WHERE model_id = 'km2-kel-tab-v1'
),
width AS (SELECT count(*) AS width FROM model_keys),
per_key AS (
  SELECT g.sample_id, g.contig, g.start_pos, g.end_pos, count(*) AS n, min(CAST(len(list_filter(g.alleles, lambda a: a <> 'Ref')) AS DOUBLE)) AS dosage
  FROM genotypes g JOIN model_keys k USING (contig, start_pos, end_pos)
  GROUP BY g.sample_id, g.contig, g.start_pos, g.end_pos
),
per_sample AS (
  SELECT sample_id, sum(n) AS n_rows, count(*) AS n_variants FROM per_key GROUP BY sample_id
),
dist AS (
  SELECT k.sample_id, c.cluster, sum((k.dosage - c.value) * (k.dosage - c.value)) AS sq_distance
  FROM per_key k JOIN saved_centroids c
    ON c.model_id = 'km2-kel-tab-v1' AND c.contig = k.contig AND c.start_pos = k.start_pos AND c.end_pos = k.end_pos
  WHERE k.sample_id IN (SELECT sample_id FROM per_sample WHERE n_variants = (SELECT width FROM width)
                                                         AND n_rows = (SELECT width FROM width))
  GROUP BY k.sample_id, c.cluster
),
best AS (
  SELECT sample_id, cluster, sq_distance,
         row_number() OVER (PARTITION BY sample_id ORDER BY sq_distance, cluster) AS rk
  FROM dist
)
SELECT sample_id, cluster, sq_distance, rk = 1 AS nearest FROM best
