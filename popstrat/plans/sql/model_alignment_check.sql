WITH n AS (SELECT count(DISTINCT sample_id) AS n FROM genotypes),
model AS (
  SELECT model_id, count(DISTINCT cluster) AS n_clusters,
         count(DISTINCT contig || ':' || start_pos || ':' || end_pos) AS n_features,
         count(DISTINCT cluster || '/' || contig || ':' || start_pos || ':' || end_pos) AS n_cells
  FROM saved_centroids GROUP BY model_id
),
fi AS (
  SELECT model_id, max(nk) AS max_keys FROM (
    SELECT model_id, feature_index, count(DISTINCT contig || ':' || start_pos || ':' || end_pos) AS nk
    FROM saved_centroids GROUP BY model_id, feature_index) GROUP BY model_id
),
keys AS (SELECT DISTINCT model_id, contig, start_pos, end_pos FROM saved_centroids),
per_key AS (
  SELECT contig, start_pos, end_pos, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples,
         count(DISTINCT alt) AS n_alts
  FROM genotypes GROUP BY contig, start_pos, end_pos
),
store AS (
  SELECT k.model_id, count(p.n_rows) AS n_in_store,
         sum(CASE WHEN p.n_rows = (SELECT n FROM n) AND p.n_samples = (SELECT n FROM n) THEN 1 ELSE 0 END) AS n_complete,
         sum(CASE WHEN p.n_alts >= 2 THEN 1 ELSE 0 END) AS n_multiallelic
  FROM keys k LEFT JOIN per_key p USING (contig, start_pos, end_pos) GROUP BY k.model_id
)
SELECT m.model_id, m.n_clusters, m.n_features,
       (m.n_cells = m.n_clusters * m.n_features AND fi.max_keys = 1) AS consistent,
       s.n_in_store, coalesce(s.n_complete, 0) AS n_complete, coalesce(s.n_multiallelic, 0) AS n_multiallelic
FROM model m JOIN fi USING (model_id) JOIN store s USING (model_id)
