WITH ids AS (
  SELECT DISTINCT contig, start_pos, end_pos, contig || ':' || start_pos || ':' || end_pos AS variant_id FROM genotypes
),
hashed AS (
  SELECT contig, start_pos, end_pos, variant_id, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER) AS variant_hash
  FROM (SELECT *, list_reduce(list_transform(string_split(variant_id, ''), lambda c: ord(c)::BIGINT),
                      lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) AS h FROM ids)
),
per_hash AS (
  SELECT variant_hash, count(*) AS n, min(contig) AS contig, min(start_pos) AS start_pos, min(end_pos) AS end_pos
  FROM hashed GROUP BY variant_hash
),
entries AS (SELECT DISTINCT model_id, list_name, variant_hash FROM saved_variant_lists)
SELECT e.model_id, e.list_name, e.variant_hash, coalesce(p.n, 0) AS n_matches,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 'stale' WHEN p.n = 1 THEN 'resolved' ELSE 'ambiguous' END AS status,
       CASE WHEN p.n = 1 THEN p.contig END AS contig,
       CASE WHEN p.n = 1 THEN p.start_pos END AS start_pos,
       CASE WHEN p.n = 1 THEN p.end_pos END AS end_pos
FROM entries e LEFT JOIN per_hash p USING (variant_hash)
