WITH per_delivery AS (
  SELECT file_name, delivery_id, max(delivered_at) AS delivered_at, count(DISTINCT line_no) AS n_lines,
         bool_or(starts_with(line, '#CHROM')) AS has_header
  FROM vcf_lines GROUP BY file_name, delivery_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) AS rk,
         count(*) OVER (PARTITION BY file_name) AS n_deliveries
  FROM per_delivery
)
SELECT file_name, delivery_id AS latest_delivery_id, delivered_at, n_deliveries, n_lines, has_header
FROM ranked WHERE rk = 1
