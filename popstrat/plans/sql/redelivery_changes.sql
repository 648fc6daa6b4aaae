-- Calls of each sample that stayed, changed, came or went between two deliveries of a file.
WITH lines AS (
  SELECT delivery_id, any_value(file_name) AS file_name, line_no, max(delivered_at) AS delivered_at,
         string_split(rtrim(any_value(line), chr(13)), chr(9)) AS f
  FROM vcf_lines GROUP BY delivery_id, line_no
),
deliveries AS (SELECT file_name, delivery_id, max(delivered_at) AS landed FROM lines GROUP BY ALL),
pairs AS (
  SELECT * FROM (
    SELECT file_name, lag(delivery_id) OVER (PARTITION BY file_name ORDER BY landed, delivery_id) AS old_delivery_id,
           delivery_id AS new_delivery_id FROM deliveries)
  WHERE old_delivery_id IS NOT NULL
),
headers AS (SELECT delivery_id, f[10:] AS names FROM lines WHERE f[1] = '#CHROM'),
records AS (
  SELECT l.delivery_id, l.f, h.names FROM lines l JOIN headers h USING (delivery_id)
  WHERE l.f[1] NOT LIKE '#%' AND len(l.f) = 9 + len(h.names)
  QUALIFY row_number() OVER (PARTITION BY l.delivery_id, l.f[1], l.f[2], l.f[4], l.f[5] ORDER BY l.line_no) = 1
),
calls AS (
  SELECT delivery_id, f[1:2] || f[4:5] AS record, names[i] AS sample_id,
         string_split(f[9 + i], ':')[list_position(string_split(f[9], ':'), 'GT')] AS gt
  FROM records, LATERAL unnest(range(1, len(names) + 1)) AS t(i)
),
named AS (
  SELECT DISTINCT p.*, unnest(h.names) AS sample_id
  FROM pairs p JOIN headers h ON h.delivery_id IN (p.old_delivery_id, p.new_delivery_id)
),
both_calls AS (
  SELECT p.new_delivery_id, record, sample_id,
         max(gt) FILTER (c.delivery_id = p.old_delivery_id) AS old_gt, max(gt) FILTER (c.delivery_id = p.new_delivery_id) AS new_gt
  FROM pairs p JOIN calls c ON c.delivery_id IN (p.old_delivery_id, p.new_delivery_id) GROUP BY ALL
)
SELECT n.file_name, n.old_delivery_id, n.new_delivery_id, n.sample_id,
       count(*) FILTER (old_gt = new_gt) AS n_same, count(*) FILTER (old_gt <> new_gt) AS n_changed,
       count(*) FILTER (old_gt IS NULL AND new_gt IS NOT NULL) AS n_added,
       count(*) FILTER (old_gt IS NOT NULL AND new_gt IS NULL) AS n_removed
FROM named n LEFT JOIN both_calls b USING (new_delivery_id, sample_id)
GROUP BY ALL
