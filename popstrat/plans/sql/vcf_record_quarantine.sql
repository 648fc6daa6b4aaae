WITH lines AS (
  SELECT DISTINCT delivery_id, file_name, line_no, regexp_replace(line, '\r+$', '') AS line FROM vcf_lines
),
headers AS (
  SELECT delivery_id, arg_min(len(string_split(line, chr(9))) - 9, line_no) AS n_names
  FROM lines WHERE starts_with(line, '#CHROM') GROUP BY delivery_id
),
records AS (
  SELECT l.delivery_id, l.file_name, l.line_no, string_split(l.line, chr(9)) AS f, h.n_names
  FROM lines l LEFT JOIN headers h USING (delivery_id)
  WHERE NOT starts_with(l.line, '#')
)
SELECT delivery_id, file_name, line_no,
       CASE WHEN n_names IS NULL THEN 'no_header'
            WHEN len(f) < 9 OR TRY_CAST(f[2] AS BIGINT) IS NULL OR TRY_CAST(f[2] AS BIGINT) <= 0 THEN 'bad_fields'
            WHEN len(f) - 9 < n_names THEN 'short_record'
            WHEN len(f) - 9 > n_names THEN 'extra_fields' END AS reason
FROM records
WHERE n_names IS NULL OR len(f) < 9 OR TRY_CAST(f[2] AS BIGINT) IS NULL OR TRY_CAST(f[2] AS BIGINT) <= 0
   OR len(f) - 9 <> n_names
