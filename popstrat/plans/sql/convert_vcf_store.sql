WITH lines AS (
  SELECT DISTINCT delivery_id, file_name, line_no, regexp_replace(line, '\r+$', '') AS line, delivered_at
  FROM vcf_lines
),
per_delivery AS (
  SELECT file_name, delivery_id, max(delivered_at) AS last_at FROM vcf_lines GROUP BY file_name, delivery_id
),
latest AS (
  SELECT delivery_id FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY last_at DESC, delivery_id DESC) AS rk
    FROM per_delivery)
  WHERE rk = 1
),
headers AS (
  SELECT delivery_id, arg_min(string_split(line, chr(9))[10:], line_no) AS names
  FROM lines WHERE starts_with(line, '#CHROM') GROUP BY delivery_id
),
records AS (
  SELECT l.delivery_id, l.line_no, string_split(l.line, chr(9)) AS f, h.names
  FROM lines l JOIN headers h USING (delivery_id)
  WHERE NOT starts_with(l.line, '#') AND l.delivery_id IN (SELECT delivery_id FROM latest)
),
usable AS (
  SELECT * FROM records
  WHERE len(f) >= 9 AND TRY_CAST(f[2] AS BIGINT) > 0 AND len(f) - 9 = len(names)
),
sites AS (
  SELECT delivery_id, line_no, f[1] AS contig, CAST(f[2] AS BIGINT) - 1 AS start_pos,
         coalesce(TRY_CAST(nullif(regexp_extract(';' || f[8] || ';', ';END=([^;]*);', 1), '') AS BIGINT),
                  CAST(f[2] AS BIGINT) - 1 + length(f[4])) AS end_pos,
         CASE WHEN f[3] = '.' THEN NULL ELSE f[3] END AS variant_name, f[4] AS ref,
         string_split(f[5], ',') AS alts, string_split(f[9], ':') AS fmt, f[10:] AS samples, names
  FROM usable
),
per_alt AS (
  SELECT *, unnest(alts) AS alt, generate_subscripts(alts, 1) AS alt_index FROM sites
),
per_call AS (
  SELECT *, unnest(names) AS sample_id, unnest(samples) AS value FROM per_alt
),
fields AS (
  SELECT *, string_split(value, ':') AS vals FROM per_call
),
calls AS (
  SELECT *,
         CASE WHEN list_position(fmt, 'GT') > 0 THEN vals[list_position(fmt, 'GT')] END AS gt,
         CASE WHEN list_position(fmt, 'DS') > 0 THEN vals[list_position(fmt, 'DS')] END AS ds,
         CASE WHEN list_position(fmt, 'GQ') > 0 THEN vals[list_position(fmt, 'GQ')] END AS gq
  FROM fields
)
SELECT sample_id, contig, start_pos, end_pos, variant_name, ref, alt,
       coalesce(list_transform(regexp_split_to_array(gt, '[|/]'),
         lambda t: CASE WHEN t = '0' THEN 'Ref' WHEN t = CAST(alt_index AS VARCHAR) THEN 'Alt'
                        WHEN t = '.' THEN 'NoCall' ELSE 'OtherAlt' END), []) AS alleles,
       coalesce(strpos(gt, '|') > 0, false) AS phased,
       TRY_CAST(CASE WHEN ds = '.' THEN NULL ELSE ds END AS DOUBLE) AS dosage,
       TRY_CAST(CASE WHEN gq = '.' THEN NULL ELSE gq END AS INTEGER) AS genotype_quality
FROM calls
