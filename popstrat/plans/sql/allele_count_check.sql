WITH lines AS (
  SELECT DISTINCT delivery_id, file_name, line_no, regexp_replace(line, '\r+$', '') AS line, delivered_at
  FROM vcf_lines
),
headers AS (
  SELECT delivery_id, arg_min(string_split(line, chr(9))[10:], line_no) AS names
  FROM lines WHERE starts_with(line, '#CHROM') GROUP BY delivery_id
),
usable AS (
  SELECT l.delivery_id, l.line_no, string_split(l.line, chr(9)) AS f
  FROM lines l JOIN headers h USING (delivery_id)
  WHERE NOT starts_with(l.line, '#')
    AND len(string_split(l.line, chr(9))) >= 9
    AND TRY_CAST(string_split(l.line, chr(9))[2] AS BIGINT) > 0
    AND len(string_split(l.line, chr(9))) - 9 = len(h.names)
),
sites AS (
  SELECT delivery_id, line_no, string_split(f[5], ',') AS alts, list_position(string_split(f[9], ':'), 'GT') AS gt_pos,
         f[10:] AS samples,
         string_split(regexp_extract(';' || f[8] || ';', ';AC=([^;]*);', 1), ',') AS ac
  FROM usable
),
tokens AS (
  SELECT delivery_id, line_no, alts, ac,
         flatten(list_transform(samples, lambda v: regexp_split_to_array(
           coalesce(CASE WHEN gt_pos > 0 THEN string_split(v, ':')[gt_pos] END, ''), '[|/]'))) AS toks
  FROM sites
),
per_alt AS (
  SELECT delivery_id, line_no, ac, toks, unnest(generate_series(1, len(alts))) AS i FROM tokens
),
checked AS (
  SELECT delivery_id, line_no, CAST(i AS INTEGER) AS alt_index,
         TRY_CAST(ac[i] AS INTEGER) AS reported,
         CAST(len(list_filter(toks, lambda t: t = CAST(i AS VARCHAR))) AS INTEGER) AS computed
  FROM per_alt
)
SELECT delivery_id, line_no, alt_index, reported, computed FROM checked
WHERE reported IS NULL OR reported <> computed
