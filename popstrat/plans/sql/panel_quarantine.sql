WITH panel_fields AS (
  SELECT file_name, line_no,
         list_filter(
           list_transform(
             CASE WHEN strpos(regexp_replace(line, '\r+$', ''), chr(9)) > 0
                  THEN string_split(regexp_replace(line, '\r+$', ''), chr(9))
                  ELSE regexp_split_to_array(regexp_replace(line, '\r+$', ''), ' +') END,
             lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))),
           lambda x: x <> '') AS fields
  FROM panel_lines
),
panel AS (
  SELECT fields[1] AS sample_id, min(fields[2]) AS population, min(fields[3]) AS super_population
  FROM panel_fields
  WHERE file_name = 'cohort_all.panel' AND len(fields) >= 2
  GROUP BY fields[1]
),
parsed AS (
  SELECT file_name, line_no, fields, fields[1] AS sample_id, fields[2] AS population,
         fields[1] || chr(1) || coalesce(fields[2], '') || chr(1) || coalesce(fields[3], '') || chr(1) ||
         array_to_string(list_transform(fields[4:], lambda p: regexp_replace(p, ',$', '')), chr(2)) AS row_text
  FROM panel_fields
),
conflicts AS (
  SELECT file_name, sample_id FROM parsed WHERE len(fields) >= 2
  GROUP BY file_name, sample_id HAVING count(DISTINCT population) > 1
),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY file_name, row_text ORDER BY line_no) AS occurrence,
         EXISTS (SELECT 1 FROM conflicts c WHERE c.file_name = p.file_name AND c.sample_id = p.sample_id) AS is_conflict
  FROM parsed p WHERE len(fields) >= 2
)
SELECT file_name, line_no,
       CASE WHEN is_conflict THEN 'conflict' WHEN occurrence > 1 THEN 'repeat' END AS reason
FROM ranked WHERE is_conflict OR occurrence > 1
UNION ALL
SELECT file_name, line_no, CASE WHEN len(fields) = 0 THEN 'blank' ELSE 'too_few_fields' END
FROM parsed WHERE len(fields) < 2
