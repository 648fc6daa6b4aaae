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
)
SELECT s.sample_id, p.population FROM (SELECT DISTINCT sample_id FROM genotypes) s LEFT JOIN panel p USING (sample_id)
