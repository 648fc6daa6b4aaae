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
cohort AS (
  SELECT g.* FROM genotypes g
  WHERE g.sample_id IN (SELECT sample_id FROM panel WHERE population IN ('KEL', 'TAB'))
),
key_stats AS (
  SELECT contig, start_pos, end_pos, count(*) AS n_calls, count(DISTINCT sample_id) AS n_samples_with_calls,
         (SELECT count(DISTINCT sample_id) FROM cohort) AS n_cohort_samples
  FROM cohort GROUP BY contig, start_pos, end_pos
)
SELECT c.sample_id, c.contig, c.start_pos, c.end_pos, c.variant_name, c.ref, c.alt, c.alleles, c.phased, c.dosage, c.genotype_quality FROM cohort c
JOIN key_stats k USING (contig, start_pos, end_pos)
WHERE k.n_calls = k.n_cohort_samples AND k.n_samples_with_calls = k.n_cohort_samples
