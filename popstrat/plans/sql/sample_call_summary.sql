WITH v AS (SELECT count(*) AS n FROM (SELECT DISTINCT contig, start_pos, end_pos FROM genotypes))
SELECT sample_id, count(*) AS n_rows,
       count(DISTINCT contig || ':' || start_pos || ':' || end_pos) AS n_variants,
       sum(CASE WHEN list_contains(alleles, 'NoCall') THEN 1 ELSE 0 END) AS n_no_call,
       sum(CASE WHEN len(list_filter(alleles, lambda a: a <> 'Ref')) = 0 THEN 1 ELSE 0 END) AS n_hom_ref,
       sum(CASE WHEN list_contains(alleles, 'Alt') THEN 1 ELSE 0 END) AS n_with_alt,
       (SELECT n FROM v) - count(DISTINCT contig || ':' || start_pos || ':' || end_pos) AS missing_variants
FROM genotypes GROUP BY sample_id
