SELECT contig, start_pos, end_pos, count(DISTINCT alt) AS n_alts,
       list_sort(list_distinct(list(alt))) AS alts, count(*) AS n_rows
FROM genotypes GROUP BY contig, start_pos, end_pos HAVING count(DISTINCT alt) >= 2
