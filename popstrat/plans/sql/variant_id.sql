SELECT DISTINCT contig, start_pos, end_pos, contig || ':' || start_pos || ':' || end_pos AS variant_id FROM genotypes
