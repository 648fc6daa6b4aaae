SELECT sample_id, contig, start_pos, end_pos, alt, alleles, CAST(len(list_filter(alleles, lambda a: a <> 'Ref')) AS DOUBLE) AS allele_dosage FROM genotypes
