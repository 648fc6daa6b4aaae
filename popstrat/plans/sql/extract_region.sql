SELECT sample_id, contig, start_pos, end_pos, variant_name, ref, alt, alleles, phased, dosage, genotype_quality FROM genotypes WHERE start_pos >= 30000 AND end_pos <= 730000
