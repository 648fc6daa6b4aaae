SELECT sample_id, contig, start_pos, end_pos, variant_name, ref, alt, alleles, phased, dosage, genotype_quality FROM genotypes g
WHERE EXISTS (SELECT 1 FROM saved_centroids c WHERE c.model_id = 'km2-kel-tab-v1'
              AND c.contig = g.contig AND c.start_pos = g.start_pos AND c.end_pos = g.end_pos)
