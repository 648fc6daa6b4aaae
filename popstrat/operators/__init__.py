"""Table operators over genotype rows: cohorts, variant completeness,
feature vectors, summaries and quality checks."""
