"""popstrat: population stratification over genotype tables, on Spark.

The package turns VCF text deliveries and sample panels into a Parquet
genotype store, selects cohorts and genomic regions, drops incompletely
genotyped variants, clusters samples on their allele dosages with k-means,
scores new samples against saved models and compares clusters with known
populations.  Everything is expressed with DataFrames and built-in Spark SQL
functions so that Catalyst plans the work and it scales with the cluster.

Layout:

* ``functions``  column expressions (dosage, variant identity and hash, ...)
* ``sources``    panel text, VCF text and the Parquet genotype store
* ``operators``  cohort selection, variant completeness, vectors, summaries
* ``plans``      k-means, model artifacts, scoring, reports and end-to-end jobs
* ``streaming``  Structured Streaming ingest of VCF deliveries and scoring
"""

__version__ = "0.1.0"
