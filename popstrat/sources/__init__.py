"""Inputs and stores: panel text, VCF text and the Parquet genotype store."""
