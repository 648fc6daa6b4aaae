"""Structured Streaming jobs: VCF ingest and scoring requests."""
