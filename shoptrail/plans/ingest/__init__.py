"""Ingestion jobs: publishing, decoding, enrichment and lookup table loading."""
