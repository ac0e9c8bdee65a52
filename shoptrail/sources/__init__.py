"""Readers and writers for input tables, message topics and job-managed Parquet tables."""
