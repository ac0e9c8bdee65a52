"""Data quality audits for dropped, missing and overcounted events."""
