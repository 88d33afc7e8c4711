"""Data ingestion from dumps, extracts and other databases."""
