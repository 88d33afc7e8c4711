"""The append-only log of sampling settings."""
