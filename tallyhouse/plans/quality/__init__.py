"""Data quality checks for keys, referential integrity and product names."""
