"""Stock lookups by product name and date range."""
