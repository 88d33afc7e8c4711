"""Structured Streaming jobs that keep warehouse tables up to date and accept arbitrarily late data."""
