"""Tallyhouse: Spark jobs for a retail chain's data warehouse."""
