"""Readers and writers for input tables, text formats, databases and the warehouse directory."""
