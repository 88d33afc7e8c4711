"""Sampling, sketches and similarity search."""
