"""Candidate pools: specs, daily population and sampling without replacement."""
