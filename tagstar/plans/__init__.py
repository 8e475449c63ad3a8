"""Whole pipelines: the daily full reload and the daily incremental load."""
