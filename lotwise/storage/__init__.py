"""Checkpoints, scratch folders and versioned Parquet tables with atomic commits."""
