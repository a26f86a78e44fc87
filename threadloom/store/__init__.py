"""Parquet datasets with atomic multi-table commits, and the jobs that maintain them."""
