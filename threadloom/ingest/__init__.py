"""Dump ingestion: parsing, loading, dataset builds, release merges and reporting."""
