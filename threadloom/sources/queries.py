"""Predefined queries over the compressed dumps in a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadloom.ingest.loading import store_lines
from threadloom.sources.tables import read_archives
from threadloom.store.dataset import Dataset


def scan_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each intact archive, numbered from 0. Invalid UTF-8 lines are null.

    Damaged archives are logged and recorded alongside the lines with their failure reasons.
    """
    return store_lines(Dataset.scratch(spark), read_archives(spark, data_dir))


def archive_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive as ok, empty or damaged, with byte, line and encoding error counts."""
    return read_archives(spark, data_dir).integrity_report()
