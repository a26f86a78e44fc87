"""Undoing double loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.operators.skew import lookup_join
from threadloom.runtime import Saved
from threadloom.store.dataset import Dataset


def deduplicate_table(dataset: Dataset, kind: str) -> DataFrame:
    """Rewrite a table so that rows equal in every column come once.

    Rows that share an id but differ anywhere all stay. Returns the repaired rows with
    ``n_copies``, how often each came, and ``n_versions``, how many remain with its id.
    """
    change = dataset.change()
    rows = change.read(kind)
    # n_copies goes into the files beside the table's columns, so the texts are shuffled only once.
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("n_copies"))
    repaired = change.rewrite(kind, counted).read()
    change.commit()
    versions = repaired.groupBy("id").agg(F.count("*").alias("n_versions"))
    # Once saved, the few conflicts have a known size, so they can be joined without a shuffle.
    conflicts = Saved(versions.where("n_versions > 1")).rows
    return lookup_join(repaired, conflicts, "id", "left").select(
        *repaired.columns, F.coalesce("n_versions", F.lit(1)).alias("n_versions")
    )
