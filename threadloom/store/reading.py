"""Read a dataset's submissions and comments for the operators, or query it with read-only SQL."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import replace
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.errors import TableNotFoundError, ReadOnlyViolationError
from threadloom.functions.dates import register_strftime
from threadloom.functions.paths import COMMENTS, KINDS, SUBMISSIONS
from threadloom.profiles import ID_PREFIXES
from threadloom.runtime import rebind_to_session, clone_session
from threadloom.store.dataset import Dataset, Snapshot, TableMetadata

# Plan nodes that let a query run an external program or call arbitrary Java methods.
_UNSAFE_PLAN_NODES = ("ScriptTransformation", "CallMethodViaReflection", "TryReflect")


def open_forum(
    dataset: Dataset, since: Snapshot | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read submissions and comments from one snapshot, with ids that join to link_id and parent_id.

    Wide tables store unprefixed ids, so their prefixes are added here. If ``since`` is an earlier
    snapshot, only rows appended after it are read. This raises ``ValueError`` if that snapshot's
    rows have been rewritten.
    """
    snapshot = dataset.snapshot()
    if since is not None:
        for kind in since.tables.keys() & KINDS:
            snapshot.tables[kind] = _get_appended_since(
                snapshot.table(kind), since.table(kind)
            )
    return read_with_prefixed_id(snapshot, SUBMISSIONS), read_with_prefixed_id(
        snapshot, COMMENTS
    )


def read_with_prefixed_id(
    snapshot: Snapshot, kind: str, as_column: str = "id"
) -> DataFrame:
    """Read a record table, with the prefixed id in ``as_column``."""
    needs_prefix = snapshot.table(kind).profile == "wide"
    prefixed_id = (
        F.concat(F.lit(ID_PREFIXES[kind]), "id") if needs_prefix else F.col("id")
    )
    return snapshot.read(kind).withColumn(as_column, prefixed_id)


def run_sql(
    dataset: Dataset, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run one Spark SQL query over a dataset, exposing each table as a temp view of the same name.

    ``:name`` markers are bound from ``parameters``, whose values are never parsed as SQL. Any
    statement other than a single query raises ``ReadOnlyViolationError`` before execution. In
    addition to Spark's built-in functions, ``strftime`` is available for epoch seconds.
    """
    # Use a separate session so the temp views cannot outlive the query or shadow existing ones.
    spark = clone_session(dataset.spark, {})
    snapshot = dataset.snapshot()
    if not snapshot.version:
        raise TableNotFoundError(f"there is no dataset at {dataset.path}")
    query = query.rstrip("; \t\r\n")
    _require_query(spark, query)
    for name in snapshot.tables:
        rebind_to_session(snapshot.read(name), spark).createOrReplaceTempView(name)
    if "strftime" in query.lower():
        register_strftime(spark)
    result = spark.sql(query, args=dict(parameters or {}))
    plan = json.loads(result._jdf.queryExecution().analyzed().toJSON())
    if any(name.endswith(_UNSAFE_PLAN_NODES) for name in _iter_class_names(plan)):
        raise ReadOnlyViolationError("queries may not run scripts or call Java methods")
    return rebind_to_session(result, dataset.spark)


def _get_appended_since(table: TableMetadata, previous: TableMetadata) -> TableMetadata:
    old_folders = set(previous.folders)
    if not old_folders.issubset(table.folders):
        raise ValueError(
            "the table was rewritten, so its new rows cannot be told from the old"
        )
    return replace(
        table, folders=[folder for folder in table.folders if folder not in old_folders]
    )


def _require_query(spark: SparkSession, statement: str) -> None:
    """Use Spark's parser to reject non-query statements. Syntax errors propagate unchanged."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parseQuery(statement)
    except ParseException:
        parser.parsePlan(statement)
        raise ReadOnlyViolationError(
            "the dataset is open for reading, so only queries can be run"
        ) from None


def _iter_class_names(node: Any) -> Iterator[str]:
    if isinstance(node, dict):
        yield str(node.get("class"))
        node = list(node.values())
    if isinstance(node, list):
        for child in node:
            yield from _iter_class_names(child)
