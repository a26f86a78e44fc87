"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import importlib
import inspect
import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from threadloom.sources.tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def discover_queries(*packages: str) -> dict[str, Callable]:
    """Return the built-in query functions in the given packages, keyed by name."""
    queries = {}
    for package in packages:
        module = importlib.import_module(f"threadloom.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            param_names = list(inspect.signature(function).parameters)
            if function.__module__ == module.__name__ and param_names == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return queries


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a built-in query, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def collect_rows(result: DataFrame | Iterable) -> list[tuple]:
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, ordered=False
):
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str | Path, ordered=False
):
    """Assert that the schema and rows match the output of ``sql`` in DuckDB on the same tables."""
    expected = connect(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result, expected.fetchall(), ordered)


def _same(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]
