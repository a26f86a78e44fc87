"""Per-column statistics of a dataset's record tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.errors import TableNotFoundError, Refused
from threadloom.runtime import repartition_small_input
from threadloom.store.dataset import STATISTICS_TABLE, Dataset, Snapshot
from threadloom.store.layout import RECORD_TABLES


def analyze_dataset(dataset: Dataset, exact: bool = True) -> DataFrame:
    """Write the record tables' column statistics to the ``statistics`` table and return it.

    See ``compute_column_statistics``. ``is_exact`` is false when ``n_distinct`` is approximate.
    """
    txn = dataset.change()
    tables = {name: txn.read(name) for name in RECORD_TABLES if name in txn.tables}
    if not tables:
        raise TableNotFoundError(f"there are no record tables at {dataset.path}")
    statistics = compute_column_statistics(tables, exact).withColumn(
        "is_exact", F.lit(exact)
    )
    txn.replace(STATISTICS_TABLE, statistics.coalesce(1))
    txn.commit()
    return txn.read(STATISTICS_TABLE)


def register_in_catalog(dataset: Dataset, database: str) -> None:
    """Register the clustered record tables in a new catalog database, with optimizer statistics.

    They are created as external tables pointing at the current snapshot's files. A table that
    spans several folders gets one partition per folder, numbered in an added ``folder`` column.
    """
    spark = dataset.spark
    snapshot = dataset.snapshot()
    names = [
        name
        for name in RECORD_TABLES
        if name in snapshot.tables and snapshot.folders(name)
    ]
    if not all(snapshot.table(name).clustered for name in names):
        raise Refused("run optimize_layout first")
    spark.sql("CREATE DATABASE IDENTIFIER(:database)", {"database": database})
    for name in names:
        table = f"{database}.{name}"
        folders = snapshot.folders(name)
        if len(folders) == 1:
            spark.catalog.createTable(
                table, folders[0], "parquet", snapshot.read(name).schema
            )
        else:
            _register_folders(snapshot, name, table)
        spark.sql(
            "ANALYZE TABLE IDENTIFIER(:t) COMPUTE STATISTICS FOR ALL COLUMNS",
            {"t": table},
        )


def _register_folders(snapshot: Snapshot, name: str, table: str) -> None:
    def format_location(path: str) -> str:
        return "LOCATION '" + re.sub(r"['\\]", r"\\\g<0>", path) + "'"

    spark = snapshot.dataset.spark
    columns = snapshot.table(name).columns
    clauses = f"USING parquet PARTITIONED BY (folder) {format_location(snapshot.folders(name)[0])}"
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:t) ({columns}, folder int) {clauses}", {"t": table}
    )
    partition_specs = (
        f"PARTITION (folder = {i}) {format_location(p)}"
        for i, p in enumerate(snapshot.folders(name))
    )
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:t) ADD {' '.join(partition_specs)}", {"t": table}
    )


def compute_column_statistics(
    tables: Mapping[str, DataFrame], exact: bool = True
) -> DataFrame:
    """Compute row, null and distinct counts plus min and max for every column of ``tables``.

    Exact distinct counts need a second scan that shuffles every distinct value, with long strings
    replaced by their SHA-256 digests. With ``exact=False`` they are estimated to within about 1%.
    """
    summaries = reduce(
        DataFrame.union, (_summarize_columns(*table, exact) for table in tables.items())
    )
    if not exact:
        return summaries
    counts = reduce(
        DataFrame.union, (_count_distinct_values(*table) for table in tables.items())
    )
    return (
        summaries.join(counts, ["kind", "column_name"], "left")
        .withColumn("n_distinct", F.zeroifnull("count"))
        .drop("count")
    )


def _summarize_columns(kind: str, df: DataFrame, exact: bool) -> DataFrame:
    def build_stats_expr(name: str) -> str:
        sketch = f"hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL), 14)"
        return f"""struct(
            '{kind}' AS kind, '{name}' AS column_name,
            count(*) AS n_rows, count(*) - count(`{name}`) AS n_nulls,
            {"NULL" if exact else f"hll_sketch_estimate({sketch})"} AS n_distinct,
            string(min(`{name}`)) AS min_value, string(max(`{name}`)) AS max_value)"""

    stats_exprs = ", ".join(map(build_stats_expr, df.columns))
    return df.selectExpr(f"array({stats_exprs}) AS columns").select(F.inline("columns"))


def _count_distinct_values(kind: str, df: DataFrame) -> DataFrame:
    """Count distinct values per column, unpivoting so that all columns share one aggregation."""
    is_numeric = {
        name: dtype in ("bigint", "int", "boolean") for name, dtype in df.dtypes
    }

    def encode_column(name: str) -> str:
        as_binary = f"binary(string(`{name}`))"
        digest = (
            f"IF(length({as_binary}) < 32, {as_binary}, unhex(sha2({as_binary}, 256)))"
        )
        return f"{f'bigint(`{name}`)' if is_numeric[name] else digest} AS `{name}`"

    stack_args = ", ".join(
        (
            f"{index}, `{name}`, binary(NULL)"
            if numeric
            else f"{index}, bigint(NULL), `{name}`"
        )
        for index, (name, numeric) in enumerate(is_numeric.items())
    )
    names = ", ".join(f"'{name}'" for name in df.columns)
    return (
        repartition_small_input(
            df.selectExpr(*map(encode_column, df.columns)), *df.columns
        )
        .selectExpr(f"stack({len(df.columns)}, {stack_args}) AS (place, number, text)")
        .where("number IS NOT NULL OR text IS NOT NULL")
        .distinct()
        .groupBy("place")
        .count()
        .selectExpr(
            f"'{kind}' AS kind", f"array({names})[place] AS column_name", "count"
        )
    )
