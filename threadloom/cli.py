"""Command-line interface. Run with ``python -m threadloom COMMAND ...`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from threadloom.errors import Refused
from threadloom.functions.paths import COMMENTS, SUBMISSIONS
from threadloom.ingest import building, loading, releases, reports
from threadloom.plans.batches import DEFAULT_BATCH_SIZE
from threadloom.plans.selection import ALL_COMMUNITIES
from threadloom.profiles import PROFILE_NAMES
from threadloom.runtime import Saved, build_session, release_scratch
from threadloom.sources.dumps import DumpFiles
from threadloom.store.dataset import Dataset
from threadloom.store.directory import build_key_index, lookup_by_key
from threadloom.store.layout import LOOKUP_KEYS, optimize_layout
from threadloom.store.reading import run_sql
from threadloom.store.repair import deduplicate_table
from threadloom.store.statistics import analyze_dataset
from threadloom.streaming.watching import ingest_new_files

Options = argparse.Namespace

# Argument definitions for all subcommands, keyed by argument name.
_ARGUMENTS = {
    "dataset": {"help": "the dataset's folder"},
    "dumps": {"nargs": "+", "help": "dump files, folders or quoted globs"},
    "folder": {"help": "the folder that dumps arrive in"},
    "query": {"help": "a Spark SQL query, with :name for parameters"},
    "key": {"choices": LOOKUP_KEYS, "help": "the column to search"},
    "value": {"help": "the value to look for"},
    "--keys": {
        "action": "store_true",
        "help": "also record where each author and id occurs",
    },
    "--comments": {
        "dest": "kind",
        "action": "store_const",
        "const": COMMENTS,
        "default": SUBMISSIONS,
        "help": "work on comments instead of submissions",
    },
    "--profile": {
        "choices": PROFILE_NAMES,
        "help": "the columns to keep (default: %(default)s)",
    },
    "--communities": {
        "metavar": "NAMES",
        "help": "only these; @FILE reads the names from a file",
    },
    "--slice": {
        "metavar": "START:STOP:STEP",
        "help": "take only this part of the list",
    },
    "--batch-size": {
        "type": int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "files per commit",
    },
    "--checkpoint": {
        "required": True,
        "help": "a shared folder for the job's working files",
    },
    "--every": {
        "type": float,
        "metavar": "SECONDS",
        "help": "keep looking, with this pause",
    },
    "--exact": {"action": "store_true", "help": "count distinct values exactly"},
    "--lines": {
        "action": "store_true",
        "help": "also parse the lines and count the bad ones",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME[:json]=VALUE",
        "help": "a parameter; it is text unless :json asks for a number, a flag or null",
    },
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting, such as spark.master=local[4]",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
}


def load(spark: SparkSession, options: Options) -> None:
    """Append dumps of one kind to a table."""
    dataset = Dataset(spark, options.dataset)
    if options.communities or options.slice:
        result = loading.load_communities(
            dataset,
            options.dumps,
            _read_names(options),
            options.kind,
            options.profile,
            options.slice,
        )
    else:
        result = loading.load_dumps(
            dataset, options.dumps, options.kind, options.profile
        )
    print(f"{result.n_rows} rows loaded")
    print(
        f"set aside: {result.n_bad_lines} bad lines, {result.n_damaged_archives} damaged archives"
    )


def sync(spark: SparkSession, options: Options) -> None:
    """Incrementally load new submission and comment dumps in resumable batches."""
    dataset = Dataset(spark, options.dataset)
    result = loading.load_in_batches(
        dataset, options.dumps, options.batch_size, options.profile
    )
    print(f"{result.n_files_loaded} files loaded, {result.n_files_skipped} skipped")


def build(spark: SparkSession, options: Options) -> None:
    """Build a full dataset, replacing the existing one only if the build succeeds."""
    dataset = Dataset(spark, options.dataset)
    if _read_names(options) == ALL_COMMUNITIES:
        building.build_dataset(
            dataset, options.dumps, options.profile, options.batch_size
        )
    else:
        building.build_study_dataset(
            dataset, options.dumps, _read_names(options), options.profile
        )


def watch(spark: SparkSession, options: Options) -> None:
    """Ingest each new dump in a folder exactly once."""
    dataset = Dataset(spark, options.dataset)
    ingest_args = (
        options.folder,
        dataset,
        options.kind,
        options.checkpoint,
        options.profile,
    )
    print(
        f"{ingest_new_files(*ingest_args, options.batch_size, options.every)} files loaded"
    )


def upsert(spark: SparkSession, options: Options) -> None:
    """Upsert a newer release into a table: replace recrawled records and insert new ones."""
    dataset = Dataset(spark, options.dataset)
    releases.upsert_release(dataset, options.dumps, options.kind, options.profile)


def repair(spark: SparkSession, options: Options) -> None:
    """Remove duplicate rows left in a table by repeated loads."""
    dataset = Dataset(spark, options.dataset)
    n_rows_before = dataset.snapshot().count(options.kind)
    deduplicate_table(dataset, options.kind)
    print(
        f"{n_rows_before - dataset.snapshot().count(options.kind)} repeated rows dropped"
    )


def index(spark: SparkSession, options: Options) -> None:
    """Optimize a dataset's table layout for lookups and collect table statistics."""
    dataset = Dataset(spark, options.dataset)
    optimize_layout(dataset)
    if options.keys:
        build_key_index(dataset)
    analyze_dataset(dataset, options.exact).show(options.rows)


def sql(spark: SparkSession, options: Options) -> None:
    """Run a read-only query over a dataset's tables."""
    parameters = {}
    for name, _, value in (setting.partition("=") for setting in options.set):
        is_json = name.endswith(":json")
        parameters[name.removesuffix(":json")] = json.loads(value) if is_json else value
    _write_or_show(
        run_sql(Dataset(spark, options.dataset), options.query, parameters), options
    )


def find(spark: SparkSession, options: Options) -> None:
    """Look up rows by author, id, thread or parent."""
    dataset = Dataset(spark, options.dataset)
    _write_or_show(
        lookup_by_key(dataset, options.kind, options.key, options.value), options
    )


def status(spark: SparkSession, options: Options) -> None:
    """List a dataset's tables and unused folders."""
    dataset = Dataset(spark, options.dataset)
    snapshot = dataset.snapshot()
    print(f"version {snapshot.version}")
    for name, table in snapshot.tables.items():
        print(f"{name}: {snapshot.count(name)} rows in {len(table.folders)} folder(s)")
        print(f"    {table.columns}")
    for folder in dataset.unused_folders():
        print(f"unused: {folder}")


def check(spark: SparkSession, options: Options) -> int:
    """Validate dumps before loading. Exit with status 1 if any dump is corrupt."""
    dumps = DumpFiles.find(spark, *options.dumps)
    integrity_df = Saved(dumps.integrity_report()).rows
    integrity_df.groupBy("status").count().show()
    integrity_df.where("status = 'damaged' OR n_bad_utf8 > 0").show(
        options.rows, truncate=False
    )
    if options.lines:
        ingest_report_df = reports.ingest_report(dumps).orderBy(
            "n_bad", "n_lines", ascending=False
        )
        ingest_report_df.show(options.rows, truncate=False)
    return int(not integrity_df.where("status = 'damaged'").isEmpty())


_COMMANDS: dict[Callable, str] = {
    check: "dumps --lines --rows",
    load: "dataset dumps --comments --profile --communities --slice",
    sync: "dataset dumps --profile --batch-size",
    build: "dataset dumps --profile --communities --batch-size",
    watch: "dataset folder --checkpoint --comments --profile --batch-size --every",
    upsert: "dataset dumps --comments --profile",
    repair: "dataset --comments",
    index: "dataset --keys --exact --rows",
    find: "dataset key value --comments --output --rows",
    sql: "dataset query --set --output --rows",
    status: "dataset",
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="threadloom", description="Load and query forum archives."
    )
    subparsers = parser.add_subparsers(required=True)
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            run=handler, profile="wide" if handler is sync else "full"
        )
        for name in [*arg_names.split(), "--conf"]:
            subparser.add_argument(name, **_ARGUMENTS[name])
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("threadloom").setLevel(logging.INFO)
    existing_session = SparkSession.getActiveSession()
    spark = existing_session or build_session(
        settings=dict(pair.split("=", 1) for pair in options.conf)
    )
    try:
        return options.run(spark, options) or 0
    except Refused as error:
        print(f"refused: {error}", file=sys.stderr)
        return 2
    finally:
        if not existing_session:
            release_scratch()


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _read_names(options: Options) -> str:
    names = options.communities or ALL_COMMUNITIES
    return (
        Path(names[1:]).read_text(encoding="utf-8") if names.startswith("@") else names
    )
