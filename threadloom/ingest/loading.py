"""Loaders that append dump records to a dataset's tables.

Each loader reads and parses its input once, writing records, bad lines and damaged archive
reports in the same pass. All precondition checks run before the first write.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.paths import COMMENTS, KINDS
from threadloom.ingest.records import REJECT_COLUMNS, validate_lines, parse_lines
from threadloom.plans.batches import (
    DEFAULT_BATCH_SIZE,
    LOAD_ORDER,
    assign_batch_numbers,
)
from threadloom.plans.ledger import file_states, mark_loaded
from threadloom.plans.selection import Names, parse_names, select_community_dumps
from threadloom.profiles import Profile, get_profile
from threadloom.runtime import Saved, iter_concurrent_results, run_concurrently
from threadloom.sources.dumps import (
    TEXT_LINE,
    CompressedDumps,
    Dumps,
    DumpsLike,
    as_dumps,
)
from threadloom.store.dataset import (
    DAMAGED_ARCHIVES_TABLE,
    FAILED_FILES_TABLE,
    HISTORY_TABLE,
    LEDGER_TABLE,
    QUARANTINE_TABLE,
    RAW_LEDGER_TABLE,
    Transaction,
    Dataset,
    WriteResult,
    schema_to_ddl,
)

log = logging.getLogger(__name__)

LINES = "lines"

# table_rows is the target table's row count immediately after the load.
HISTORY_COLUMNS = "run_no bigint, time timestamp, command string, table_name string, table_rows bigint"

# Batches are committed in order but written concurrently up to this limit, so that one large
# archive does not leave the rest of the cluster idle.
_MAX_IN_FLIGHT_BATCHES = 4


@dataclass(frozen=True)
class Load:
    """Result of a single load or batch for one record kind."""

    kind: str
    records: WriteResult
    n_bad_lines: int
    damaged: WriteResult

    @property
    def n_damaged_archives(self) -> int:
        return self.damaged.n_rows

    @property
    def n_rows(self) -> int:
        return self.records.n_rows


@dataclass(frozen=True)
class BatchedLoad:
    """Batched load result. Files found damaged in this run count as neither loaded nor skipped."""

    n_files_loaded: int
    n_files_skipped: int
    batches: list[Load]


def load_dumps(
    dataset: Dataset,
    dumps: DumpsLike,
    kind: str,
    profile: str | Profile = "full",
    arguments: Sequence[str] | None = None,
) -> Load:
    """Append all records in ``dumps`` to the table for ``kind``, creating it if needed.

    Records are not deduplicated: loading a file twice duplicates its rows. Raises if a file is
    missing or of the wrong kind, or if the table uses a different profile. Rows are committed
    atomically with their ledger entries and a ``history`` row that records ``arguments``
    (by default, this call's arguments).
    """
    profile = get_profile(profile, kind)
    source_dumps = as_dumps(dataset.spark, dumps)
    source_dumps.require(kind)
    txn = dataset.change()
    result = _append_dumps(txn, source_dumps, profile, source_dumps.files)
    append_history(txn, arguments or describe_load(dumps, profile), profile.table)
    txn.commit()
    return result


def load_communities(
    dataset: Dataset,
    base: DumpsLike,
    names: Names,
    kind: str,
    profile: str | Profile = "full",
    part: slice | str | None = None,
) -> Load:
    """Load the named communities' dumps, searching ``base`` recursively; ``*`` selects all.

    ``part`` (e.g. ``1::3``) selects a slice of the list, so that a long list can be sharded across
    several runs. Raises if a listed community has no dump file.
    """
    profile = get_profile(profile, kind)
    selected_dumps = select_community_dumps(
        as_dumps(dataset.spark, base), kind, names, part
    )
    arguments = [
        *describe_load(base, profile),
        "--communities",
        " ".join(parse_names(names)),
    ]
    if part is not None:
        arguments += ["--slice", str(part)]
    return load_dumps(dataset, selected_dumps, kind, profile, arguments)


def load_raw(dataset: Dataset, dumps: DumpsLike) -> list[Load]:
    """Append dumps of either kind to ``raw_submissions`` and ``raw_comments``, one row per line."""
    source_dumps = as_dumps(dataset.spark, dumps)
    source_dumps.require(*KINDS)
    txn, results = dataset.change(), []
    log.info("%d file(s) to load", source_dumps.count())
    for profile in (get_profile("raw", kind) for kind in KINDS):
        results.append(
            _append_dumps(
                txn, source_dumps.of_kind(profile.kind), profile, source_dumps.files
            )
        )
        append_history(txn, describe_load(dumps, profile), profile.table)
    txn.commit()
    return results


def load_in_batches(
    dataset: Dataset,
    dumps: DumpsLike,
    batch_size: int | Mapping[str, int] = DEFAULT_BATCH_SIZE,
    profile: str | Profile = "wide",
    kinds: Sequence[str] = LOAD_ORDER,
    before_commit: Callable[[Load], None] | None = None,
) -> BatchedLoad:
    """Incrementally load dumps that are not yet in the dataset's ledger, comments first.

    Each batch of files is committed atomically with its ledger entries, so an interrupted load is
    safe to rerun. ``batch_size`` can be set per kind. ``before_commit`` is called with each
    written batch and can raise to abort the load. A damaged archive gets no ledger entry and is
    retried once its size or modification time changes. A history row is recorded for each table
    that received rows.
    """
    requested_sizes = (
        batch_size
        if isinstance(batch_size, Mapping)
        else dict.fromkeys(KINDS, batch_size)
    )
    batch_sizes = {
        kind: requested_sizes.get(kind, DEFAULT_BATCH_SIZE) for kind in KINDS
    }
    if min(batch_sizes.values()) < 1:
        raise ValueError("a batch needs at least one file")
    source_dumps = pending = as_dumps(dataset.spark, dumps)
    pending.require(*kinds)
    txn = dataset.change()
    profiles = [get_profile(profile, kind) for kind in kinds]
    for kind_profile in profiles:
        txn.declare(kind_profile.table, kind_profile.ddl, kind_profile.name)
    ledger = _get_ledger_name(profiles[0])
    n_skipped = 0
    if ledger in txn.tables:
        failed_files = (
            txn.read(FAILED_FILES_TABLE) if FAILED_FILES_TABLE in txn.tables else None
        )
        file_status = Saved(
            mark_loaded(source_dumps.files, txn.read(ledger), failed_files),
            n=F.count_if("loaded"),
        )
        pending, n_skipped = (
            pending.only(file_status.rows.where("NOT loaded")),
            file_status.measured["n"],
        )
    log.info(
        "%d file(s) to load, %d skipped as already loaded", pending.count(), n_skipped
    )

    get_batch = _split_into_batches(pending, batch_sizes)
    results = []

    def write_batch(profile: Profile, batch_no: int) -> tuple[Transaction, Load]:
        batch = get_batch(profile.kind, batch_no)
        batch_txn = txn.blank()
        return batch_txn, _append_dumps(batch_txn, batch, profile, source_dumps.files)

    write_tasks = (
        partial(write_batch, kind_profile, index + 1)
        for kind_profile in profiles
        for index in range(
            math.ceil(pending.count(kind_profile.kind) / batch_sizes[kind_profile.kind])
        )
    )
    try:
        with closing(
            iter_concurrent_results(dataset.spark, write_tasks, _MAX_IN_FLIGHT_BATCHES)
        ) as batches:
            for batch_txn, result in batches:
                if before_commit:
                    before_commit(result)
                txn.absorb(batch_txn)
                txn.commit()
                results.append(result)
        txn.commit()
    finally:
        # Record history for interrupted runs too, since their earlier batches are committed.
        history_txn = dataset.change()
        loaded_kinds = {result.kind for result in results if result.n_rows}
        for kind_profile in profiles:
            if kind_profile.kind in loaded_kinds:
                append_history(
                    history_txn, describe_load(dumps, kind_profile), kind_profile.table
                )
        history_txn.commit()
    n_damaged = sum(result.n_damaged_archives for result in results)
    return BatchedLoad(pending.count() - n_damaged, n_skipped, results)


def store_lines(dataset: Dataset, archives: CompressedDumps) -> DataFrame:
    """Append the archives' ``text_lines`` to the ``lines`` table and return the appended rows.

    Each damaged archive and its failure reason is written to ``damaged_archives`` in the same pass.
    """
    target = f"IF(line_no IS NULL, '{DAMAGED_ARCHIVES_TABLE}', '{LINES}') AS target"
    routed = archives.lines().selectExpr(*TEXT_LINE, "fault AS reason", target)
    txn = dataset.change()
    txn.declare(LINES, schema_to_ddl(routed.drop("reason", "target").schema))
    txn.declare(
        DAMAGED_ARCHIVES_TABLE,
        schema_to_ddl(routed.schema, REJECT_COLUMNS[DAMAGED_ARCHIVES_TABLE]),
    )
    written = txn.append_routed(routed, [LINES, DAMAGED_ARCHIVES_TABLE])
    txn.commit()
    _warn_if_damaged(written[DAMAGED_ARCHIVES_TABLE])
    return written[LINES].read().drop("reason")


def quarantine_bad_lines(dataset: Dataset, lines: DataFrame) -> DataFrame:
    """Append invalid lines to the dataset's ``quarantine`` table and return the valid lines."""
    validated = validate_lines(lines)
    txn = dataset.change()
    bad_lines = validated.where("reason IS NOT NULL")
    txn.append(QUARANTINE_TABLE, bad_lines.select(*REJECT_COLUMNS[QUARANTINE_TABLE]))
    txn.commit()
    return validated.where("reason IS NULL").select(*lines.columns)


def append_lines(change: Transaction, lines: DataFrame, profile: Profile) -> Load:
    """Parse lines and append them within a transaction, which the caller must commit."""
    parsed = parse_lines(lines, profile)
    change.declare(profile.table, profile.ddl, profile.name)
    for name, columns in REJECT_COLUMNS.items():
        change.declare(name, schema_to_ddl(parsed.schema, columns))
    written = change.append_routed(parsed, [profile.table, *REJECT_COLUMNS])
    result = Load(
        profile.kind,
        written[profile.table],
        written[QUARANTINE_TABLE].n_rows,
        written[DAMAGED_ARCHIVES_TABLE],
    )
    log.info(
        "%s: %d row(s), %d bad line(s)",
        profile.table,
        result.n_rows,
        result.n_bad_lines,
    )
    _warn_if_damaged(result.damaged)
    return result


def append_to_ledger(change: Transaction, files: DataFrame, profile: Profile) -> None:
    change.append(
        _get_ledger_name(profile),
        files.selectExpr("file", "unix_timestamp() AS load_time"),
    )


def _append_dumps(
    change: Transaction, dumps: Dumps, profile: Profile, listing: DataFrame
) -> Load:
    """Append the dumps' rows, ledger entries for intact files and metadata for damaged files."""
    spark, lines = change.dataset.spark, dumps.lines()
    if not isinstance(dumps, CompressedDumps):
        # Uncompressed input has no archive errors, so the ledger can be written concurrently.
        write_ledger = partial(append_to_ledger, change, dumps.files, profile)
        return run_concurrently(
            spark, partial(append_lines, change, lines, profile), write_ledger
        )[0]
    result = append_lines(change, lines, profile)
    intact_files = dumps.files
    write_tasks = []
    if result.n_damaged_archives:
        damaged_files = result.damaged.read().select("file")
        intact_files = intact_files.join(damaged_files, "file", "left_anti")
        failed_files = file_states(listing).join(damaged_files, "file", "left_semi")
        write_tasks.append(partial(change.append, FAILED_FILES_TABLE, failed_files))
    run_concurrently(
        spark, partial(append_to_ledger, change, intact_files, profile), *write_tasks
    )
    return result


def _get_ledger_name(profile: Profile) -> str:
    """Return the name of the profile's ledger table.

    Raw tables have a separate ledger, so one dataset can load a file as both raw and typed.
    """
    return LEDGER_TABLE if profile.table in KINDS else RAW_LEDGER_TABLE


def _warn_if_damaged(damaged: WriteResult) -> None:
    if damaged.n_rows:
        message = "%d damaged archive(s) left out; see the table %s of %s"
        log.warning(
            message, damaged.n_rows, DAMAGED_ARCHIVES_TABLE, damaged.dataset.path
        )


def _split_into_batches(
    dumps: Dumps, sizes: Mapping[str, int]
) -> Callable[[str, int], Dumps]:
    max_batches = max(math.ceil(dumps.count(kind) / sizes[kind]) for kind in KINDS)
    if max_batches <= 1:
        return lambda kind, _: dumps.of_kind(kind)
    return dumps.in_batches(
        Saved(assign_batch_numbers(dumps.files, sizes, dumps.count())).rows, max_batches
    )


def append_history(change: Transaction, arguments: Sequence[str], table: str) -> None:
    run_no = change.count(HISTORY_TABLE) + 1 if HISTORY_TABLE in change.tables else 1
    command = json.dumps(list(arguments), separators=(",", ":"), ensure_ascii=False)
    entry = (run_no, datetime.now(UTC), command, table, change.count(table))
    change.append_row(HISTORY_TABLE, HISTORY_COLUMNS, entry)


def describe_load(dumps: DumpsLike, profile: Profile) -> list[str]:
    """Return the equivalent command-line arguments for a load."""
    sources = [dumps] if isinstance(dumps, (Dumps, str, PathLike)) else dumps
    arguments = [str(source) for source in sources]
    if profile.kind == COMMENTS:
        arguments.append("--comments")
    return (
        arguments if profile.name == "full" else [*arguments, "--profile", profile.name]
    )
