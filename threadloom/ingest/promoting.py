"""Build typed tables from raw tables, so columns can be backfilled without the original dumps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from threadloom.errors import TableNotFoundError
from threadloom.functions.paths import KINDS
from threadloom.ingest.loading import append_history
from threadloom.ingest.records import parse_lines
from threadloom.profiles import Field, get_profile
from threadloom.runtime import repartition_small_input
from threadloom.store.dataset import QUARANTINE_TABLE, Dataset

RAW_QUARANTINE = "raw_quarantine"


def promote_raw(
    raw: Dataset,
    destination: Dataset,
    profile: str = "full",
    extra_fields: Sequence[Field] = (),
) -> None:
    """Parse the raw tables and overwrite the destination's record tables in a single commit.

    The schema is the profile's columns plus ``extra_fields``. ``raw_quarantine`` is overwritten
    with the raw rows rejected for a missing id. The destination may be ``raw`` itself.
    """
    source, txn = raw.snapshot(), destination.change()
    kinds = [kind for kind in KINDS if f"raw_{kind}" in source.tables]
    if not kinds:
        raise TableNotFoundError(f"there are no raw tables at {raw.path}")
    staging_txn = txn.blank()
    staging_txn.declare(QUARANTINE_TABLE, "file string, line string, reason string")
    for kind in kinds:
        base_profile = get_profile(profile, kind)
        extended_profile = replace(
            base_profile, fields=[*base_profile.fields, *extra_fields]
        )
        # Raw rows store the dump name, but not its directory or the original line number.
        lines = repartition_small_input(source.read(f"raw_{kind}"), "body").selectExpr(
            f"sub || '_{kind}.zst' AS file", "0L AS line_no", "body AS line"
        )
        staging_txn.declare(kind, extended_profile.ddl, extended_profile.name)
        staging_txn.append_routed(
            parse_lines(lines, extended_profile), [kind, QUARANTINE_TABLE]
        )
    txn.tables[RAW_QUARANTINE] = staging_txn.table(QUARANTINE_TABLE)
    arguments = [
        "promote",
        raw.path,
        "--profile",
        profile,
        *(field.name for field in extra_fields),
    ]
    for kind in kinds:
        txn.tables[kind] = staging_txn.table(kind)
        append_history(txn, arguments, kind)
    txn.commit()
