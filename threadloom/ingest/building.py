"""Build a complete dataset from dumps and publish it only if every step succeeds."""

from __future__ import annotations

import logging
from collections.abc import Callable

from threadloom.errors import MissingDump
from threadloom.functions.paths import KINDS
from threadloom.ingest.loading import describe_load, load_dumps, load_in_batches
from threadloom.plans.batches import DEFAULT_BATCH_SIZE
from threadloom.plans.selection import Names, find_missing_dumps, filter_by_communities
from threadloom.profiles import get_profile
from threadloom.sources.dumps import DumpsLike, as_dumps
from threadloom.store.dataset import Dataset
from threadloom.store.layout import optimize_layout
from threadloom.store.statistics import analyze_dataset

log = logging.getLogger(__name__)

Audit = Callable[[Dataset], None]


def build_dataset(
    dataset: Dataset,
    dumps: DumpsLike,
    profile: str = "full",
    batch_size: int = DEFAULT_BATCH_SIZE,
    audit: Audit | None = None,
) -> None:
    """Load submission and comment dumps, optimize the layout, collect statistics and publish.

    The build runs in a new staging dataset, and both published tables are replaced in one atomic
    commit. Until then readers see the previous version, and a failed build leaves it unchanged.
    ``audit`` can validate the finished staging dataset and raise to prevent publishing.
    The wide profile is loaded in batches of ``batch_size`` files. Every build writes a ledger, so
    ``load_in_batches`` can update the dataset incrementally later.
    """
    source_dumps = as_dumps(dataset.spark, dumps)
    source_dumps.require(*KINDS)
    if dataset.version() and not source_dumps.count():
        raise MissingDump(f"without any dumps, a rebuild would empty {dataset.path}")
    staged = dataset.staging()
    if profile == "wide":
        load_in_batches(staged, source_dumps, batch_size)
    else:
        for kind in KINDS:
            arguments = describe_load(dumps, get_profile(profile, kind))
            load_dumps(staged, source_dumps.of_kind(kind), kind, profile, arguments)
    optimize_layout(staged)
    analyze_dataset(staged, exact=False)
    if audit:
        audit(staged)
    dataset.publish(staged)


def build_study_dataset(
    dataset: Dataset,
    base: DumpsLike,
    names: Names,
    profile: str = "full",
    audit: Audit | None = None,
) -> list[tuple[str, str]]:
    """Build a dataset for the named communities, searching ``base`` recursively for their dumps.

    Missing dumps do not fail the build. They are logged before it starts and returned
    as (name, kind) pairs.
    """
    dumps = as_dumps(dataset.spark, base)
    missing = find_missing_dumps(dumps, names)
    for name, kind in missing:
        log.warning("%s has no %s dump and is left out", name, kind)
    build_dataset(dataset, filter_by_communities(dumps, names), profile, audit=audit)
    return missing
