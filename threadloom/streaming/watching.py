"""Watch a folder and ingest each new dump exactly once."""

from __future__ import annotations

import time
from os import PathLike

from threadloom.filesystem import ManagedFolder, qualify_paths
from threadloom.ingest.loading import load_in_batches
from threadloom.profiles import Profile
from threadloom.runtime import SCRATCH_PARENT, clone_session
from threadloom.store.dataset import Dataset


def ingest_new_files(
    folder: str | PathLike,
    dataset: Dataset,
    kind: str,
    checkpoint: str | PathLike,
    profile: str | Profile = "full",
    files_per_batch: int = 1000,
    poll_interval_seconds: float | None = None,
) -> int:
    """Ingest new dumps of the given kind under ``folder`` and return the number of files loaded.

    Each polling cycle lists the folder once, skips files already in the ledger, and commits the
    rest in batches together with their ledger entries. The ledger therefore tracks progress;
    ``checkpoint``, a shared folder, holds only the current cycle's file listing and load plan.
    A corrupt archive, such as one that was still being written, is retried once it changes.
    Spark's built-in file source would not retry it, and would skip names that start with ``_``.

    If ``poll_interval_seconds`` is set, poll indefinitely, sleeping that long between cycles.
    """
    source_path, checkpoint_path = qualify_paths(
        dataset.spark, [str(folder), str(checkpoint)]
    )
    scratch_dir = ManagedFolder(dataset.spark, checkpoint_path, "cycle")
    target_dataset = Dataset(
        clone_session(dataset.spark, {SCRATCH_PARENT: scratch_dir.path}), dataset.path
    )
    n_loaded = 0
    while True:
        result = load_in_batches(
            target_dataset,
            f"{source_path}/**/*_{kind}.zst",
            files_per_batch,
            profile,
            [kind],
        )
        n_loaded += result.n_files_loaded
        scratch_dir.remove()
        if poll_interval_seconds is None:
            return n_loaded
        time.sleep(poll_interval_seconds)
