"""Load discussion-forum archives into Parquet datasets with Spark, and analyse them."""

from threadloom.ingest.building import build_dataset, build_study_dataset
from threadloom.ingest.loading import (
    load_communities,
    load_dumps,
    load_in_batches,
    load_raw,
)
from threadloom.ingest.releases import upsert_release
from threadloom.profiles import Field, Profile
from threadloom.runtime import build_session, release_scratch
from threadloom.sources.dumps import ArchiveTable, DumpFiles, LineTable
from threadloom.store.dataset import Dataset
from threadloom.store.layout import optimize_layout
from threadloom.store.reading import open_forum, run_sql
from threadloom.store.statistics import analyze_dataset

__all__ = [
    "ArchiveTable",
    "Dataset",
    "DumpFiles",
    "Field",
    "LineTable",
    "Profile",
    "analyze_dataset",
    "build_dataset",
    "build_session",
    "build_study_dataset",
    "load_communities",
    "load_dumps",
    "load_in_batches",
    "load_raw",
    "open_forum",
    "optimize_layout",
    "release_scratch",
    "run_sql",
    "upsert_release",
]
