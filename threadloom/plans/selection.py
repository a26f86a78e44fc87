"""Select dump files by glob pattern, kind and community name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadloom.errors import MissingDump, UnexpectedDumpError
from threadloom.functions.paths import (
    KINDS,
    dump_community,
    dump_kind,
    is_dump,
    matches_any,
)
from threadloom.functions.text import split_names
from threadloom.operators.ranking import running_totals
from threadloom.operators.skew import lookup_join
from threadloom.runtime import Saved, create_small_dataframe
from threadloom.sources.dumps import Dumps

ALL_COMMUNITIES = "*"

Names = str | Sequence[str]


def match_files(listing_df: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return rows whose ``file`` matches any glob. Overlapping globs do not create duplicates."""
    return listing_df.where(matches_any(patterns))


def classify_files(
    listing_df: DataFrame, expect: Sequence[str] | None = None
) -> DataFrame:
    """Add ``subreddit``, ``kind`` and an ``accepted`` flag that marks loadable files.

    If ``expect`` is given, raise ``UnexpectedDumpError`` for a file not of one of those kinds.
    """
    classified_df = listing_df.withColumns(
        {"subreddit": dump_community(), "kind": dump_kind(), "accepted": is_dump()}
    )
    if expect is not None:
        unexpected = classified_df.where(
            ~F.col("accepted") | ~F.col("kind").isin(*expect)
        ).first()
        if unexpected:
            raise UnexpectedDumpError(
                f"{unexpected.file} is no {' or '.join(expect)} dump"
            )
    return classified_df


def parse_slice(part: slice | str | None) -> slice:
    """Parse ``start:stop:step``. All are optional; bounds must be >= 0 and the step >= 1."""
    if not isinstance(part, slice):
        tokens = (part or ":").split(":")
        if len(tokens) not in (2, 3):
            raise ValueError(f"{part!r} is not of the form start:stop:step")
        part = slice(*(int(token) if token.strip() else None for token in tokens))
    if min(part.start or 0, part.stop or 0) < 0 or (
        part.step is not None and part.step < 1
    ):
        raise ValueError("a slice needs bounds of at least 0 and a step of at least 1")
    return part


def in_slice(position: Column, part: slice | str | None) -> Column:
    """Return a predicate that is true if the slice includes the zero-based ``position``."""
    part = parse_slice(part)
    offset = position - (part.start or 0)
    is_selected = (offset >= 0) & (offset % (part.step or 1) == 0)
    return is_selected if part.stop is None else is_selected & (position < part.stop)


def resolve_lists(
    lists_df: DataFrame,
    listing_df: DataFrame,
    part: slice | str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Resolve the names in a table of community lists (``list_name``, ``list_text``) to files.

    Return one row per list, name, kind and file, with the name's first ``position`` in its list
    and an ``in_slice`` flag. A name with no file for a given kind produces a row with a null file,
    or raises ``MissingDump`` if ``strict`` is set.
    """
    requested_df = (
        lists_df.select(
            "list_name", F.posexplode(split_names("list_text")).alias("place", "name")
        )
        .groupBy("list_name", "name")
        .agg(F.min("place").cast("bigint").alias("position"))
        .withColumn("kind", F.explode(F.lit(list(KINDS))))
        .withColumn("base_name", F.expr("concat(name, '_', kind, '.zst')"))
    )
    files_df = listing_df.selectExpr(
        "substring_index(file, '/', -1) AS base_name", "file", "size_bytes"
    )
    unmatched_df = requested_df.join(
        files_df.select("base_name").distinct(), "base_name", "left_anti"
    )
    if strict and (missing := unmatched_df.first()):
        raise MissingDump(
            f"{missing.name} of list {missing.list_name} has no {missing.kind} dump"
        )
    resolved_df = lookup_join(files_df, requested_df, "base_name").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    is_selected = in_slice(F.col("position"), part).alias("in_slice")
    return resolved_df.select(
        "list_name", "name", "kind", "file", "position", "size_bytes", is_selected
    )


def parse_names(names: Names) -> list[str]:
    """Convert a sequence or a whitespace-separated string to a list of names."""
    return names.split() if isinstance(names, str) else list(names)


def find_missing_dumps(
    dumps: Dumps, names: Names, kinds: Sequence[str] = KINDS
) -> list[tuple[str, str]]:
    """Return the (name, kind) pairs that have no dump file, in input order."""
    available_df = (
        filter_by_communities(dumps, names)
        .files.select(dump_community(), dump_kind())
        .distinct()
    )
    available_pairs = set(map(tuple, available_df.collect()))
    requested_pairs = dict.fromkeys(
        (name, kind) for name in parse_names(names) for kind in kinds
    )
    return [pair for pair in requested_pairs if pair not in available_pairs]


def filter_by_communities(dumps: Dumps, names: Names) -> Dumps:
    """Return the dumps for the given communities, across all directories."""
    names_df = create_small_dataframe(
        dumps.files.sparkSession,
        zip(parse_names(names)),
        StructType().add("name", "string"),
    )
    return dumps.only(
        dumps.files.join(names_df, dump_community() == F.col("name"), "left_semi")
    )


def select_community_dumps(
    dumps: Dumps,
    kind: str,
    names: Names = ALL_COMMUNITIES,
    part: slice | str | None = None,
) -> Dumps:
    """Select the dumps of one kind for a slice of a community list.

    Names are deduplicated by first position, so disjoint slices never share a file. Any listed
    name without a file raises ``MissingDump``. The wildcard ``*`` selects every file of the
    kind and is sliced in path order.
    """
    dumps, names = dumps.of_kind(kind), parse_names(names)
    if names == [ALL_COMMUNITIES]:
        if part is None:
            return dumps
        numbered_df = running_totals(dumps.files, [], ["file"], {"place": F.lit(1)})
        return dumps.only(
            Saved(numbered_df.where(in_slice(F.col("place") - 1, part))).rows
        )
    if missing := find_missing_dumps(dumps, names, [kind]):
        raise MissingDump(
            f"no {kind} dump for: {' '.join(name for name, _ in missing)}"
        )
    first_positions = {
        name: position for position, name in reversed(list(enumerate(names)))
    }
    selected_positions = range(len(names))[parse_slice(part)]
    return filter_by_communities(
        dumps,
        [
            name
            for name, position in first_positions.items()
            if position in selected_positions
        ],
    )
