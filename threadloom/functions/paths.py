"""Expressions for parsing paths in the ``file`` column. Dumps are named ``<community>_<kind>.zst``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadloom.functions.globs import path_regex

SUBMISSIONS = "submissions"
COMMENTS = "comments"
KINDS = (SUBMISSIONS, COMMENTS)

DUMP_COMMUNITY = rf"regexp_extract(substring_index(file, '/', -1), r'(?s)(.*)_({'|'.join(KINDS)})\.zst', 1)"
_IS_OF_KIND = {kind: f"endswith(file, '_{kind}.zst')" for kind in KINDS}
_IS_DUMP = " OR ".join(_IS_OF_KIND.values())


def is_dump_of(kind: str) -> Column:
    return F.expr(_IS_OF_KIND[kind])


def is_dump() -> Column:
    return F.expr(_IS_DUMP)


def dump_kind() -> Column:
    """Return ``submissions`` or ``comments``, or null if the file is not a dump."""
    return F.expr(
        "CASE " + " ".join(f"WHEN {_IS_OF_KIND[k]} THEN '{k}'" for k in KINDS) + " END"
    )


def dump_community() -> Column:
    """Return the community (the basename up to its last underscore), or null for non-dump files."""
    return F.expr(f"IF({_IS_DUMP}, {DUMP_COMMUNITY}, NULL)")


def matches_any(patterns: Sequence[str]) -> Column:
    """Return whether the full path matches at least one of the glob patterns."""
    if not patterns:
        return F.lit(False)
    return F.col("file").rlike(r"\A(?:" + "|".join(map(path_regex, patterns)) + r")\z")
