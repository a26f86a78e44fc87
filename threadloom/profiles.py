"""Load profiles, which define the columns extracted from each record.

=========  =====================================================================================
``thin``   Keys, timestamps, scores and titles. Compact enough to store for an entire archive.
``full``   ``thin`` plus text content, links between comments and moderation flags.
``wide``   Additional metadata. IDs are not prefixed, and records without an ID are retained.
``raw``    The original line with its community, timestamp and author, for lossless storage.
=========  =====================================================================================

A custom ``Profile`` built from a list of ``Field`` objects can replace any built-in profile.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from threadloom.functions.paths import COMMENTS, DUMP_COMMUNITY, KINDS, SUBMISSIONS

# Prefixes that make submission and comment IDs match the format of link_id and parent_id.
ID_PREFIXES = {SUBMISSIONS: "t3_", COMMENTS: "t1_"}

# Internal metadata columns attached to each record during a load.
RESERVED_NAMES = frozenset({"file", "line_no", "line", "reason", "target"})


@dataclass(frozen=True)
class Field:
    """A column definition. Defaults to the top-level key of the same name, coerced to ``type``.

    ``keys`` overrides the top-level keys to read. ``expression`` is Spark SQL that computes the
    column; it can reference ``file``, ``line`` and each key as the variant ``record.<key>``.
    """

    name: str
    type: str = "string"
    expression: str | None = None
    keys: Sequence[str] | None = None

    def __post_init__(self):
        object.__setattr__(
            self, "keys", (self.name,) if self.keys is None else tuple(self.keys)
        )
        if self.expression is None and len(self.keys) != 1:
            raise ValueError(
                f"column {self.name} needs exactly one key or an expression"
            )


@dataclass(frozen=True)
class Profile:
    """The schema of one table. With ``prefixed_ids``, records without an ID are rejected."""

    name: str
    kind: str
    fields: Sequence[Field]
    prefixed_ids: bool = True
    table: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "fields", tuple(self.fields))
        object.__setattr__(self, "table", self.table or self.kind)
        if self.kind not in KINDS:
            raise ValueError(f"kind must be one of {KINDS}, not {self.kind!r}")
        names = [name.lower() for name in self.columns]
        if len(set(names)) < len(names) or RESERVED_NAMES.intersection(names):
            raise ValueError(
                f"column names must differ and not be in {sorted(RESERVED_NAMES)}"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


# Spark SQL types of the well-known non-string keys.
KEY_TYPES = {
    "controversiality": "bigint",
    "created_utc": "bigint",
    "downs": "bigint",
    "gilded": "bigint",
    "num_comments": "bigint",
    "retrieved_on": "bigint",
    "score": "bigint",
    "hidden": "boolean",
    "is_self": "boolean",
    "over_18": "boolean",
    "score_hidden": "boolean",
    "stickied": "boolean",
}

# Columns of the typed profiles, in table order.
_COLUMNS = {
    (
        "thin",
        SUBMISSIONS,
    ): "subreddit id created_utc author is_self title score num_comments",
    ("thin", COMMENTS): "subreddit author id link_id created_utc score",
    (
        "full",
        SUBMISSIONS,
    ): """subreddit id created_utc author is_self title score num_comments
        hidden over_18 url selftext author_flair_text""",
    ("full", COMMENTS): """subreddit author id link_id created_utc score
        parent_id controversiality distinguished gilded body author_flair_text""",
    (
        "wide",
        SUBMISSIONS,
    ): """subreddit id created_utc author hidden is_self domain num_comments
        over_18 score subreddit_id title url selftext""",
    (
        "wide",
        COMMENTS,
    ): """subreddit author id link_id parent_id controversiality created_utc
        distinguished downs gilded score score_hidden subreddit_id name body moderator""",
}

_RAW_FIELDS = (
    Field("sub", expression=DUMP_COMMUNITY, keys=()),
    Field("time", "bigint", keys=["created_utc"]),
    Field("author"),
    Field("body", expression="line", keys=()),
)

PROFILE_NAMES = ("thin", "full", "wide", "raw")


def known_fields(*names: str) -> list[Field]:
    """Build fields for well-known keys, using ``KEY_TYPES`` and defaulting to string."""
    return [Field(name, KEY_TYPES.get(name, "string")) for name in names]


def get_profile(profile: str | Profile, kind: str) -> Profile:
    """Look up a built-in profile by name, or validate that a custom profile matches ``kind``."""
    if isinstance(profile, Profile):
        if profile.kind != kind:
            raise ValueError(
                f"profile {profile.name} is for {profile.kind}, not {kind}"
            )
        return profile
    if profile == "raw":
        return Profile(
            "raw", kind, _RAW_FIELDS, prefixed_ids=False, table=f"raw_{kind}"
        )
    if (profile, kind) not in _COLUMNS:
        raise ValueError(f"there is no profile {profile!r} for {kind!r}")
    fields = known_fields(*_COLUMNS[profile, kind].split())
    return Profile(profile, kind, fields, prefixed_ids=profile != "wide")
