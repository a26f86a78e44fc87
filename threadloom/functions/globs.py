"""Translate shell globs into regular expressions that behave the same in Java and Python.

``*``, ``?``, ``[a-m]``, ``[!a-m]`` and ``{one,two}`` match within one path segment, and ``**``
matches any number of folders. Matching is case-sensitive. Wildcards match a leading ``_`` but not
a leading ``.``.
"""

from __future__ import annotations

import re

RECURSIVE_WILDCARD = "**"

_WILDCARD = r"\*+|\?|\[!?+\]?+[^\]]*\]|\{[^{}]*,[^{}]*\}"


def has_wildcards(pattern: str) -> bool:
    return re.search(_WILDCARD, pattern) is not None


def glob_to_regex(pattern: str) -> str:
    """Convert a single-segment glob (no ``/``) to a regular expression."""
    return ("" if pattern.startswith(".") else r"(?!\.)") + _translate(pattern)


def path_regex(pattern: str) -> str:
    *folders, basename = split_pattern(pattern)
    folder_regexes = [
        r"(?:[^./][^/]*/)*" if f == RECURSIVE_WILDCARD else glob_to_regex(f) + "/"
        for f in folders
    ]
    return "".join(folder_regexes) + glob_to_regex(basename)


def split_pattern(pattern: str) -> list[str]:
    """Split a glob into path segments. A trailing ``**`` matches all files recursively."""
    segments = re.sub(
        r"(?<![^/])\*\*(/\*\*)+(?![^/])", RECURSIVE_WILDCARD, pattern
    ).split("/")
    return [*segments, "*"] if segments[-1] == RECURSIVE_WILDCARD else segments


def _translate(pattern: str) -> str:
    return "".join(map(_token_regex, re.findall(f"(?s){_WILDCARD}|.", pattern)))


def _token_regex(token: str) -> str:
    if token.startswith("*"):
        return "[^/]*"
    if token == "?":
        return "[^/]"
    if len(token) == 1:
        return re.escape(token)
    inner = token[1:-1]
    if token.startswith("{"):
        return "(?:" + "|".join(map(_translate, inner.split(","))) + ")"
    char_class = "-".join(map(re.escape, inner.removeprefix("!").split("-")))
    return f"(?!/)[{'^' if inner.startswith('!') else ''}{char_class}]"
