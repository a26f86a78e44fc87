"""Column expressions for tokenization, placeholder checks, author names and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The site's placeholders for deleted accounts or text, and for text removed by moderators.
DELETED = "[deleted]"
REMOVED = "[removed]"

WORD = r"[\p{L}\p{N}]+"
_WEB_SCHEME = r"(?i)^https?://"


def is_known_author(author_col: str = "author") -> Column:
    """Return true if the author is neither null nor the deleted-account placeholder."""
    return F.col(author_col) != DELETED


def has_text(text_col: str) -> Column:
    """Return true unless the text is null, deleted or removed."""
    return ~F.col(text_col).isin(DELETED, REMOVED)


def extract_words(text: Column | str) -> Column:
    """Extract all maximal runs of Unicode letters and digits, preserving case."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, returning an empty array for null."""
    tokens = extract_words(F.coalesce(text, F.lit("")))
    return F.transform(tokens, lambda word: F.lower(word))


def split_names(text: Column | str) -> Column:
    """Split text on Unicode whitespace, omitting empty tokens."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def is_web_url(url_col: str = "url") -> Column:
    return F.col(url_col).rlike(_WEB_SCHEME)


def extract_domain(url_col: str = "url") -> Column:
    """Extract the lowercase host without ``www.``, or an empty string for non-HTTP(S) URLs."""
    host = F.regexp_extract(url_col, _WEB_SCHEME + "([^/?#:]*)", 1)
    return F.regexp_replace(F.lower(host), r"^www\.", "")
