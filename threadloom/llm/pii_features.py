"""Tokenization, token attributes and segment-level feature extraction for the PII model."""

from __future__ import annotations

import re
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa

from threadloom.llm.arrays import dictionary_encode, mix64
from threadloom.llm.pii_patterns import extract_digits, luhn_sum
from threadloom.llm.segment_crf import N_FEATURES, Features

MAX_ENTITY_TOKENS = 14
CONTEXT_TOKENS = 3

# Words that precede or form part of a PII entity, grouped by role.
LEXICON = {
    "title": "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Sr Sra".split(),
    "given": """Ahmed Alice Anna Barbara Carlos Charles Daniel David Elizabeth Emily Emma Fatima
        Hans James Jane Jean Jennifer Jessica John Jose Joseph Juan Laura Linda Maria Marie Mary
        Michael Mohammed Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah Sofia Susan
        Thomas Wei William Yuki""".split(),
    "naming": "name named Dear signed Sincerely".split(),
    "street": "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Place Way".split(),
    "month": """January February March April May June July August September October November
        December""".split(),
    "birth": "born birth birthday DOB".split(),
    "calling": "phone tel call mobile fax".split(),
    "secret": "token key secret password passwd apikey bearer".split(),
}
_ROLE_BY_WORD = {
    word.lower(): role for role, words in LEXICON.items() for word in words
}

_SPACED_TOKEN = re.compile(r"\s*+(?:[^\W_]+|\S)")
_MAX_CACHED_TOKENS = 1 << 18

# Fields: word, shape and role hashes; digit count; Luhn sums when followed by an even or an odd
# number of digits; a flag for numbers above 255; and a mask (1 for tokens, 0 for padding).
TokenAttributes = tuple[int, int, int, int, int, int, int, int]
PADDING: TokenAttributes = (0,) * 8
_ROW_FORMAT = f"{2 + len(PADDING)}q"


class Tokenizer:
    """Split text into alphanumeric runs and single symbols, caching token attributes."""

    def __init__(self) -> None:
        self._packed = lru_cache(_MAX_CACHED_TOKENS)(_packed)

    def split(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return arrays of (start, end) offsets and attributes, with one row per token."""
        tokens = _SPACED_TOKEN.findall(f" {text}".rstrip())
        packed = b"".join(map(self._packed, tokens))
        rows = np.frombuffer(packed, np.int64).reshape(-1, 2 + len(PADDING))
        ends = rows[:, 0].cumsum() - 1
        return np.column_stack([ends - rows[:, 1], ends]), rows[:, 2:]


def extract_segment_features(attrs: np.ndarray) -> Features:
    """Extract features for all segments of a token sequence. Segments may not contain ``PADDING``.

    Segments that differ only in their words share a form, whose features are computed once.
    """
    n = len(attrs)
    padded = np.zeros((len(PADDING), CONTEXT_TOKENS + n + MAX_ENTITY_TOKENS), np.uint64)
    padded[:, CONTEXT_TOKENS : CONTEXT_TOKENS + n] = attrs.T

    def shift(offset: int) -> np.ndarray:
        return padded[:, CONTEXT_TOKENS + offset : CONTEXT_TOKENS + offset + n]

    # Context stops at padding, so features do not leak from the previous text in the batch.
    left_context = np.stack([shift(-k) for k in range(1, CONTEXT_TOKENS + 1)], axis=1)
    prev_roles = left_context[2] * np.cumprod(left_context[-1], axis=0)
    (word, shape, role), before, after, cues = (
        shift(0)[:3],
        shift(-1)[:3],
        shift(1)[:3],
        sum(prev_roles),
    )
    start_features = _feature_indices(
        0, [word, shape, role, *before, *prev_roles[1:], cues]
    )
    end_features = _feature_indices(1, [word, shape, role, *after[1:]])
    inner_features = _feature_indices(3, [shape, role])

    # Build each form from the form of the segment's prefix and the shape code of its last token.
    shape_codes, (codes, indices) = _encode_token_shapes(
        padded[:, CONTEXT_TOKENS:]
    ), _factorize(cues)
    totals = np.zeros((7, len(indices)), np.uint64)
    form_attrs = []
    forms = np.empty((MAX_ENTITY_TOKENS, n), np.int64)
    n_forms = 0
    for step in range(MAX_ENTITY_TOKENS):
        prefix_codes, (codes, indices) = codes, _factorize(
            codes << 32 | shape_codes[step : step + n]
        )
        totals = _extend_segment_totals(
            totals[:, prefix_codes[indices]], shift(step)[:, indices]
        )
        form_attrs.append(np.vstack([totals, cues[indices], totals[-1] > step]))
        forms[step], n_forms = n_forms + codes, n_forms + len(indices)

    shapes, roles, n_digits, even, _, n_large, n_tokens, cues, allowed = np.hstack(
        form_attrs
    )
    card_check = (n_digits >= 13) * (n_digits <= 19) * (1 + (even % 10 == 0))
    span_attrs = [n_tokens, shapes, roles, np.minimum(n_digits, 24), card_check]
    feature_crosses = [shapes + (n_large > 0), shapes + cues, shapes + 3 * roles]
    span_features = _feature_indices(2, span_attrs + feature_crosses)
    return Features(
        start_features, inner_features, end_features, span_features, allowed > 0, forms
    )


def _encode_token_shapes(tokens: np.ndarray) -> np.ndarray:
    """Encode tokens so that two share a code iff all attributes except the word are equal."""
    _, shape, role, digits, even, odd, is_large, mask = tokens
    shape_role_codes, _ = _factorize(shape << 32 | role)
    numeric_codes, _ = _factorize(
        digits << 10 | even << 6 | odd << 2 | is_large << 1 | mask
    )
    return _factorize(shape_role_codes << 32 | numeric_codes)[0]


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dictionary code for each key, and the index of one occurrence of each code."""
    codes, distinct = dictionary_encode(pa.array(keys))
    indices = np.empty(len(distinct), np.int64)
    indices[codes] = np.arange(len(keys))
    return codes.astype(np.uint64), indices


def _extend_segment_totals(totals: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return each segment's aggregated attributes after extending it by one token."""
    shapes, roles, n_digits, even, odd, n_large, n_tokens = totals
    _, shape, role, digits, next_even, next_odd, is_large, mask = tokens
    even, odd = np.where(digits % 2, [odd, even], [even, odd]) + [next_even, next_odd]
    shapes, roles = mix64(np.array([shapes + shape, roles + role]))
    return np.array(
        [
            shapes,
            roles,
            n_digits + digits,
            even,
            odd,
            n_large + is_large,
            n_tokens + mask,
        ]
    )


def _feature_indices(namespace: int, values: list[np.ndarray]) -> np.ndarray:
    """Hash values to feature indices, with one column per input array."""
    salts = (np.arange(len(values), dtype=np.uint64) + 100 * namespace) << 40
    return (mix64(np.array(values, np.uint64).T + salts) & (N_FEATURES - 1)).astype(
        np.int32
    )


def _packed(spaced: str) -> bytes:
    """Pack a token's length with and without leading whitespace, followed by its attributes."""
    token = spaced.lstrip()
    attrs = _token_attributes(token, spaced[: -len(token)][-1:])
    return struct.pack(_ROW_FORMAT, len(spaced), len(token), *attrs)


def _token_attributes(token: str, spacing: str) -> TokenAttributes:
    if token.isalpha():
        shape = "AA" if token[1:].isupper() else "Aa" if token[0].isupper() else "a"
        return *_hash_token(token.lower(), spacing + shape), 0, 0, 0, 0, 1
    digits = extract_digits(token)
    length_bucket = min(len(token).bit_length(), 6)
    if token == digits:
        shape = f"9*{min(len(token), 20)}"
    elif digits:
        shape = f"{'A' if token.isupper() else 'a'}9*{length_bucket}"
    else:
        shape = token
    word = shape if digits else token.lower()
    last_digits = digits[-20:]
    hashes = _hash_token(word, spacing + shape)
    is_large = token == digits and int(last_digits) > 255
    return (
        *hashes,
        len(digits),
        luhn_sum(last_digits),
        luhn_sum(last_digits + "0"),
        is_large,
        1,
    )


def _hash_token(word: str, shape: str) -> tuple[int, int, int]:
    role = _ROLE_BY_WORD.get(word, "")
    return (
        zlib.crc32(word.encode()),
        zlib.crc32(shape.encode()),
        zlib.crc32(role.encode()),
    )
