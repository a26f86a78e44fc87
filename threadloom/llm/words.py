"""Tokenization rules that the operators use to split UTF-8 text into words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from threadloom.llm.arrays import (
    to_object_array,
    lengths_to_offsets,
    dictionary_encode,
    flatten,
    unflatten,
)

_WHITE_SPACE = b" \t\n\v\f\r"
_ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class WordRule:
    """A tokenizer that splits on the bytes in ``separators``. Case folding is ASCII-only."""

    separators: bytes
    folds_case: bool

    def locate(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end byte offsets of each word in the flattened texts."""
        is_word_byte = bytes(code not in self.separators for code in range(256))
        in_word = np.frombuffer(
            b"\0" + data.tobytes().translate(is_word_byte) + b"\0", np.bool_
        )
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
            is_boundary & prev_in_word
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Tokenize texts, returning a flat array of words and each text's offsets into it."""
        data, offsets = flatten(texts)
        starts, ends = self.locate(data, offsets)
        lowercase_table = bytes(range(256)).lower() if self.folds_case else None
        word_bytes = data.tobytes().translate(lowercase_table, self.separators)
        return unflatten(
            word_bytes, lengths_to_offsets(ends - starts)
        ), np.searchsorted(starts, offsets)


WHITESPACE_RULE = WordRule(_WHITE_SPACE, folds_case=False)
WHITESPACE_CASEFOLD_RULE = WordRule(_WHITE_SPACE, folds_case=True)
ALPHANUMERIC_RULE = WordRule(_ASCII_NON_ALPHANUMERIC, folds_case=True)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    codes, vocabulary = dictionary_encode(words)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_object_array(vocabulary)), np.uint64
    )[codes]
