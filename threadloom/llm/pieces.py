"""Encode documents as SentencePiece token IDs and decode them back to text.

No shuffle is required. For each chunk of documents, a task finds the distinct words, segments the
uncached ones with the shared-prefix Viterbi search in ``piece_model``, and gathers the token IDs
for all words in one vectorized operation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from threadloom.llm.arrays import (
    to_object_array,
    lengths_to_offsets,
    byte_lengths,
    dictionary_encode,
    flatten,
    slices_by_weight,
    unflatten,
)
from threadloom.llm.corpus import CHUNK_BYTES, text_bytes
from threadloom.llm.piece_model import (
    WORD_BOUNDARY_MARKER,
    PieceModel,
    SharedPrefixViterbi,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each task clears its word cache once the cached token IDs exceed this many bytes.
_REMEMBERED_BYTES = 5 << 20
_CONTINUATION_BYTES = slice(0x80, 0xC0)

_ENCODED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": pa.list_(pa.int32()), "lossless": pa.bool_()}
)
_DECODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model from any file system, or the default model from the local ``TOKENIZER_DIR``."""
    if path is None:
        with open(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            return PieceModel.parse(file.read())
    return PieceModel.parse(
        bytes(spark.read.format("binaryFile").load(path).first().content)
    )


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens`` and ``ids``, without BOS/EOS tokens.

    ``lossless`` indicates whether decoding reproduces the text. It is false if normalization
    changes the text, the model cannot represent a character, or the text contains the word
    boundary marker or invalid UTF-8.

    Null texts are treated as empty and produce no tokens. Texts and words are never truncated.
    Document IDs may be null or duplicated.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(model)
        surfaces = pa.array(model.surfaces)
        for batch in batches:
            for chunk in slices_by_weight(byte_lengths(batch["data"]), CHUNK_BYTES):
                texts = batch["data"][chunk]
                ids = encoder.encode(texts)
                lossless = pc.equal(_decode(ids, surfaces, model), texts)
                yield pa.record_batch(
                    [batch["doc_id"][chunk], ids, lossless], schema=_ENCODED_SCHEMA
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("data"))
    encoded = texts.mapInArrow(encode_batches, from_arrow_schema(_ENCODED_SCHEMA))
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "lossless"
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null or empty arrays decode to an empty string. Control pieces produce no text, null or
    out-of-range IDs decode as the unknown piece, and invalid UTF-8 byte pieces become U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = pa.array(model.surfaces)
        for batch in batches:
            for chunk in slices_by_weight(
                _list_lengths(batch["ids"]), CHUNK_BYTES // 4
            ):
                text = _decode(batch["ids"][chunk], surfaces, model).view(pa.string())
                yield pa.record_batch(
                    [batch["doc_id"][chunk], text], schema=_DECODED_SCHEMA
                )

    input_df = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    decoded = input_df.mapInArrow(decode_batches, from_arrow_schema(_DECODED_SCHEMA))
    return decoded.withColumn("text", F.make_valid_utf8("text"))


class _Encoder:
    """Per-task encoder that caches the token IDs of words across chunks."""

    def __init__(self, model: PieceModel):
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._search = SharedPrefixViterbi(model)
        self._separable = _separable_byte_pairs(model)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pa.array(map(self._normalize, to_object_array(texts)), pa.binary())
        words, doc_offsets = _pretokenize(normalized, self._separable)
        codes, unique_words = dictionary_encode(words)
        packed_ids, byte_offsets = flatten(
            self._packed_ids(to_object_array(unique_words.view(pa.string()))).take(
                codes
            )
        )
        return pa.ListArray.from_arrays(
            byte_offsets[doc_offsets] // 4, packed_ids.view(np.int32)
        )

    def _packed_ids(self, words: np.ndarray) -> pa.Array:
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        cache = self._known
        for word, ids in self._search.encode(
            word for word in words if word not in cache
        ):
            cache[word] = ids
            self._known_bytes += len(ids)
        return pa.array([cache[word] for word in words], pa.binary())


def _separable_byte_pairs(model: PieceModel) -> np.ndarray:
    """Build a [first byte, second byte] mask of pairs that no known or unknown piece can span."""
    separable = np.full((256, 256), bool(model.byte_ids))
    separable[:, _CONTINUATION_BYTES] = False
    data, offsets = flatten(pa.array(model.ids.keys(), pa.string()))
    non_initial_idx = np.delete(np.arange(len(data)), offsets[:-1])
    separable[data[non_initial_idx - 1], data[non_initial_idx]] = False
    return separable


def _pretokenize(texts: pa.Array, separable: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundary markers, returning a flat word array and per-text offsets.

    Words are also split at positions no piece can span, such as before a comma or newline. This
    greatly reduces the number of distinct words without changing the token IDs.
    """
    data, offsets = flatten(texts)
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    marker_pos = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_start = np.zeros(len(data) + 1, np.bool_)
    is_start[1:-1] = separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_start[marker_pos[np.diff(marker_pos, prepend=-4) > 3]] = is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return unflatten(data, starts), np.searchsorted(starts, offsets)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _decode(ids: pa.ListArray, surfaces: pa.Array, model: PieceModel) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(surfaces)), flat_ids, model.unknown_id
    )
    data, byte_offsets = flatten(surfaces.take(valid_ids))
    texts = unflatten(data, byte_offsets[lengths_to_offsets(_list_lengths(ids))])
    if not model.adds_prefix:
        return texts
    return pa.array(
        [text.removeprefix(b" ") for text in to_object_array(texts)], pa.binary()
    )
