"""A positional inverted index over a corpus, stored as a Parquet table.

The corpus is split into *segments* of a few megabytes, each indexed by the task that reads it. A
row holds the positions of one term in one segment, which bounds posting list size even for frequent
terms and avoids a shuffle at build time. The row with the empty term lists a segment's documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadloom.llm.arrays import (
    lengths_to_offsets,
    dictionary_encode,
    flatten,
    unflatten,
)
from threadloom.llm.corpus import ROW_KEY, select_keyed_texts, map_texts
from threadloom.llm.words import ALPHANUMERIC_RULE
from threadloom.runtime import MIB, create_scratch_folder

SEGMENT_BYTES = 8 * MIB
DIRECTORY_TERM = b""

_DOCUMENT_TYPE = pa.struct({name: pa.int64() for name in (*ROW_KEY, "n_words")})
_POSTINGS_SCHEMA = pa.schema(
    {"segment": pa.int64(), "term": pa.binary()}
    | {"gaps": pa.binary(), "documents": pa.list_(_DOCUMENT_TYPE)}
)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index of (segment, term, gaps, documents) rows, reusable across searches."""

    rows: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index every word and write the result to a new folder, in scratch space by default.

        Words are runs of ASCII letters, digits and characters of other scripts; A-Z is lowercased.
        """
        path, n_segments = (
            path or create_scratch_folder(docs.sparkSession, "index").path,
            0,
        )

        def index_chunk(chunk: pa.RecordBatch) -> Iterator[dict]:
            nonlocal n_segments
            n_segments += 1
            return _index_segment(
                chunk, TaskContext.get().partitionId() << 32 | n_segments
            )

        postings_df = map_texts(
            select_keyed_texts(docs), index_chunk, _POSTINGS_SCHEMA, segment_bytes
        )
        postings_df.write.option("parquet.enable.dictionary#gaps", "false").parquet(
            path
        )
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.schema(from_arrow_schema(_POSTINGS_SCHEMA)).parquet(path))

    def documents(self) -> DataFrame:
        """Return (segment, ordinal, id, version, n_words) for each indexed row."""
        docs = self.rows.select(
            "segment", F.posexplode("documents").alias("ordinal", "document")
        )
        return docs.select("segment", "ordinal", "document.*")


def decode_positions(gaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded posting lists into concatenated positions and per-list lengths."""
    data, offsets = flatten(gaps)
    cumsum = lengths_to_offsets(data.view(np.uint32))
    offsets = offsets // 4
    return cumsum[1:] - np.repeat(cumsum[offsets[:-1]], np.diff(offsets)), np.diff(
        offsets
    )


def _index_segment(docs: pa.RecordBatch, segment: int) -> Iterator[dict]:
    words, word_offsets = ALPHANUMERIC_RULE.split(docs["data"])
    doc_columns = [docs["id"], docs["version"], np.diff(word_offsets)]
    documents = pa.StructArray.from_arrays(doc_columns, fields=list(_DOCUMENT_TYPE))
    directory = pa.ListArray.from_arrays([0, len(docs)], documents)
    yield {
        "segment": [segment],
        "term": [DIRECTORY_TERM],
        "gaps": [b""],
        "documents": directory,
    }

    codes, terms = dictionary_encode(words)
    positions = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))).astype(
        np.uint32
    )
    offsets = lengths_to_offsets(np.bincount(codes, minlength=len(terms)))
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    yield {
        "segment": np.full(len(terms), segment),
        "term": terms,
        "gaps": unflatten(gaps, 4 * offsets),
        "documents": pa.nulls(len(terms), directory.type),
    }
