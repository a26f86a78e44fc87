"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadloom.llm.arrays import byte_lengths, slices_by_weight
from threadloom.runtime import MIB

# Composite key that identifies a row even if doc_id is null or repeated. Equal keys are duplicates.
ROW_KEY = ["id", "version"]
# Replaces a null doc_id so that it sorts after all other ids.
NULL_ID_SENTINEL = 2**63 - 1

CHUNK_BYTES = 4 * MIB
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(text_bytes()).alias("version"),
    ]


def decode_doc_id(column: str | Column = "id") -> Column:
    """Convert the ``id`` of a ``ROW_KEY`` back to a doc_id, mapping the sentinel to null."""
    return F.nullif(column, F.lit(NULL_ID_SENTINEL))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Project documents to (id, version, data), dropping other columns to avoid name collisions."""
    return docs_df.select(*row_key(), text_bytes().alias("data"))


def exclude_rows(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti join the documents with ``excluded_df`` on ``ROW_KEY``, preserving all their columns."""
    keyed_df = docs_df.select(F.struct("*").alias("row"), *row_key())
    return keyed_df.join(excluded_df.select(ROW_KEY), ROW_KEY, "left_anti").select(
        "row.*"
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: pa.Schema,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows containing about ``chunk_bytes`` of ``data``.

    ``func`` yields any number of dicts that map the column names in ``schema`` to their values.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_weight(byte_lengths(batch["data"]), chunk_bytes):
                for columns in func(batch[chunk]):
                    yield pa.RecordBatch.from_pydict(columns, schema)

    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def merged_spans(start: Column, end: Column) -> Column:
    """Aggregate half-open spans into a sorted (start, end) array, merging any that overlap or touch.

    Starts and ends are sorted separately, and a new span begins wherever a start is greater than
    the previous end.
    """
    starts = F.sort_array(F.collect_list(start))
    ends = F.sort_array(F.collect_list(end))
    merged_starts = F.filter(
        starts, lambda pos, i: (i == 0) | (pos > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda pos, i: F.coalesce(F.get(starts, i + 1) > pos, F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda s, e: F.struct(s.alias("start"), e.alias("end")),
    )
