"""Tests for deduplication with word-level suffix trees and the byte-level suffix array."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_corpus, generate_text
from threadloom.llm.anchors import TARGET_BUCKET_BYTES
from threadloom.llm.arrays import lengths_to_offsets
from threadloom.llm.suffix_array import multikey_quicksort, remove_repeated_bytes
from threadloom.llm.suffix_trees import internal_nodes, remove_repeated_passages


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 1, 255]), max_size=24).map(bytes),
        max_size=40,
    )
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    lengths = np.array([len(string) for string in strings], np.int64)
    data = np.frombuffer(b"".join(strings), np.uint8)
    order = multikey_quicksort(data, lengths_to_offsets(lengths)[:-1], lengths)
    assert [strings[i] for i in order] == sorted(strings)


def test_finds_suffix_tree_internal_nodes():
    starts = np.arange(6)
    levels = internal_nodes(
        np.frombuffer(b"banana", np.uint8), starts, 6 - starts, 0 * starts, starts
    )
    labels = {
        "banana"[i : i + d]
        for suffixes, _, depths in levels
        for i, d in zip(suffixes, depths)
    }
    assert labels == {"", "a", "ana", "na"}


# Small buckets split the shared passage, so windows are carried over through every pass.
@pytest.mark.parametrize(
    ("width", "bucket_bytes"), [(60, TARGET_BUCKET_BYTES), (90, 1500)]
)
def test_repeated_bytes_match_brute_force(spark, width, bucket_bytes):
    rows = make_edge_case_corpus()
    result = remove_repeated_bytes(
        documents(spark, rows), width, bucket_bytes
    ).collect()
    expected = [
        (
            doc_id,
            len(data := (text or "").encode()),
            spans,
            bytes(plain.remove_spans(data, spans)),
        )
        for (doc_id, text), spans in zip(rows, plain.find_repeated_bytes(rows, width))
    ]
    assert_same_rows(
        [(*r[:2], list(map(tuple, r.spans)), r.kept) for r in result], expected
    )


@pytest.mark.parametrize(
    ("width", "bucket_bytes"), [(9, TARGET_BUCKET_BYTES), (14, 1200)]
)
def test_repeated_passages_match_brute_force(spark, width, bucket_bytes):
    rows = make_edge_case_corpus()
    result = remove_repeated_passages(
        documents(spark, rows), width, bucket_bytes
    ).collect()
    expected = [
        (
            doc_id,
            len(words := plain.split_words(text)),
            spans,
            plain.remove_spans(words, spans),
        )
        for (doc_id, text), spans in zip(
            rows, plain.find_repeated_passages(rows, width)
        )
    ]
    actual = [
        (*r[:2], list(map(tuple, r.spans)), plain.split_words(r.text)) for r in result
    ]
    assert_same_rows(actual, expected)


def test_detects_duplicates_at_end_of_long_documents(spark):
    long_text = generate_text(Random(1), 150_000)
    suffix = generate_text(Random(2), 100)
    docs_df = documents(
        spark,
        [(1, f"{long_text} {suffix}"), (2, f"x\n\n{suffix}  y"), (3, "z " * 10**6)],
    )
    passages = {row.doc_id: row for row in remove_repeated_passages(docs_df).collect()}
    assert (passages[1].spans, passages[2].text, passages[3].spans) == (
        [],
        "x\n\ny",
        [],
    )
    deduped_bytes = {
        row.doc_id: row.kept for row in remove_repeated_bytes(docs_df).collect()
    }
    assert deduped_bytes == {1: f"{long_text} ".encode(), 2: b"x\n\n  y", 3: b""}


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_or_null_input(spark, remove, rows):
    assert [row[:3] for row in remove(documents(spark, rows)).collect()] == [
        (None, 0, [])
    ] * len(rows)
