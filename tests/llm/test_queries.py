"""Check the built-in corpus queries against pure Python reference results on the same tables."""

import base64
import hashlib
import os
import zlib

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_same_rows
from tests.llm import plain
from threadloom.llm import queries
from threadloom.llm.pieces import DEFAULT_MODEL


def read(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def select_leading_columns(df, ddl):
    """Assert that the leading columns match the names and types in ``ddl``, and select them."""
    expected = [tuple(column.split()) for column in ddl.split(",")]
    assert df.dtypes[: len(expected)] == expected
    return df.select(*(name for name, _ in expected))


@pytest.fixture(scope="module")
def docs(data_dir):
    return read(data_dir, "documents", "doc_id", "text")


def test_repeated_passages(spark, data_dir, docs):
    expected = []
    for (doc_id, text), spans in zip(docs, plain.find_repeated_passages(docs, 50)):
        words = plain.split_words(text)
        deduped_text = " ".join(plain.remove_spans(words, spans))
        expected.append(
            (
                doc_id,
                len(words),
                plain.covered_length(spans),
                plain.sha256(deduped_text),
            )
        )
    ddl = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    assert_same_rows(
        select_leading_columns(queries.repeated_passages(spark, data_dir), ddl),
        expected,
    )


def test_repeated_bytes(spark, data_dir, docs):
    expected = []
    for (doc_id, text), spans in zip(docs, plain.find_repeated_bytes(docs, 400)):
        data = (text or "").encode()
        digest = plain.sha256(bytes(plain.remove_spans(data, spans)))
        expected.append(
            (doc_id, len(data), plain.covered_length(spans), len(spans), digest)
        )
    ddl = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert_same_rows(
        select_leading_columns(queries.repeated_bytes(spark, data_dir), ddl), expected
    )


def test_quality_by_host(spark, data_dir, docs):
    ddl = """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
        n_repeat_words bigint, base_failed boolean, kept boolean"""
    rows = select_leading_columns(
        queries.quality_by_host(spark, data_dir), ddl
    ).collect()
    metrics = [(doc_id, *plain.compute_quality_metrics(text)) for doc_id, text in docs]
    expected = [(*m, m[1] < 10 or 100 * m[5] > 20 * m[1]) for m in metrics]
    assert_same_rows([row[:-1] for row in rows], expected)
    high_quality_ids = {
        doc_id
        for doc_id, quality in read(data_dir, "labels", "doc_id", "quality")
        if quality
    }
    assert all(
        row.kept != row.base_failed
        for row in rows
        if row.doc_id in high_quality_ids or row.base_failed
    )


def test_warc_round_trip(spark, data_dir):
    pages = [
        (i, (html or "").encode())
        for i, html in read(data_dir, "pages", "page_id", "html")
    ]
    max_id_by_payload = {payload: page_id for page_id, payload in sorted(pages)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in pages
    ]
    ddl = """page_id bigint, payload_bytes bigint, payload_digest string, record_type string,
        refers_to bigint"""
    assert_same_rows(
        select_leading_columns(queries.warc_round_trip(spark, data_dir), ddl), expected
    )


def test_toxicity_scores(spark):
    # The smaller tables hold out only six toxic documents, too few for a meaningful evaluation.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = read(data_dir, "documents", "doc_id", "text")
    ddl = "doc_id bigint, held_out boolean, score double, predicted int"
    rows = select_leading_columns(
        queries.toxicity_scores(spark, data_dir), ddl
    ).collect()
    assert_same_rows(
        [r[:2] for r in rows], [(i, zlib.crc32(b"%d" % i) % 5 == 0) for i, _ in docs]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    labels = dict(read(data_dir, "labels", "doc_id", "toxic"))
    for label, min_recall in (0, 0.98), (1, 0.8):
        correct = [
            r.predicted == label
            for r in rows
            if r.held_out and labels.get(r.doc_id) == label
        ]
        assert sum(correct) / len(correct) >= min_recall


def test_sentence_pieces(spark, data_dir, docs):
    tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    encoded = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in docs]
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    assert_same_rows(queries.sentence_pieces(spark, data_dir), expected)


def test_near_duplicate_groups(spark, data_dir, docs):
    ddl = "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"
    result_df = select_leading_columns(
        queries.near_duplicate_groups(spark, data_dir), ddl
    )
    assert_same_rows(result_df, plain.near_duplicates(docs))


def test_personal_data_spans(spark, data_dir, docs):
    ddl = """doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint,
        base_sha256 string, spans string"""
    rows_by_id = {
        r.doc_id: r
        for r in select_leading_columns(
            queries.personal_data_spans(spark, data_dir), ddl
        ).collect()
    }
    assert len(rows_by_id) == len(docs)
    for doc_id, text in docs:
        spans = plain.find_pattern_spans(text)
        counts = [
            sum(s[0] == kind for s in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized = [":".join(map(str, span)) for span in spans]
        assert rows_by_id[doc_id][:-1] == (
            doc_id,
            *counts,
            plain.sha256(",".join(serialized)),
        )
        assert [
            span for span in rows_by_id[doc_id].spans.split(",") if span in serialized
        ] == serialized
        assert any(map(str.isdigit, text or "")) or not rows_by_id[doc_id].spans


def test_benchmark_contamination(spark, data_dir, docs):
    matches = plain.find_contamination(
        docs, read(data_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (doc_id, len(plain.extract_terms(text)), plain.covered_length(spans))
        + (len(item_ids), plain.sha256(",".join(item_ids)), bool(spans))
        for (doc_id, text), (spans, item_ids) in zip(docs, matches)
    ]
    ddl = """doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string,
        contaminated boolean"""
    assert_same_rows(
        select_leading_columns(queries.benchmark_contamination(spark, data_dir), ddl),
        expected,
    )
