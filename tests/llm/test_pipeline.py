"""Corpus pipeline tests. All texts, including the email address, are synthetic."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edited, generate_text, table
from threadloom.llm.pieces import decode_documents, load_piece_model

CLEAN, COPIED, LEAKED, PRIVATE = (generate_text(Random(n), 60) for n in range(4))
LONG_TEXT = generate_text(Random(4), 40_000)
ROWS = [
    *[(1, CLEAN, "a")] * 2,
    (2, COPIED, None),
    (3, edited(Random(0), COPIED, 1), "b"),
    (4, LEAKED, "a"),
    (5, f"{PRIVATE} who@where.example", "a"),
    (None, LONG_TEXT, "b"),
    *((6, text, "a") for text in (None, "", "too short", "again and " * 30)),
]
KEPT = [(1, CLEAN), (2, COPIED), (5, f"{PRIVATE} <EMAIL>"), (None, LONG_TEXT)]
# Expected output IDs when each stage runs in isolation on ROWS.
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [1, 1, 2, 3, 4, 5, None],
    "near_duplicates": [1, 2, 4, 5, None, 6, 6, 6],
    "decontamination": [1, 1, 2, 3, 5, None, 6, 6, 6, 6],
    "personal_data": [doc_id for doc_id, _, _ in ROWS],
}
INTERNAL_COLUMNS = (
    "row id version data host origin kept size first spans segment term _salt".split()
)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = table(
        spark, [(1, LEAKED[50:150]), (None, None)], item_id=pa.int64(), text=pa.string()
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("rows", "kept"), [(ROWS, KEPT), ([], [])], ids=["odd rows", "no rows"]
)
def test_pipeline_applies_all_stages(spark, folder, rows, kept):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    encoded_df = corpus_pipeline.run(spark, folder)
    assert_same_rows(decode_documents(encoded_df, load_piece_model(spark)), kept)


@pytest.mark.parametrize("stage", EXPECTED_IDS_BY_STAGE)
def test_stage_accepts_raw_rows_and_preserves_extra_columns(spark, folder, stage):
    docs = documents(spark, ROWS).withColumns(
        {name: F.lit(name) for name in INTERNAL_COLUMNS}
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert result_df.dtypes == docs.dtypes
    expected = [(doc_id, *INTERNAL_COLUMNS) for doc_id in EXPECTED_IDS_BY_STAGE[stage]]
    assert_same_rows(result_df.select("doc_id", *INTERNAL_COLUMNS), expected)


def test_redaction_preserves_schema_and_updates_n_chars(spark):
    rows = [(1, "at 10.20.30.40", 14), (None, None, None)]
    docs = table(spark, rows, doc_id=pa.int64(), text=pa.string(), n_chars=pa.int64())
    redacted_df = corpus_pipeline.redact(spark, docs, "")
    assert redacted_df.dtypes == docs.dtypes
    assert_same_rows(
        redacted_df.select("text", "n_chars"), [("at <IP>", 7), (None, None)]
    )
