"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact PII and tokenize.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Each stage's output is materialized as Parquet and read back to avoid recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.decontamination import drop_contaminated
from threadloom.llm.near_duplicates import drop_near_duplicates
from threadloom.llm.pieces import encode_documents, load_piece_model
from threadloom.llm.pii import redact_pii, train_pii_model
from threadloom.llm.pii_examples import generate_synthetic_examples
from threadloom.llm.quality import filter_by_quality
from threadloom.llm.queries import read_corpus_table
from threadloom.runtime import Saved, repartition_small_input


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by quality rules or host verdicts, including null and empty texts."""
    return filter_by_quality(repartition_small_input(docs, "doc_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest doc_id per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with entity type tags and update ``n_chars``. Keep all rows, even null ones."""
    redacted_df = redact_pii(docs, train_pii_model(generate_synthetic_examples(docs)))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id and SentencePiece token IDs. Null or empty text yields no tokens."""
    return encode_documents(docs, load_piece_model(spark))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields no rows."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = Saved.freeing_shuffles(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.release()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
