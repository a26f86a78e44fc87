"""Predefined queries that run the corpus operators over a folder of tables.

Where an operator returns texts or lists, these queries report their SHA-256 digests so that runs
can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.decontamination import contamination_report
from threadloom.llm.near_duplicates import group_near_duplicates
from threadloom.llm.pieces import encode_documents, load_piece_model
from threadloom.llm.pii import detect_pii, train_pii_model
from threadloom.llm.pii_examples import generate_synthetic_examples
from threadloom.llm.pii_patterns import PATTERN_KINDS
from threadloom.llm.postings import PositionalIndex
from threadloom.llm.quality import evaluate_documents
from threadloom.llm.suffix_array import remove_repeated_bytes
from threadloom.llm.suffix_trees import remove_repeated_passages
from threadloom.llm.toxicity import score_toxicity, train_toxicity_model
from threadloom.llm.warc import read_archives, write_archives
from threadloom.runtime import create_scratch_folder, repartition_small_input
from threadloom.sources.tables import table_path

_N_REMOVED = "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-grams seen in an earlier document, and hash the rest."""
    deduped_df = remove_repeated_passages(
        _read_documents(spark, data_dir), min_words=50
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", F.expr(_N_REMOVED), digest, "spans")


def quality_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether it passes rule- and host-based filtering."""
    evaluated_df = evaluate_documents(_read_documents(spark, data_dir))
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    return evaluated_df.select(
        *columns.split(), "failed_rules", "host", "host_rate", "host_verdict"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read the records back, failing on any unreadable byte range."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records_df = read_archives(
        write_archives(pages, create_scratch_folder(spark, "warc").path)
    )
    error = F.raise_error(
        F.format_string("%s at byte %d of %s", "fault", "offset", "file")
    )
    return records_df.select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        F.when(F.isnull("fault"), F.col("record_type"))
        .otherwise(error)
        .alias("record_type"),
        F.col("refers_to_page").alias("refers_to"),
        "url",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score all documents."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores_df = score_toxicity(
        docs, train_toxicity_model(docs, labels.where(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 400-byte sequences, and hash the rest."""
    return remove_repeated_bytes(
        _read_documents(spark, data_dir), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        _N_REMOVED,
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 75% overlap of five-word shingles."""
    return group_near_duplicates(_read_documents(spark, data_dir))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they decode to the original text."""
    return encode_documents(_read_documents(spark, data_dir), load_piece_model(spark))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pattern match counts and digest, and all PII spans as a string."""
    examples = generate_synthetic_examples(
        read_corpus_table(spark, data_dir, "documents")
    )
    spans_df = detect_pii(_read_documents(spark, data_dir), train_pii_model(examples))
    pattern_spans = F.filter("spans", lambda span: span.by == "pattern")

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        )

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return spans_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and report the items."""
    index = PositionalIndex.build(_read_documents(spark, data_dir))
    return contamination_report(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "spans",
        "near_items",
    )
