from random import Random

import pytest

from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_corpus, generate_text
from threadloom.llm.quality import (
    filter_by_quality,
    fit_beta_prior,
    host_report,
    evaluate_documents,
)

GOOD_TEXT = generate_text(Random(0), 20)
SYMBOL_HEAVY_TEXT = GOOD_TEXT.replace(" ", "## ")


def site(source, n_good, *extra_texts):
    return [(text, source) for text in [GOOD_TEXT] * n_good + list(extra_texts)]


SITES = [
    *site("https://WWW.Spam.example/a?b", 5, *["short"] * 45),
    *site("tiny.example", 0, "short"),
    *site("fine.example:8080", 200, SYMBOL_HEAVY_TEXT, "short"),
    *site(None, 1, SYMBOL_HEAVY_TEXT),
    *(
        row
        for n in range(10)
        for row in site(f"usual{n}.example", 16, *[SYMBOL_HEAVY_TEXT] * 4)
    ),
]


def test_quality_metrics_match_python_reference(spark):
    long_text = generate_text(Random(3), 50_000, vocabulary=12)
    rows = [
        *make_edge_case_corpus(),
        (600, "a #\na #\n\n\n a #\r\n\U0001f600 |"),
        (601, long_text),
    ]
    evaluated_df = evaluate_documents(documents(spark, rows))
    metric_cols = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    expected = [(doc_id, *plain.compute_quality_metrics(text)) for doc_id, text in rows]
    assert_same_rows(evaluated_df.select("doc_id", *metric_cols), expected)


def test_blocking_or_trusting_host_requires_sufficient_evidence(spark):
    docs = documents(spark, [(n, *row) for n, row in enumerate(SITES)])
    hosts = {row.host: row for row in host_report(docs).collect()}
    verdicts = [
        hosts[f"{name}.example"].host_verdict
        for name in ("spam", "tiny", "fine", "usual0")
    ]
    assert verdicts == ["blocked", "ordinary", "trusted", "ordinary"]
    assert (hosts["fine.example"].n_symbols, hosts["fine.example"].n_too_short) == (
        1,
        1,
    )
    assert hosts["tiny.example"].host_rate < hosts["spam.example"].host_rate < 0.9


def test_host_verdicts_apply_to_rows_with_null_ids(spark):
    docs = documents(spark, [(None, *row) for row in SITES])
    filtered_df = filter_by_quality(docs)
    valid_rows = [
        (text, source)
        for text, source in SITES
        if text == GOOD_TEXT and "Spam" not in str(source)
    ]
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("text", "source"),
        [*valid_rows, (SYMBOL_HEAVY_TEXT, "fine.example:8080")],
    )


def test_recovers_beta_prior_from_moments():
    # Beta(2, 8) has variance 0.16 / 11; sampling 20 documents per host adds binomial noise.
    assert fit_beta_prior(0.2, 0.16 * (1 + 19 / 11) / 20, 1 / 20) == pytest.approx(
        (0.2, 10)
    )


def test_empty_input(spark):
    assert evaluate_documents(documents(spark, [])).collect() == []
