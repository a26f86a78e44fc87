"""Rule-based quality filtering using per-host failure rates. Everything runs in the JVM.

Rules evaluate individual documents, but low-quality content tends to cluster by site. Failures are
therefore aggregated per host, and the host's failure rate determines how its documents are
filtered. Most hosts have too few documents for a reliable raw rate, so each rate is shrunk towards
a beta prior fitted to all hosts (empirical Bayes).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.llm.corpus import ROW_KEY, decode_doc_id, let, row_key
from threadloom.operators.skew import lookup_join
from threadloom.runtime import Saved

BLOCKED = "blocked"
ORDINARY = "ordinary"
TRUSTED = "trusted"

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
# Bounds on the prior strength (effective sample size, in documents).
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents (with ratios in percent) and hosts.

    Minimum word count and maximum repetition are the *base* rules, enforced even for trusted hosts.
    To be blocked or trusted, a host must clear the threshold by ``certainty`` standard deviations.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 30
    max_dup_line_percent: int = 50
    max_mean_word_chars: int = 30
    max_host_failure_rate: float = 0.5
    certainty: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the text metric columns."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "dup_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
            "long_words": F.col("word_chars") > self.max_mean_word_chars * n_words,
        }


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document (doc_id, text, source) using the rules and its host's verdict.

    Returns one row per input row: ``doc_id``, the metrics from ``compute_text_metrics``,
    ``failed_rules``, ``base_failed``, ``host``, ``host_rate``, ``host_verdict`` and ``kept``.
    Documents from blocked hosts are always rejected, those from ordinary hosts if they fail any
    rule, and those from trusted hosts only if they fail a base rule.

    Null or empty text has no words and fails as too short; long texts are not truncated. A
    document without a source has no host and is treated as ordinary. Duplicate rows are counted
    separately, and IDs may be null.
    """
    evaluated_df = _evaluate_quality(docs, rules)
    return evaluated_df.select(
        decode_doc_id().alias("doc_id"), *evaluated_df.drop(*ROW_KEY).columns
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their input columns."""
    host = F.struct("host").alias("origin")
    rejected_df = (
        _evaluate_quality(docs, rules).where("NOT kept").select(*ROW_KEY, host)
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"), *row_key(), extract_host("source").alias("host")
    )
    accepted_df = keyed_df.select("row", *ROW_KEY, host).join(
        rejected_df, rejected_df.columns, "left_anti"
    )
    return accepted_df.select("row.*")


def host_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each host's document count, total and per-rule failures, smoothed rate and verdict."""
    return _evaluate_hosts(_apply_rules(docs, rules), rules)


def extract_host(source: str) -> Column:
    """Extract the lowercase domain of a URL or hostname, without ``www.``; null if missing."""
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return F.nullif(F.regexp_extract(F.lower(source), host_pattern, 1), F.lit(""))


def compute_text_metrics(text: Column) -> Column:
    """Return a generator expression that produces one row of metrics for the quality rules.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and
    ``n_repeat_words`` (words covered by 5-grams that occur more than once).
    """
    text = F.coalesce(text, F.lit(""))
    words_and_lines = F.struct(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def compute_counts(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.array_join(parts.words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(parts.lines),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": let(_word_ngrams(parts.words), _count_repeat_words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return F.inline(F.transform(F.array(words_and_lines), compute_counts))


def _word_ngrams(words: Column) -> Column:
    def build_ngram(first_word: Column, i: Column) -> Column:
        return F.concat_ws(
            " ", first_word, *(words[i + k] for k in range(1, _WINDOW_WORDS))
        )

    n_windows = F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    return F.transform(F.slice(words, 1, n_windows), build_ngram)


def _count_repeat_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent. Each contributes its words only up to the start of the next
    duplicate n-gram in the text, so overlaps are not double-counted.
    """

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.window.isin(
                F.get(ordered, i - 1).window, F.get(ordered, i + 1).window
            )

        return F.sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    n_covered = let(
        let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_covered
    ).otherwise(0)


def _apply_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    failures = rules.failures()
    failed_rules = F.array(*(F.when(fails, name) for name, fails in failures.items()))
    metrics_df = docs.select(
        *row_key(), extract_host("source").alias("host"), "text"
    ).select(*ROW_KEY, "host", compute_text_metrics(F.col("text")))
    return metrics_df.select(
        "*",
        F.array_compact(failed_rules).alias("failed_rules"),
        (failures["too_short"] | failures["repetitive"]).alias("base_failed"),
    )


def _evaluate_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics_df = Saved(_apply_rules(docs, rules)).rows
    hosts_df = _evaluate_hosts(metrics_df, rules).select(
        "host", "host_rate", "host_verdict"
    )
    joined_df = lookup_join(metrics_df, hosts_df, "host", "left").fillna(
        {"host_verdict": ORDINARY}
    )
    verdict = F.col("host_verdict")
    passes_all = F.size("failed_rules") == 0
    is_accepted = (
        (verdict != BLOCKED)
        & ~F.col("base_failed")
        & (passes_all | (verdict == TRUSTED))
    )
    return joined_df.withColumn("kept", is_accepted)


def _evaluate_hosts(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    counts_df = (
        metrics_df.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
            *(
                F.count_if(fails).alias(f"n_{name}")
                for name, fails in rules.failures().items()
            ),
        )
    )
    raw_rate = F.col("n_failed") / F.col("n_docs")
    moments = {"mean": F.avg(raw_rate), "variance": F.var_pop(raw_rate)}
    host_stats = Saved(counts_df, **moments, noise=F.avg(1 / F.col("n_docs")))
    mean, strength = fit_beta_prior(
        **{name: v or 0.0 for name, v in host_stats.measured.items()}
    )

    posterior_strength = F.col("n_docs") + strength
    rate = (F.col("n_failed") + mean * strength) / posterior_strength
    margin = rules.certainty * F.sqrt(rate * (1 - rate) / (posterior_strength + 1))
    # Block only worse-than-average hosts, so a low-quality corpus does not lose its better hosts.
    verdict = (
        F.when(rate - margin > max(rules.max_host_failure_rate, mean), BLOCKED)
        .when(rate + margin < min(rules.max_host_failure_rate, mean) / 2, TRUSTED)
        .otherwise(ORDINARY)
    )
    return host_stats.rows.select(
        "*", rate.alias("host_rate"), verdict.alias("host_verdict")
    )


def fit_beta_prior(mean: float, variance: float, noise: float) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments.

    ``mean`` and ``variance`` describe the raw host failure rates. ``noise`` is the mean of
    1 / n_docs: the fraction of the maximum possible variance expected from sampling noise alone.
    """
    max_variance = mean * (1 - mean)
    between_host_variance = variance - max_variance * noise
    if between_host_variance <= 1e-12:
        return mean, _STRONGEST_PRIOR
    strength = max_variance * (1 - noise) / between_host_variance - 1
    return mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
