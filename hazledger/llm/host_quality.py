"""Document-level and host-level quality filtering, using only DataFrame functions.

Each document is checked against four rules. Failing `too_short` or `too_repetitive` rejects the document directly.
All four count towards its host's failure rate. That rate is smoothed with a beta prior fitted to all hosts, so a
small host is not rejected over a few bad pages. If the smoothed rate exceeds the threshold, all of the host's
documents are dropped.

Null or blank text has no words and fails `too_short`. Documents without a host get only the document-level checks.
Duplicate rows are counted separately, and a value exactly at a threshold passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_samp,
    when,
)

from hazledger.llm.documents import WORD_PATTERN, bind_once, stored, sanitize_text
from hazledger.operators.joins import join_skewed

SYMBOL_PATTERN = "[#*$%&|<>]"
NGRAM_SIZE = 8
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Minimum and maximum prior strength (alpha + beta), as a pseudo-count of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Percentages are relative to a document's word count or its non-blank line count."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 50
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a predicate on the metric columns that is true when a document fails the rule."""
        n_words = col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "too_repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "too_many_symbols": 100 * col("n_symbols")
            > self.max_symbol_percent * n_words,
            "too_many_dup_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
        }


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading 'www.', or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, `QUALITY_METRICS`, `base_failed`, `kept`, and `host` with its rate and verdict."""
    return _add_quality_flags(docs, ["doc_id"], host, rules).select(
        "row.doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass both the document-level and host-level filters."""
    return _add_quality_flags(docs, ["*"], host, rules).where("kept").select("row.*")


def evaluate_hosts(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's `n_docs`, `n_failed`, per-rule failure counts, `host_failure_rate` and `host_rejected`."""
    return _compute_host_verdicts(
        _compute_quality_metrics(docs, ["doc_id"], host), rules
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior's (alpha, beta) to the `n_failed` and `n_docs` of all hosts, using the method of moments.

    Only variance in excess of binomial noise is attributed to real differences between hosts. If it cannot be
    estimated (a single host, one document per host, no failures or only failures), the minimum strength is used.
    """
    rate = col("n_failed") / col("n_docs")
    mean, variance, noise = host_stats.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_docs"))
    ).first()
    mean, (strength, max_strength) = mean or 0.0, PRIOR_STRENGTH_BOUNDS
    if variance is not None and 0 < mean < 1 and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = max(1 / max(correlation, 1 / (1 + max_strength)) - 1, strength)
    return mean * strength, (1 - mean) * strength


def _add_quality_flags(
    docs: DataFrame,
    passthrough_cols: Sequence[str],
    host: Column | str,
    rules: QualityRules,
) -> DataFrame:
    metrics_df = stored(
        _compute_quality_metrics(docs, passthrough_cols, host), "measured"
    )
    verdicts = _compute_host_verdicts(metrics_df, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    failures = rules.failures()
    return (
        join_skewed(metrics_df, verdicts, "host", "left")
        .withColumn("host_rejected", coalesce("host_rejected", lit(False)))
        .withColumn("base_failed", failures["too_short"] | failures["too_repetitive"])
        .withColumn("kept", expr("NOT (base_failed OR host_rejected)"))
    )


def _compute_host_verdicts(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    failures = rules.failures()
    rule_counts = [count_if(failed).alias(name) for name, failed in failures.items()]
    n_failed = count_if(greatest(*failures.values())).alias("n_failed")
    by_host = (
        metrics_df.where("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("n_docs"), n_failed, *rule_counts)
    )
    host_stats = stored(by_host, "hosts")
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
    return host_stats.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def _compute_quality_metrics(
    docs: DataFrame, passthrough_cols: Sequence[str], host: Column | str
) -> DataFrame:
    """Return `passthrough_cols` packed into the struct `row`, plus `host`, the `QUALITY_METRICS` and `n_lines`."""
    host = col(host) if isinstance(host, str) else host
    texts = docs.select(
        struct(*passthrough_cols).alias("row"),
        host.cast("string").alias("host"),
        sanitize_text().alias("text"),
    )

    def build_metrics(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > NGRAM_SIZE,
                bind_once(_word_ngrams(words), _count_repeated_words),
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    all_words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )
    return texts.select("row", "host", inline(array(metrics)))


def _word_ngrams(words: Column) -> Column:
    """Return each n-gram of `NGRAM_SIZE` words as a string. Avoids `slice`, which copies the whole array per n-gram."""
    starts = sequence(lit(0), size(words) - NGRAM_SIZE)
    return transform(
        starts,
        lambda start: concat_ws(
            " ", *(get(words, start + k) for k in range(NGRAM_SIZE))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == get(sorted_ngrams, i - 1).window) | (
                entry.window == get(sorted_ngrams, i + 1).window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts, lambda start, i: least(lit(NGRAM_SIZE), get(starts, i + 1) - start)
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    sorted_ngrams = sort_array(
        transform(
            windows, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        bind_once(bind_once(sorted_ngrams, find_duplicate_starts), count_covered_words)
    )
