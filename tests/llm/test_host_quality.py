"""Test document quality metrics against brute force, and host filtering against hand-computed failure rates."""

import random
from collections import Counter

import pytest

from hazledger.llm import queries
from hazledger.llm.host_quality import (
    QUALITY_METRICS,
    fit_beta_prior,
    drop_low_quality,
    evaluate_documents,
    evaluate_hosts,
    extract_host,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    run_duckdb_query,
    split_words,
)

REFERENCE_SQL = queries.get_sql_definition("quality_verdicts")


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "\n", "a\r\n", "#|😀 "]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=n)), "c") for n in range(150)
    ]
    result_df = evaluate_documents(documents(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", *QUALITY_METRICS),
        [(row[0], *measures(row[1])) for row in rows],
    )
    assert_rows_equal(result_df, run_duckdb_query(REFERENCE_SQL, rows))


def test_value_exactly_at_threshold_passes(spark):
    repeated_text = f"{generate_text(0, 15)} {generate_text(0, 15)} "
    rows = [
        (1, generate_text(1, 19)),
        (2, generate_text(2, 20)),
        (3, repeated_text + generate_text(3, 70)),
        (4, repeated_text + generate_text(4, 69)),
    ]
    result_df = evaluate_documents(documents(spark, rows)).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows_equal(
        result_df,
        [(1, True, False), (2, False, True), (3, False, True), (4, True, False)],
    )


def test_rejects_large_host_but_keeps_small_host_with_same_failure_rate(spark):
    counts_by_host = {"spam": (120, 60), "tiny": (2, 1), None: (9, 1)} | {
        f"good{n}": (2, 38) for n in range(40)
    }
    doc_specs = [
        (host, k < n_failed)
        for host, (n_failed, n_passed) in counts_by_host.items()
        for k in range(n_failed + n_passed)
    ]
    docs_df = documents(
        spark,
        [
            (n, "short" if should_fail else generate_text(n, 25), host)
            for n, (host, should_fail) in enumerate(doc_specs)
        ],
    )
    assert_rows_equal(
        evaluate_hosts(docs_df)
        .where("host_rejected")
        .select("host", "n_docs", "too_short"),
        [("spam", 180, 120)],
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [
        (host, n_passed)
        for host, (_, n_passed) in counts_by_host.items()
        if host != "spam"
    ]
    assert_rows_equal(filtered_df.groupBy("source").count(), expected)


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(2)
    doc_counts = [rng.randint(2, 60) for _ in range(20_000)]
    hosts_df = make_df(
        spark,
        [(n, rng.binomialvariate(n, rng.betavariate(2, 8))) for n in doc_counts],
        n_docs="bigint",
        n_failed="bigint",
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_extracts_host_from_url(spark):
    urls_df = make_df(
        spark,
        [("https://WWW.Example.org:80/a?b",), ("not an address",), (None,)],
        url="string",
    )
    assert_rows_equal(
        urls_df.select(extract_host("url")), [("example.org",), (None,), (None,)]
    )


def test_empty_table(spark):
    assert (
        evaluate_documents(documents(spark, [])).collect()
        == drop_low_quality(documents(spark, [])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        queries.quality_verdicts(spark, sample_dir),
        run_duckdb_query(REFERENCE_SQL, read_sample_rows(sample_dir)),
    )
