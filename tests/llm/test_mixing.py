"""Test per-source targets, entropy-balanced sampling rates and their rounding to integer copy counts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from hazledger.llm import queries
from hazledger.llm.documents import replicate_rows, row_key
from hazledger.llm.mixing import (
    MixtureConfig,
    mix_documents,
    plan_mix,
    allocate_source_targets,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows, split_words

MIXTURE = MixtureConfig(weights=(5, 2, 1))


@pytest.fixture(scope="module")
def rows():
    """Generate three sources that differ widely in document length and in the share of texts ending in a question mark."""
    rng = random.Random(1)
    source_specs = {
        "long": (150, 300, 0.2),
        "middle": (500, 80, 0.4),
        "short": (1500, 20, 0.7),
    }
    texts = [
        (
            "w " * rng.randint(1, max_words) + "?" * (rng.random() < question_rate),
            source,
        )
        for source, (doc_count, max_words, question_rate) in source_specs.items()
        for _ in range(doc_count)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


@pytest.mark.parametrize(
    ("sizes", "weights", "total", "expected"),
    [
        ([400, 200, 200], [5, 2, 1], 800, [500, 200, 100]),
        ([10, 100, 690], [5, 2, 1], 800, [30, 300, 470]),
        ([0, 50, 40], [5, 2, 1], 90, [0, 60, 30]),
        ([10, 10, 80], [1, 1, 0], 100, [30, 30, 0]),
        ([0, 0], [5, 2], 0, [0, 0]),
    ],
)
def test_redistributes_excess_until_no_target_exceeds_its_cap(
    spark, sizes, weights, total, expected
):
    sources_df = make_df(
        spark, list(zip(sizes, weights)), source_size="bigint", weight="bigint"
    )
    assert_rows_equal(
        allocate_source_targets(sources_df, total, 3),
        zip(sizes, weights, map(float, expected)),
    )


@pytest.mark.parametrize(
    "weights", [(), (1, -1), {"a": float("nan")}, {None: float("inf")}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixtureConfig(weights)


def test_rates_meet_targets_and_balance_covariates(spark, rows):
    mixture = MixtureConfig(
        {"long": 3, "middle": 3, "short": 4}, covariates=["text LIKE '%?'"], slack=1e-6
    )
    plan = plan_mix(documents(spark, rows), mixture).toPandas().sort_values("doc_id")
    covariates = np.column_stack(
        [np.log1p(plan["size"]), [text.endswith("?") for _, text, _ in rows]]
    )
    expected_words = plan["size"] * plan.rate

    targets = plan.groupby("source").target.first()
    assert expected_words.groupby(plan.source).sum().tolist() == pytest.approx(
        targets.tolist(), rel=1e-6
    )
    assert (
        (plan["size"] * plan.copies).groupby(plan.source).sum() - targets
    ).abs().max() <= 1
    assert (
        (plan.copies >= np.floor(plan.rate)) & (plan.copies <= np.ceil(plan.rate))
    ).all()

    uniform_words = plan["size"] * plan.target / plan.source_size
    corpus_means, uniform_means, balanced_means = (
        np.average(covariates, 0, words)
        for words in (plan["size"], uniform_words, expected_words)
    )
    assert (
        np.abs(balanced_means - corpus_means)
        < np.abs(uniform_means - corpus_means) / 1000
    ).all()


def test_rates_match_reference_solver_when_cap_binds_and_balance_is_infeasible(
    spark, rows
):
    plan = plan_mix(
        documents(spark, rows),
        MixtureConfig({"long": 1, "middle": 1, "short": 3}, slack=0.1),
    ).toPandas()
    sizes = plan["size"].to_numpy()
    log_sizes = np.log1p(plan["size"].to_numpy())
    log_sizes -= np.average(log_sizes, weights=sizes)
    log_sizes /= np.sqrt(np.average(log_sizes**2, weights=sizes))
    features = np.column_stack(
        [*(plan.source == name for name in sorted(set(plan.source))), log_sizes]
    )
    target_moments = np.append(plan.groupby("source").target.first(), 0) / sizes.sum()
    dual = np.zeros(4)
    for _ in range(3000):
        rates = np.minimum(np.exp(features @ dual), 3)
        dual -= (
            (sizes * rates) @ features / sizes.sum()
            - target_moments
            + [0, 0, 0, 0.1 * dual[3]]
        )
    assert plan.rate.tolist() == pytest.approx(rates.tolist(), rel=1e-4, abs=1e-9)
    assert plan.rate.nunique() > 100 and plan.rate.max() == 3


def test_copy_counts_are_independent_of_row_order_and_partitioning(
    spark, uncoalesced, rows
):
    plan = plan_mix(documents(spark, rows), MIXTURE).collect()
    mixed_rows = mix_documents(
        documents(uncoalesced, rows[::-1]).repartition(5), MIXTURE
    ).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {
        row.doc_id: row.copies for row in plan if row.copies
    }


def test_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    plan = plan_mix(docs_df, MIXTURE).collect()
    assert_rows_equal(
        [row[:3] for row in plan],
        [
            (doc_id, len(split_words(text)), source)
            for doc_id, text, source in EDGE_CASE_ROWS
        ],
    )
    assert all(
        row.copies == (3 if row["size"] else 0) for row in plan if row.source != "b"
    )
    mixed_df = mix_documents(docs_df, MIXTURE)
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        mixed_df.select("doc_id", "source"),
        [(row.doc_id, row.source) for row in plan for _ in range(row.copies)],
    )


def test_rows_differing_only_in_extra_column_are_replicated_separately(spark):
    rows = [
        (1, "same text", None, "de"),
        (1, "same text", None, "en"),
        (2, "four words, none wanted", "other", "en"),
    ]
    docs_df = make_df(
        spark, rows, doc_id="bigint", text="string", source="string", lang="string"
    )
    assert_rows_equal(mix_documents(docs_df, MixtureConfig({None: 1})), rows[:2] * 2)


def test_heavily_replicated_row_is_spread_across_partitions(spark):
    docs_df = documents(
        spark, [(1, "often", "a"), (2, "twice", "a"), (3, "never", "a")]
    )
    copy_counts_df = docs_df.select(
        row_key(), expr("array(5003, 2, 0)[doc_id - 1] AS copies")
    )
    replicated_rows = (
        replicate_rows(docs_df, row_key(), copy_counts_df, portion=10)
        .select("doc_id", spark_partition_id())
        .collect()
    )
    assert Counter(doc_id for doc_id, _ in replicated_rows) == {1: 5003, 2: 2}
    assert (
        max(Counter(partition_id for _, partition_id in replicated_rows).values())
        < 2 * len(replicated_rows) / spark.sparkContext.defaultParallelism
    )


def test_handles_high_cardinality_skewed_sources_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = session.range(780_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + int(id % 7)) AS text",
        "if(id % 3 = 0, 'hot', string(id)) AS source",
    )
    by_source = plan_mix(
        docs_df,
        MixtureConfig({"hot": 2000} | {str(n): 1 for n in range(3000)}, budget=0.01),
    ).groupBy("source")
    totals_df = by_source.agg(
        *map(
            expr,
            (
                "max(target) AS target",
                "sum(size * rate) AS mean",
                "sum(size * copies) AS n",
            ),
        )
    )
    source_count, total_target, max_rate_error, max_word_count_error = (
        totals_df.selectExpr(
            "count(*)",
            "sum(target)",
            "max(abs(mean - target) / (1 + target))",
            "max(abs(n - target))",
        ).first()
    )
    assert (source_count, total_target) == (
        520_001,
        pytest.approx(0.01 * sum(1 + n % 7 for n in range(780_000))),
    )
    assert max_rate_error < 1e-6 and max_word_count_error <= 4


def test_assigns_weights_to_sources_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark,
        [
            (n, "w " * 30, source)
            for n, source in enumerate([None, "😀", "￿", "a", "B"])
        ],
    )
    targets_df = plan_mix(docs_df, MIXTURE).select("source", "target")
    assert_rows_equal(
        targets_df, [("B", 50.0), ("a", 20.0), ("￿", 10.0), ("😀", 50.0), (None, 20.0)]
    )


@pytest.mark.parametrize("wordless", [[], [(1, None, "a"), (2, " ", None)]])
def test_corpus_without_words(spark, wordless):
    plan = plan_mix(documents(spark, wordless), MIXTURE)
    assert_rows_equal(
        plan.select("doc_id", "target", "copies"),
        [(row[0], 0.0, 0) for row in wordless],
    )


def test_query_meets_all_source_targets(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).toPandas()
    assert_rows_equal(
        zip(plan.doc_id, plan["size"]),
        [(row[0], len(split_words(row[1]))) for row in read_sample_rows(sample_dir)],
    )
    by_source = plan.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first")
    )
    assert by_source.taken.tolist() == pytest.approx(
        by_source.target.tolist(), rel=0.01
    )
    assert (
        by_source.target.sum() == pytest.approx(plan["size"].sum())
        and (plan.taken <= 3 * plan["size"]).all()
    )
