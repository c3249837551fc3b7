"""Test exact deduplication against hand-computed results and the reference SQL."""

from pyspark.sql.functions import length

from hazledger.llm import queries
from hazledger.llm.exact_copies import (
    _aggregate_duplicates,
    _prepare_candidates,
    drop_exact_duplicates,
    mark_exact_duplicates,
    sha256,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    physical_plan,
    read_sample_rows,
    run_duckdb_query,
)

REFERENCE_SQL = queries.get_sql_definition("exact_copies")
ROWS = [
    (5, "a b"),
    (6, "a  b"),
    (4, "ab \n"),
    (3, "A b"),
    (2, "a\xa0b"),
    (1, None),
    (None, " "),
    (7, "\t"),
    (8, "ba"),
]
DUPLICATE_GROUPS = [
    *[(5, 4, 3, False), (6, 4, 3, False), (4, 4, 3, True)],
    *[(1, 7, 3, False), (None, 7, 3, False), (7, 7, 3, True)],
    *[(3, 3, 1, True), (2, 2, 1, True), (8, 8, 1, True)],
]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    assert_rows_equal(
        mark_exact_duplicates(documents(spark, ROWS)).drop("digest"), DUPLICATE_GROUPS
    )


def test_hash_collisions_do_not_merge_different_texts(spark):
    docs_df = documents(spark, ROWS)
    assert_rows_equal(
        mark_exact_duplicates(docs_df, salts=2, digest=length).drop("digest"),
        DUPLICATE_GROUPS,
    )
    assert_rows_equal(
        drop_exact_duplicates(docs_df, digest=length).select("doc_id"),
        [(4,), (7,), (3,), (2,), (8,)],
    )


def test_edge_cases_match_reference_sql_and_preserve_schema(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    expected = run_duckdb_query(REFERENCE_SQL, EDGE_CASE_ROWS)
    assert_rows_equal(mark_exact_duplicates(docs_df), expected)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )


def test_hot_key_is_partially_aggregated_before_both_shuffles(spark):
    docs_df = spark.range(0, 30_000, numPartitions=12).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', id || 'x') AS text"
    )
    groups_df = _aggregate_duplicates(_prepare_candidates(docs_df, sha256), salts=4)
    plan = physical_plan(groups_df)
    assert plan.count("Exchange") == plan.count("partial_min") == 2
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert_rows_equal(
        groups_df.where("group_size > 1").select("rank.key.doc_id", "group_size"),
        [(0, 10_000)],
    )


def test_empty_table(spark):
    assert (
        mark_exact_duplicates(documents(spark, [])).collect()
        == drop_exact_duplicates(documents(spark, [])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        queries.exact_copies(spark, sample_dir),
        run_duckdb_query(REFERENCE_SQL, read_sample_rows(sample_dir)),
    )
