"""Check that each named query with a SQL definition matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from hazledger.named import get_named_queries, sql_definitions, build_standalone_sql
from tests.comparison import assert_matches_sql, connect_duckdb

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_definitions()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each is a sequence of jobs too small to saturate the cores."""
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sessions = {"broadcast": spark, "shuffled": shuffle_session}

    def run_comparison(name: str, data_dir: str, join_strategy: str) -> None:
        result_df = QUERIES[name](sessions[join_strategy], data_dir)
        assert_matches_sql(result_df, build_standalone_sql(name), data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not [operator for operator in SLOW_OPERATORS if operator in plan]

    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.originalname == "test_query_matches_sql":
            params = item.callspec.params
            data_dir = request.getfixturevalue(params["extracts"])
            futures[item.nodeid] = pool.submit(
                run_comparison, params["name"], data_dir, params["joins"]
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize(
    ("extracts", "joins"),
    [
        ("messy_dir", "broadcast"),
        ("messy_dir", "shuffled"),
        ("sample_dir", "broadcast"),
        ("empty_dir", "broadcast"),
    ],
)
def test_query_matches_sql(request, comparisons, name, extracts, joins):
    comparisons[request.node.nodeid].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_extracts(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_every_sql_definition_returns_rows_for_messy_extracts(messy_dir):
    with connect_duckdb(messy_dir) as connection:
        assert [
            name
            for name in QUERIES_WITH_SQL
            if not connection.sql(build_standalone_sql(name)).fetchall()
        ] == []
