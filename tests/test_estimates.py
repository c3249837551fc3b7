"""Compare sketch-based estimates and stratified samples with exact counts."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from hazledger import Reports
from hazledger.analytics import estimates, queries
from hazledger.analytics.orders import sample_orders_for_audit
from hazledger.settings import PINNED_SETTINGS
from hazledger.sources.scratch import materialize
from tests.builders import make_reports
from tests.comparison import assert_rows_equal, connect_duckdb


@pytest.fixture(scope="module", params=["messy_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def shipping(spark, data_dir):
    return materialize(
        Reports.from_folder(spark, data_dir, PINNED_SETTINGS).shipping, "shipping"
    )


@pytest.fixture(scope="module")
def picks(shipping):
    return shipping.collect()


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(shipping, picks):
    groups = defaultdict(list)
    for pick in picks:
        warehouse, month = pick.Warehouse, pick.tran_date
        for key in (
            ("warehouse_month", warehouse, month),
            ("warehouse", warehouse, None),
            ("month", None, month),
            ("total", None, None),
        ):
            groups[key].append(pick)
    actual = estimates.estimate_distinct_orders(shipping).collect()
    assert_rows_equal(
        [row[:4] for row in actual],
        [(*key, len(group_picks)) for key, group_picks in groups.items()],
    )
    for row in actual:
        for estimate, column in (
            (row.approx_orders, "order_number"),
            (row.approx_items, "item_number"),
        ):
            assert estimate == pytest.approx(
                len({pick[column] for pick in groups[row[:3]]}), rel=0.05, abs=2
            )


def test_approx_quantiles_are_order_totals_within_rank_error(shipping, picks):
    picks_by_order = defaultdict(list)
    totals_by_month = defaultdict(list)
    for pick in picks:
        picks_by_order[pick.order_number].append(pick)
    for lines in picks_by_order.values():
        if units := [line.tran_qty for line in lines if line.tran_qty is not None]:
            totals_by_month[min(line.tran_date for line in lines)].append(sum(units))

    actual = estimates.estimate_order_size_quantiles(shipping).collect()
    expected = [
        (month, len(totals), max(totals)) for month, totals in totals_by_month.items()
    ]
    assert_rows_equal(
        [(row.tran_date, row.order_count, row.max_units) for row in actual], expected
    )
    for row in actual:
        totals = totals_by_month[row.tran_date]
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in totals
            assert sum(total < value for total in totals) <= (quantile + 0.001) * len(
                totals
            )
            assert sum(total <= value for total in totals) >= math.floor(
                (quantile - 0.001) * len(totals)
            )


def test_frequent_items_are_detected_with_hazmat_flag(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        picked_items = connection.sql(
            "SELECT item_number FROM tran_log WHERE tran_type = '301' AND item_number IS NOT NULL"
        )
        counts = Counter(item for (item,) in picked_items.fetchall())
        hazmat_items = {
            item
            for (item,) in connection.sql(
                "SELECT sprid FROM hazmat_classification"
            ).fetchall()
        }
    actual = queries.approx_frequent_items(spark, data_dir).collect()
    total = counts.total()
    assert {row.item_number for row in actual} >= {
        item for item in counts if counts[item] >= 0.005 * total
    }
    for item, estimate, total_picks, is_hazmat in actual:
        assert counts[item] >= 0.004 * total
        assert estimate == pytest.approx(counts[item], abs=0.0005 * total)
        assert (total_picks, is_hazmat) == (total, item in hazmat_items)


def test_frequent_items_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 1000 < 333 THEN 1 WHEN id % 1000 < 338 THEN 2 WHEN id % 1000 < 341 THEN 3 ELSE id END"
    picks_df = spark.range(1_000_000, numPartitions=5).selectExpr(
        f"{item_expr} AS item_number"
    )
    actual = estimates.estimate_frequent_items(
        picks_df, make_reports(spark).declarations
    ).collect()
    assert {row.item_number: row.approx_picks for row in actual} == pytest.approx(
        {1: 333_000, 2: 5000}, abs=500
    )


def test_sample_draws_distinct_orders_uniformly_from_every_stratum(shipping, picks):
    strata = defaultdict(set)
    samples = defaultdict(list)
    for pick in picks:
        strata[pick.Warehouse, pick.tran_date].add(pick.order_number)
    for row in sample_orders_for_audit(shipping).collect():
        samples[row[:2]].append(row)

    relative_ranks = []
    for stratum, orders in strata.items():
        sample_size = min(5, len(orders))
        assert sorted((row.draw, row.stratum_orders) for row in samples[stratum]) == [
            (n + 1, len(orders)) for n in range(sample_size)
        ]
        assert (
            len({row.order_number for row in samples[stratum]} & orders) == sample_size
        )
        relative_ranks += [
            (sorted(orders).index(row.order_number) + 0.5) / len(orders)
            for row in samples[stratum]
        ]
    assert fmean(relative_ranks) == pytest.approx(0.5, abs=0.05)


def test_sample_depends_on_seed_but_not_on_partitioning(shipping):
    sample = sample_orders_for_audit(shipping, seed=1).collect()
    assert_rows_equal(
        sample_orders_for_audit(shipping.union(shipping).repartition(7), seed=1), sample
    )
    assert set(sample_orders_for_audit(shipping, seed=2).collect()) != set(sample)
