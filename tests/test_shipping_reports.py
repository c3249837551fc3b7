"""Tests for the shipping report and the shipment summary, with hand-computed expected results."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from hazledger import Settings
from hazledger.reports.shipping import build_shipment_summary
from hazledger.settings import PINNED_SETTINGS
from hazledger.sources.scratch import materialize
from tests.builders import make_reports
from tests.comparison import assert_rows_equal


def make_shipment_summary(spark, **tables):
    reports = make_reports(spark, **tables)
    return build_shipment_summary(reports.shipping, reports.inventory)


def make_picks_at(*timestamps):
    return [
        {"tran_log_id": log_id, "start_tran_date": ts}
        for log_id, ts in enumerate(timestamps)
    ]


def test_pick_is_enriched_with_day_month_warehouse_and_order(spark):
    date_values = (
        date(2023, 11, 15),
        "November 2023",
        datetime(2023, 11, 15, 9),
        date(2023, 11, 1),
    )
    assert_rows_equal(
        make_reports(spark).shipping,
        [(1, *date_values, "10 - City 10", 1, 3, "I", "W1", 900, "007", 1)],
    )


@pytest.mark.parametrize(
    ("open_ended", "kept"), [(False, [(1,), (2,)]), (True, [(1,), (2,), (3,)])]
)
def test_reporting_window_bounds_are_inclusive_at_midnight(spark, open_ended, kept):
    tran_log = make_picks_at(
        datetime(2022, 2, 27, 23, 59),
        datetime(2022, 2, 28),
        datetime(2024, 2, 29),
        datetime(2024, 2, 29, 6),
    )
    reports = make_reports(
        spark, replace(PINNED_SETTINGS, open_ended=open_ended), tran_log=tran_log
    )
    assert_rows_equal(reports.shipping.select("tran_log_id"), kept)


def test_run_date_defaults_to_today(spark):
    tran_log = make_picks_at(
        *(datetime.now() + timedelta(days) for days in (-800, -2, 2))
    )
    assert_rows_equal(
        make_reports(spark, Settings(), tran_log=tran_log).shipping.select(
            "tran_log_id"
        ),
        [(1,)],
    )


def test_months_pick_type_and_order_types_are_configurable(spark):
    tables = {"tran_log": [{"tran_type": "302"}], "wms_order": [{"type_id": 5}]}
    matching_settings = replace(
        PINNED_SETTINGS, months=4, pick_type="302", order_types=(5,)
    )
    assert make_reports(spark, matching_settings, **tables).shipping.count() == 1
    for override in ({"months": 3}, {"pick_type": "301"}, {"order_types": (38,)}):
        assert make_reports(
            spark, replace(matching_settings, **override), **tables
        ).shipping.isEmpty()


@pytest.mark.parametrize(
    ("indicators", "totals"), [("II", [(3,)]), ("IH", [(6,), (6,)])]
)
def test_bin_with_two_distinct_indicators_double_counts_picks(
    spark, indicators, totals
):
    bins = [{"item_hu_indicator": indicator} for indicator in indicators]
    assert_rows_equal(
        make_shipment_summary(spark, bin_location=bins).select("Total_hazmat"), totals
    )


def test_deduplicates_redelivered_pick_but_keeps_distinct_picks_with_same_id(spark):
    tran_log = [{}, {"loaded_at": datetime(2024, 1, 1)}, {"tran_qty": 4}]
    assert_rows_equal(
        make_reports(spark, tran_log=tran_log).shipping.select(
            "tran_log_id", "tran_qty"
        ),
        [(1, 3), (1, 4)],
    )


def test_order_total_sums_hazmat_picks_and_ignores_product_class_fan_out(spark):
    summary_df = make_shipment_summary(
        spark,
        tran_log=[
            {},
            {"item_number": 2, "tran_qty": 4},
            {"item_number": 3, "tran_qty": 50},
        ],
        hazmat_classification=[{}, {"clid": 21}, {"sprid": 2}],
    )
    assert_rows_equal(
        summary_df.select("item_number", "Total_hazmat"), [(1, 7), (1, 7), (2, 7)]
    )


def test_pick_of_sold_out_item_is_kept_with_null_attributes(spark):
    (row,) = make_shipment_summary(
        spark, inventory_quantity=[{"qtyinwarehouse": 0}]
    ).collect()
    assert row.tran_qty == 3
    assert row[-12:] == (None,) * 12


def test_warehouse_without_city_has_null_label(spark):
    reports = make_reports(
        spark, code_list=[{"list_name": "warehouse", "code_text": "10"}]
    )
    assert_rows_equal(reports.shipping.select("Warehouse"), [(None,)])


def test_unparseable_store_order_number_becomes_null_and_row_is_kept(spark):
    expected_by_input = {
        "007": 7,
        " +8\t": 8,
        "A12": None,
        "12.5": None,
        "1e3": None,
        "": None,
        "9223372036854775808": None,
    }
    summary_df = make_shipment_summary(
        spark, wms_order=[{"store_order_number": text} for text in expected_by_input]
    )
    assert_rows_equal(
        summary_df.select("store_order_number", "Store_order_num_int"),
        expected_by_input.items(),
    )


def test_summary_is_unchanged_when_hot_key_attributes_are_broadcast(spark):
    # Items 1 and 3 are hot keys, and 3 is sold out. Item 2 has too many variants to qualify, and item 4 too few picks.
    pick_counts = {1: 120, 2: 110, 3: 105, 4: 2}
    variant_counts = {1: 2, 2: 17, 3: 1, 4: 1}
    tables = {
        "tran_log": [
            {"item_number": item, "tran_log_id": i}
            for item in pick_counts
            for i in range(pick_counts[item])
        ],
        "hazmat_classification": [
            {"sprid": item, "clid": i}
            for item in variant_counts
            for i in range(variant_counts[item])
        ],
        **dict.fromkeys(
            ("inventory_quantity", "stock_product"),
            [{"sprid": item} for item in (1, 2, 4)],
        ),
    }
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8")
    reports = make_reports(session, **tables)
    summary_df = build_shipment_summary(
        materialize(reports.shipping, "picks"), materialize(reports.inventory, "stock")
    )
    assert "Union" in summary_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(
        summary_df.groupBy("item_number", "SprID", "Total_hazmat").count(),
        [(1, 1, 1011, 240), (2, 2, 1011, 1870), (3, None, 1011, 105), (4, 4, 1011, 2)],
    )
