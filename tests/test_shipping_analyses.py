"""Tests for the pick, order and declaration history analyses, with hand-computed expected results."""

from datetime import date, datetime

from hazledger.analytics import queries
from hazledger.reports.queries import pick_transactions
from tests.builders import make_rows, make_reports
from tests.comparison import assert_rows_equal

SITE = "10 - City 10"
NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)
IN_NOVEMBER = datetime(2023, 11, 15, 9)
IN_DECEMBER = datetime(2023, 12, 1)


def picked(spark, *picks, **tables):
    """Build reports from (order, item, units, time) picks. Time defaults to `IN_NOVEMBER`; items 1 to 4 are hazmat."""
    default_tables = {
        "tran_log": make_rows(
            "tran_log_id control_number item_number tran_qty start_tran_date",
            *((log_id, *pick) for log_id, pick in enumerate(picks)),
        ),
        "wms_order": make_rows("order_number", *{pick[0] for pick in picks}),
        "hazmat_classification": make_rows("sprid", 1, 2, 3, 4),
    }
    return make_reports(spark, **default_tables | tables)


def test_picks_of_non_hazmat_and_unknown_items_have_null_hazmat_tag(spark):
    reports = picked(
        spark,
        ("A", 1, 3),
        ("A", 9, 3),
        ("B", None, 3),
        ("C", 2, 3),
        ("C", 9, 3, datetime(2024, 2, 29, 0, 1)),
    )
    date_values = (date(2023, 11, 15), "November 2023", IN_NOVEMBER, NOVEMBER)
    rows = enumerate([("A", 1, 1), ("A", 9, None), ("B", None, None), ("C", 2, 2)])
    expected = [
        (log_id, *date_values, SITE, item, 3, "I", order, 900, "007", tag)
        for log_id, (order, item, tag) in rows
    ]
    assert_rows_equal(pick_transactions(spark, reports), expected)
    assert_rows_equal(
        queries.hazmat_share_of_picks(spark, reports),
        [(NOVEMBER, SITE, 4, 2, 0.5, 3, 2, 1)],
    )


def test_order_counts_in_each_pick_month_and_only_warehouse_totals_subtract_returns(
    spark,
):
    declarations = make_rows(
        "sprid packing_group haz_mat_weight",
        (1, "I", 0.5),
        (1, "II", 2.0),
        (2, "II", None),
    )
    reports = picked(
        spark,
        ("A", 1, 5),
        ("A", 1, -2),
        ("B", 2, 1),
        ("A", 1, None, IN_DECEMBER),
        hazmat_classification=declarations,
    )
    expected_by_warehouse = [
        (NOVEMBER, "November 2023", SITE, 3, 2, 2, 4),
        (DECEMBER, "December 2023", SITE, 1, 1, 1, None),
    ]
    assert_rows_equal(
        queries.monthly_warehouse_shipments(spark, reports), expected_by_warehouse
    )
    assert_rows_equal(
        queries.monthly_class_shipments(spark, reports),
        [(NOVEMBER, "3", "II", 2, 6, 10.0)],
    )


def test_trend_lags_by_calendar_month_and_is_null_before_reporting_window(spark):
    timestamps = [
        datetime(2022, 2, 28),
        datetime(2022, 3, 31),
        datetime(2023, 1, 1),
        datetime(2023, 2, 1),
        datetime(2023, 4, 1),
    ]
    result_df = queries.item_shipping_trend(
        spark, picked(spark, *(("A", 1, 2**i, ts) for i, ts in enumerate(timestamps)))
    )
    expected = [
        (1, date(2022, 2, 1), 1, None, None, 1),
        (1, date(2022, 3, 1), 2, 1, None, 3),
        (1, date(2023, 1, 1), 4, 0, None, 7),
        (1, date(2023, 2, 1), 8, 4, 1, 15),
        (1, date(2023, 4, 1), 16, 0, 0, 31),
    ]
    assert_rows_equal(result_df, expected)


def test_rolling_volume_includes_pick_on_day_28_and_excludes_it_on_day_29(spark):
    jan_1 = datetime(2023, 1, 1, 12)
    jan_10 = datetime(2023, 1, 10)
    volume_df = queries.rolling_warehouse_volume(
        spark,
        picked(spark, ("A", 1, 1, jan_1), ("B", 1, 2, jan_1), ("A", 1, 4, jan_10)),
    )
    metrics_by_date = {row.start_date: row[2:] for row in volume_df.collect()}
    assert (min(metrics_by_date), max(metrics_by_date), len(metrics_by_date)) == (
        date(2022, 2, 28),
        date(2024, 2, 29),
        732,
    )
    expected = {
        (1, 1): (3, 3, 2),
        (1, 10): (4, 7, 2),
        (1, 28): (0, 7, 2),
        (1, 29): (0, 4, 1),
        (2, 6): (0, 4, 1),
        (2, 7): (0, 0, 0),
    }
    assert {
        month_day: metrics_by_date[date(2023, *month_day)] for month_day in expected
    } == expected


def test_top_items_are_ranked_per_class_with_ties_broken_by_lowest_item_id(spark):
    declarations = make_rows(
        "sprid hazard_class", (1, "3"), (2, "3"), (3, None), (4, "8")
    )
    picks = (
        ("A", 2, 4),
        ("A", 1, 3),
        ("B", 1, 1),
        ("A", 3, 1),
        ("A", 4, 2),
        ("B", 4, -2),
    )
    result_df = queries.top_shipped_items(
        spark, picked(spark, *picks, hazmat_classification=declarations), per_class=1
    )
    assert_rows_equal(
        result_df, [(NOVEMBER, "3", 1, 1, 4, 2), (NOVEMBER, None, 1, 3, 1, 1)]
    )


def test_store_orders_are_grouped_by_parsed_number_with_unparseable_values_under_null(
    spark,
):
    orders = make_rows(
        "order_number store_order_number",
        ("A", "007"),
        ("B", " +7"),
        ("C", "12.5"),
        ("D", None),
    )
    reports = picked(
        spark,
        ("A", 1, 1),
        ("A", 2, 2),
        ("B", 1, 4),
        ("C", 1, 8),
        ("D", 1, None),
        wms_order=orders,
    )
    assert_rows_equal(
        queries.store_order_totals(spark, reports),
        [(7, 2, 1, 3, 7), (None, 2, 1, 2, 8)],
    )


def test_manifest_aggregates_items_by_hazard_and_drops_lines_with_zero_net_quantity(
    spark,
):
    declarations = make_rows(
        "sprid un_id_number", (1, "UN2"), (2, "UN2"), (3, None), (4, "UN1")
    )
    picks = (
        ("A", 1, 1),
        ("A", 2, 2),
        ("A", 3, 4),
        ("A", 4, 1),
        ("A", 4, -1),
        ("B", 1, 0),
    )
    result_df = queries.order_manifests(
        spark, picked(spark, *picks, hazmat_classification=declarations)
    )
    assert_rows_equal(
        result_df, [("A", SITE, 7, [(None, "3", None, 4), ("UN2", "3", None, 3)])]
    )


def test_outlier_pick_must_exceed_ten_times_median_positive_quantity(spark):
    result_df = queries.unusual_pick_quantities(
        spark,
        picked(spark, *(("A", 1, units) for units in (1, 1, 1, 2, 15, 16, 0, -9))),
    )
    assert_rows_equal(result_df, [(5, IN_NOVEMBER, SITE, "A", 1, 16, 1.5)])


def test_item_pair_requires_two_shared_orders_and_lift_uses_all_orders(spark):
    orders = {"A": [1, 1, 2, 3], "B": [1, 2], "C": [1], "D": [3]}
    reports = picked(
        spark, *((order, item, 1) for order, items in orders.items() for item in items)
    )
    assert_rows_equal(
        queries.co_shipped_item_pairs(spark, reports), [(1, 2, "3", "3", 2, 4 / 3)]
    )


def test_class_history_merges_same_timestamp_declarations_and_ignores_later_lower_class(
    spark,
):
    timestamps = [datetime(year, 1, 1) for year in (2020, 2021, 2022, 2023)]
    declarations = (
        (None, timestamps[0]),
        ("2.1", timestamps[1]),
        ("3", timestamps[1]),
        ("2.2", timestamps[2]),
        ("8", timestamps[3]),
        ("9", None),
    )
    result_df = queries.hazard_class_history(
        spark,
        make_reports(
            spark,
            hazmat_classification=make_rows("hazard_class loaded_at", *declarations),
        ),
    )
    assert_rows_equal(
        result_df,
        [
            (1, timestamps[0], timestamps[1], None),
            (1, timestamps[1], timestamps[3], "3"),
            (1, timestamps[3], None, "8"),
        ],
    )


def test_declaration_is_effective_from_load_time_inclusive_or_always_if_load_time_is_null(
    spark,
):
    declarations = make_rows(
        "sprid hazard_class loaded_at",
        (1, "3", IN_DECEMBER),
        (1, "8", datetime(2024, 1, 1)),
        (2, None, None),
    )
    reports = picked(
        spark,
        ("A", 1, 1),
        ("A", 1, 2, IN_DECEMBER),
        ("A", 2, 4),
        hazmat_classification=declarations,
    )
    expected = [
        (1, False, None, "8", 1, 1, IN_NOVEMBER, IN_NOVEMBER),
        (1, True, "3", "8", 1, 2, IN_DECEMBER, IN_DECEMBER),
        (2, True, None, None, 1, 4, IN_NOVEMBER, IN_NOVEMBER),
    ]
    assert_rows_equal(queries.classification_at_pick_time(spark, reports), expected)
