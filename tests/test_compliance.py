"""Example-based tests for the compliance checks on shipments, pick locations and hazmat declarations."""

from datetime import date, datetime

from hazledger.analytics import queries as analytics
from hazledger.quality import queries as quality
from tests.builders import make_reports
from tests.comparison import assert_rows_equal


def test_lithium_verdict_uses_net_quantity_and_handles_missing_weights(spark):
    picks_by_order = {
        "at limit": [(1, 4), (1, -2)],
        "over": [(1, 3), (2, 1)],
        "open": [(1, 1), (2, 1)],
        "none": [(3, 9)],
    }
    reports = make_reports(
        spark,
        hazmat_classification=[
            {"lithium_battery": " y", "weight_cells_batts": float("nan")},
            {"lithium_battery": "no", "weight_cells_batts": 2.5},
            {"sprid": 2, "lithium_battery": "Yes", "weight_cells_batts": 0.0},
            {"sprid": 3, "weight_cells_batts": 9.0},
        ],
        wms_order=[{"order_number": order} for order in picks_by_order],
        tran_log=[
            {"control_number": order, "item_number": item, "tran_qty": units}
            for order, lines in picks_by_order.items()
            for item, units in lines
        ],
    )
    assert_rows_equal(
        analytics.lithium_battery_orders(spark, reports).select(
            "order_number", "battery_weight", "verdict"
        ),
        [
            ("at limit", 5.0, "within_limit"),
            ("over", 7.5, "over_limit"),
            ("open", 2.5, "unknown"),
        ],
    )


def test_pick_duplicated_by_join_fanout_is_counted_once(spark):
    reports = make_reports(
        spark,
        hazmat_classification=[{"lithium_battery": "Yes", "weight_cells_batts": 1.0}],
        bin_location=[{}, {"item_hu_indicator": "H"}],
        wms_order=[{}, {"order_id": 901}],
    )
    assert reports.shipping.count() == 4
    lithium_orders_df = analytics.lithium_battery_orders(spark, reports).select(
        "units", "battery_weight", "verdict"
    )
    assert_rows_equal(lithium_orders_df, [(3, 3.0, "within_limit")])
    assert_rows_equal(
        quality.undocumented_shipments(spark, reports).select("units"), [(3,)]
    )


def test_item_is_documented_if_combined_declarations_have_valid_fields(spark):
    reports = make_reports(
        spark,
        hazmat_classification=[
            {"un_id_number": "un 7120", "hazard_class": None},
            {"un_id_number": "N/A", "hazard_class": "Class 3", "haz_mat_weight": 1.0},
            {"sprid": 2, "un_id_number": "N/A", "haz_mat_weight": -1.0},
            {"sprid": 3, "haz_goods": "No"},
        ],
        tran_log=[{"item_number": item} for item in (1, 2, 3)],
    )
    undocumented_df = quality.undocumented_shipments(spark, reports).drop("last_pick")
    assert_rows_equal(undocumented_df, [(2, True, False, True, 1, 3)])


def test_summary_duplicates_units_per_variant_and_order_total_per_row(spark):
    reports = make_reports(
        spark,
        hazmat_classification=[{}, {"prname": "Crimson Paint"}],
        tran_log=[{}, {"tran_qty": 4, "start_tran_date": datetime(2023, 12, 1)}],
    )
    assert_rows_equal(
        quality.shipment_summary_overstatement(spark, reports),
        [(date(2023, 11, 1), 1, 3, 2, 6, 14), (date(2023, 12, 1), 1, 4, 2, 8, 14)],
    )


def test_only_recent_picks_from_unrecorded_bins_are_flagged(spark):
    recent_pick = {"start_tran_date": datetime(2024, 2, 1)}
    other_bin_pick = recent_pick | {"location_id": "B"}
    log_rows = [
        recent_pick,
        other_bin_pick,
        other_bin_pick | {"loaded_at": None},
        other_bin_pick | {"item_number": 2},
        {"location_id": "C"},
    ]
    unrecorded_df = quality.picks_from_unrecorded_bins(
        spark, make_reports(spark, tran_log=log_rows)
    )
    assert_rows_equal(unrecorded_df, [("10", "B", 1, 1, 3, datetime(2024, 2, 1))])


def test_declared_class_matching_any_product_listing_is_not_a_mismatch(spark):
    reports = make_reports(
        spark,
        product=[{}, {"clids": [None, 21]}],
        hazmat_classification=[
            {},
            {"clid": 21},
            {"clid": 22},
            {"clid": None},
            {"prsku": "unknown", "clid": 22},
        ],
    )
    assert_rows_equal(
        quality.declared_product_class_mismatches(spark, reports).select(
            "prsku", "clid"
        ),
        [("P1", 22)],
    )
