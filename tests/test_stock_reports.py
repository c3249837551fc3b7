"""Tests for the stock and location reports, with hand-computed expected results."""

from dataclasses import replace
from decimal import Decimal

from hazledger.settings import PINNED_SETTINGS
from tests.builders import make_reports
from tests.comparison import assert_rows_equal

TWO_BINS = [{"location_id": "A"}, {"location_id": "A"}, {"location_id": "B"}]


def test_location_report_repeats_full_value_for_each_distinct_bin(spark):
    reports = make_reports(spark, stored_item=TWO_BINS)
    assert_rows_equal(reports.stock.select("Value"), [(25,)])
    assert_rows_equal(
        reports.inventory.select("location_id", "Value"), [("A", 25), ("B", 25)]
    )


def test_second_product_class_doubles_location_rows_but_not_stock(spark):
    reports = make_reports(
        spark, stored_item=TWO_BINS, hazmat_classification=[{}, {"clid": 21}]
    )
    assert_rows_equal(reports.stock.select("QtyInWarehouse"), [(10,)])
    assert_rows_equal(
        reports.inventory.select("clid", "location_id"),
        [(20, "A"), (20, "B"), (21, "A"), (21, "B")],
    )


def test_single_digit_warehouse_id_does_not_match_zero_padded_join_key(spark):
    reports = make_reports(
        spark, inventory_quantity=[{"whid": 2}], stored_item=[{"wh_id": "02"}]
    )
    assert_rows_equal(reports.inventory.select("WHID", "location_id"), [("2", None)])


def test_warehouse_ids_setting_filters_bins_but_not_stock(spark):
    tables = {"inventory_quantity": [{"whid": 43}], "stored_item": [{"wh_id": "43"}]}
    settings = replace(PINNED_SETTINGS, warehouse_ids=("43",))
    assert_rows_equal(
        make_reports(spark, **tables).inventory.select("WHID", "location_id"),
        [("43", None)],
    )
    assert_rows_equal(
        make_reports(spark, settings, **tables).inventory.select("WHID", "location_id"),
        [("43", "A")],
    )


def test_quantities_exclude_rows_without_positive_stock(spark):
    snapshot = [
        {"qtyinwarehouse": units, "qtyonhold": 1} for units in (10, 0, -3, None)
    ]
    assert_rows_equal(
        make_reports(spark, inventory_quantity=snapshot).stock.select(
            "QtyInWarehouse", "QtyOnHold"
        ),
        [(10, 1)],
    )


def test_net_quantities_subtract_sums_and_are_null_when_an_input_is_all_null(spark):
    stock_df = make_reports(
        spark,
        inventory_quantity=[{"qtyunprocessedadjustments": 1}, {"qtyinwarehouse": 5}],
        supplier_stock_product=[{"sprwholesale": Decimal(2)}],
    ).stock
    net_df = stock_df.select(
        "QtyActual", "Total_Value", "QtyActualLessCycle", "Total_Value_Less_Cycle"
    )
    assert_rows_equal(net_df, [(14, 28, None, None)])


def test_duplicate_price_doubles_quantity_and_distinct_price_adds_row(spark):
    prices = [{"sprwholesale": Decimal(price)} for price in (2, 2, 3)]
    stock_df = make_reports(spark, supplier_stock_product=prices).stock
    assert_rows_equal(
        stock_df.select("Unit_Wholesale", "QtyInWarehouse", "Value"),
        [(2, 20, 40), (3, 10, 30)],
    )


def test_duplicate_rows_multiply_quantity_without_join_explosion(spark):
    duplicates = [{}] * 2000
    stock_df = make_reports(
        spark,
        inventory_quantity=duplicates,
        stock_product=duplicates,
        catalog_supplier=duplicates,
        supplier_stock_product=duplicates,
    ).stock
    assert_rows_equal(stock_df.select("QtyInWarehouse"), [(10 * 2000**4,)])


def test_owner_accounts_are_grouped_by_supplier_with_unknown_owners_under_null(spark):
    snapshot = [
        {"ownerid": owner, "qtyinwarehouse": units}
        for owner, units in ((70, 1), (71, 2), (98, 4), (None, 6))
    ]
    stock_df = make_reports(
        spark, inventory_quantity=snapshot, catalog_supplier=[{}, {"sprownerid": 71}]
    ).stock
    assert_rows_equal(
        stock_df.select("SprOwnerSuID", "QtyInWarehouse", "Value"),
        [(7, 3, Decimal("7.5")), (None, 10, None)],
    )


def test_attributes_take_max_per_column_with_lexicographic_string_order(spark):
    declarations = [
        {"packing_group": "I", "haz_mat_weight": 9.0},
        {"packing_group": "III", "haz_mat_weight": 2.0},
        {},
    ]
    attributes_df = make_reports(
        spark, hazmat_classification=declarations
    ).product_attributes
    assert_rows_equal(
        attributes_df.select("Packing_Groupm", "Haz_Mat_Weightm"), [("III", 9.0)]
    )


def test_item_with_any_declaration_is_hazmat(spark):
    reports = make_reports(
        spark,
        hazmat_classification=[{"haz_goods": "No"}],
        inventory_quantity=[{}, {"sprid": 2}],
        stock_product=[{}, {"sprid": 2}],
    )
    assert_rows_equal(reports.stock.select("SprID"), [(1,)])
