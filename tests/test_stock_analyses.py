"""Tests for the stock, bin and supplier analyses, with hand-computed expected results. Unit price defaults to 2.50."""

from datetime import datetime
from decimal import Decimal

from hazledger.analytics import queries
from tests.builders import make_rows, make_reports
from tests.comparison import assert_rows_equal

NAN = float("nan")


def make_stock(spark, *stock_rows, **tables):
    """Build reports from (item, warehouse, units) rows, all available. Items 1 to 4 are hazmat; item 4 has no price."""
    default_tables = {
        "inventory_quantity": make_rows(
            "sprid whid qtyinwarehouse qtyavailableforsale",
            *((*row, row[2]) for row in stock_rows),
        ),
        "stock_product": make_rows(
            "sprid sprprsku item_id",
            *((item, f"P{item}", item) for item in (1, 2, 3, 4)),
        ),
        "supplier_stock_product": make_rows("sprid", 1, 2, 3),
        "hazmat_classification": make_rows("sprid", 1, 2, 3, 4),
    }
    return make_reports(spark, **default_tables | tables)


def test_grain_distinguishes_subtotal_from_null_class(spark):
    declarations = make_rows("sprid hazard_class", (1, "2.1"), (1, "3"), (4, None))
    reports = make_stock(
        spark, (1, 10, 2), (1, 2, 4), (4, 10, 8), hazmat_classification=declarations
    )
    expected = [
        ("warehouse_class", "10", "3", 1, 2, 2, 5),
        ("warehouse_class", "2", "3", 1, 4, 4, 10),
        ("warehouse_class", "10", None, 1, 8, 8, None),
        ("warehouse", "10", None, 2, 10, 10, 5),
        ("warehouse", "2", None, 1, 4, 4, 10),
        ("class", None, "3", 1, 6, 6, 15),
        ("class", None, None, 1, 8, 8, None),
        ("total", None, None, 2, 14, 14, 15),
    ]
    assert_rows_equal(queries.stock_by_warehouse_and_class(spark, reports), expected)


def test_stock_weight_uses_max_declared_weight_even_if_invalid(spark):
    declarations = make_rows(
        "sprid un_id_number haz_mat_weight",
        (1, "UN1", 2.0),
        (1, None, 0.5),
        (2, "UN1", 9.0),
        (2, "UN1", NAN),
        (3, "un1", 0.0),
    )
    reports = make_stock(
        spark, (1, 10, 3), (2, 10, 5), (3, 10, 7), hazmat_classification=declarations
    )
    expected = [("10", "UN1", None, 2, 8, 6.0, 5), ("10", "un1", None, 1, 7, None, 7)]
    assert_rows_equal(queries.stock_weight_by_un_number(spark, reports), expected)


def test_item_is_lithium_battery_if_any_declaration_is_flagged_yes(spark):
    declarations = make_rows(
        "sprid lithium_battery battery_comp weight_cells_batts",
        *(
            (1, " Y ", None, None),
            (1, "no", "ion", 0.5),
            (2, "YES", "ion", -1.0),
            (3, "yes!", "ion", 1.0),
        ),
    )
    reports = make_stock(
        spark, (1, 10, 4), (2, 10, 6), (3, 10, 9), hazmat_classification=declarations
    )
    assert_rows_equal(
        queries.lithium_battery_stock(spark, reports), [("10", "ion", None, 2, 10, 2.0)]
    )


def test_unknown_owners_are_grouped_together_with_null_stock_value(spark):
    quantities = make_rows(
        "whid ownerid qtyunprocessedadjustments qtyunprocessedcyclecount",
        (10, 70, 4, 2),
        (10, 98, 0, 0),
        (2, None, 0, 0),
    )
    expected = [
        (7, "Seven", 1, 1, 10, 0, 25, 20, 15, 10),
        (None, None, 1, 2, 20, 20, None, None, None, None),
    ]
    assert_rows_equal(
        queries.stock_value_by_owner(
            spark, make_reports(spark, inventory_quantity=quantities)
        ),
        expected,
    )


def test_rankings_break_ties_by_item_id_and_exclude_unpriced_items(spark):
    reports = make_stock(
        spark, (3, 10, 4), (2, 10, 4), (1, 10, 2), (4, 10, 99), (1, 2, 6)
    )
    expected_top_items = [("10", 1, 2, 4, 10), ("10", 2, 3, 4, 10), ("2", 1, 1, 6, 15)]
    assert_rows_equal(
        queries.top_stock_items(spark, reports, per_warehouse=2), expected_top_items
    )
    assert_rows_equal(
        queries.stock_value_pareto(spark, reports),
        [(1, 1, 20, 20, 0.5), (2, 2, 10, 30, 0.75), (3, 3, 10, 40, 1.0)],
    )


def test_holds_and_adjustments_preserve_sign_and_null_correction_gives_null_net_quantity(
    spark,
):
    quantities = make_rows(
        "sprid whid qtyonhold qtyunprocessedadjustments qtyunprocessedcyclecount",
        *((1, 10, 2, 12, -1), (4, 10, 3, -2, None), (1, 2, None, 10, 0)),
    )
    result_df = queries.stock_holds_and_adjustments(
        spark, make_stock(spark, inventory_quantity=quantities)
    )
    assert_rows_equal(
        result_df,
        [
            ("10", 20, 5, 5, 0.25, 10, -1, 1, 1),
            ("2", 10, None, None, None, 10, 0, 0, 0),
        ],
    )


def test_idle_stock_threshold_is_180_days_inclusive_and_ignores_picks_after_run_date(
    spark,
):
    day_180 = datetime(2023, 9, 2, 23, 59)
    day_179 = datetime(2023, 9, 3)
    tran_log = make_rows(
        "item_number wh_id start_tran_date",
        (1, "02", day_180),
        (2, "02", day_179),
        (3, "02", datetime(2024, 2, 29, 0, 1)),
    )
    result_df = queries.idle_hazmat_stock(
        spark, make_stock(spark, (1, 2, 2), (2, 2, 2), (3, 2, 2), tran_log=tran_log)
    )
    assert_rows_equal(
        result_df, [(1, "2", 2, 5, day_180, 180), (3, "2", 2, 5, None, None)]
    )


def test_days_of_cover_uses_90_days_before_run_date(spark):
    tran_log = make_rows(
        "item_number tran_qty start_tran_date",
        *(
            (1, 99, datetime(2023, 11, 30, 23)),
            (1, 2, datetime(2023, 12, 1)),
            (1, 1, datetime(2024, 2, 28, 23)),
        ),
        *(
            (1, 99, datetime(2024, 2, 29)),
            (2, 5, datetime(2024, 1, 1)),
            (3, -1, datetime(2024, 1, 1)),
        ),
    )
    result_df = queries.days_of_cover(
        spark, make_stock(spark, (1, 10, 4), (3, 10, 4), (4, 10, 4), tran_log=tran_log)
    )
    assert_rows_equal(
        result_df, [(1, 4, 3, 120.0), (2, 0, 5, 0.0), (3, 4, -1, None), (4, 4, 0, None)]
    )


def test_mixed_bin_requires_distinct_items_and_shared_bin_groups_are_transitive(spark):
    reports = make_stock(
        spark,
        hazmat_classification=make_rows(
            "sprid hazard_class", (1, "3"), (1, "2.1"), (2, "3 "), (3, None), (4, "8")
        ),
        stored_item=make_rows(
            "item_id location_id",
            (1, "A"),
            (2, "A"),
            (3, "A"),
            (1, "B"),
            (3, "C"),
            (4, "C"),
            (2, None),
            (4, None),
        )
        + [{"item_id": 4, "wh_id": "02"}],
    )
    assert_rows_equal(
        queries.mixed_hazard_bins(spark, reports), [("10", "A", ["3", "3 "], 3, 1)]
    )
    assert_rows_equal(
        queries.shared_bin_groups(spark, reports),
        [*(("10", item, 1, 4, 3) for item in (1, 2, 3, 4)), ("02", 4, 4, 1, 1)],
    )


def test_shared_item_counts_fully_for_each_supplier_without_product_class_fan_out(
    spark,
):
    reports = make_reports(
        spark,
        product=make_rows("prsku clids", ("P1", [20, 21]), ("P2", [20])),
        supplier_part=make_rows(
            "prsku supplierid isactive",
            ("P1", 7, True),
            ("P1", 8, True),
            ("P2", 8, False),
        ),
        catalog_supplier=make_rows(
            "suid sprownerid sudropship", (7, 70, False), (8, 80, True)
        ),
        hazmat_classification=make_rows(
            "sprid prsku supplierid hazard_class",
            (1, "P1", 7, "3"),
            (1, "P1", 8, "8"),
            (2, "P2", 8, "8"),
        ),
    )
    assert_rows_equal(
        queries.supplier_scorecard(spark, reports),
        [(7, 1, 1, 0, 10, 3), (8, 2, 1, 1, 0, 3)],
    )
    assert_rows_equal(
        queries.products_by_country_and_class(spark, reports),
        [(None, "3", 1, 1, 0), (None, "8", 2, 1, 1)],
    )


def test_live_product_counts_once_per_class_with_or_without_supplier(spark):
    products = make_rows(
        "prsku prstatus clids",
        ("P1", 1, [20, 21, 21]),
        ("P2", 1, [20]),
        ("P3", 2, [20]),
        (None, 1, [20]),
    )
    result_df = queries.hazmat_share_by_product_class(
        spark, make_reports(spark, product=products)
    )
    assert_rows_equal(
        result_df, [(20, "Class 20", 2, 1, 0.5), (21, "Class 21", 1, 1, 1.0)]
    )


def test_non_live_stock_excludes_products_with_any_live_listing(spark):
    products = make_rows("prsku prstatus", ("P1", 1), ("P1", 2), ("P2", 2), ("P2", 2))
    result_df = queries.non_live_products_in_stock(
        spark, make_stock(spark, (1, 10, 2), (2, 10, 4), (4, 10, 6), product=products)
    )
    assert_rows_equal(
        result_df,
        [
            ("P2", "10", True, "Discontinued", None, 4, 10),
            ("P4", "10", False, None, None, 6, None),
        ],
    )


def test_supplier_families_ignore_invalid_parents_and_count_cycle_members_once(spark):
    parent_edges = [(1, 1), (1, 99), (2, 3), (2, 1), (3, 2), (4, 5), (5, 4), (6, 5)]
    reports = make_reports(
        spark,
        catalog_supplier=make_rows(
            "suid suparentsuid sprownerid",
            *((suid, parent, suid) for suid, parent in parent_edges),
        ),
        inventory_quantity=make_rows(
            "ownerid qtyinwarehouse", (3, 1), (4, 10), (6, 100), (99, 1000)
        ),
        supplier_stock_product=make_rows("sprsuid", 3, 6),
    )
    expected_rooted = [(1, None, 1, 0, False), (2, 1, 1, 1, False), (3, 2, 1, 2, False)]
    assert_rows_equal(
        queries.supplier_family_roots(spark, reports),
        expected_rooted + [(*edge, None, None, True) for edge in parent_edges[5:]],
    )
    expected_chain = [
        (1, 3, 0, 1, Decimal("2.5")),
        (2, 2, 0, 1, Decimal("2.5")),
        (3, 1, 1, 1, Decimal("2.5")),
    ]
    expected_cycle = [(4, 3, 10, 110, 250), (5, 3, 0, 110, 250), (6, 1, 100, 100, 250)]
    assert_rows_equal(
        queries.stock_value_by_supplier_family(spark, reports),
        expected_chain + expected_cycle,
    )
