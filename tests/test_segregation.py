"""Tests for the bin and order segregation checks and storage limits, with hand-computed expected results."""

from decimal import Decimal

from hazledger.analytics import queries
from tests.builders import make_reports
from tests.comparison import assert_rows_equal


def make_warehouse(spark, *items, **tables):
    """Run the storage segregation check on warehouse 2, given items as (declared classes, unit weight, units by bin)."""
    indexed_items = list(enumerate(items))
    default_tables = {
        "hazmat_classification": [
            {
                "sprid": item_id,
                "hazard_class": hazard_class,
                "haz_mat_weight": weight,
            }
            for item_id, (hazard_classes, weight, _) in indexed_items
            for hazard_class in hazard_classes
        ],
        "inventory_quantity": [
            {"sprid": item_id, "whid": 2, "qtyinwarehouse": sum(item[2].values())}
            for item_id, item in indexed_items
        ],
        "stock_product": [
            {"sprid": item_id, "item_id": item_id} for item_id, _ in indexed_items
        ],
        "stored_lot": [
            {
                "item_id": item_id,
                "wh_id": "02",
                "location_id": location_id,
                "lot_qty": units,
            }
            for item_id, item in indexed_items
            for location_id, units in item[2].items()
        ],
    }
    return queries.storage_segregation_check(
        spark, make_reports(spark, **default_tables | tables)
    )


def limit(scope, weight, wh_id=None, location_id=None, hazard_class="3"):
    scope_fields = {"scope": scope, "wh_id": wh_id, "location_id": location_id}
    return scope_fields | {
        "hazard_class": hazard_class,
        "max_weight": weight if weight is None else Decimal(weight),
    }


def rules(*pairs):
    return [{"class_a": class_a, "class_b": class_b} for class_a, class_b in pairs]


def test_class_rule_matches_divisions_and_spelling_variants_and_ignores_empty_lots(
    spark,
):
    items = (
        (
            ["Class 3"],
            1.0,
            {"A": 1, "B": 1},
        ),
        (["5.1"], 1.0, {"A": 1, "C": 1}),
        (["5.2"], 1.0, {"B": 0}),
        (["8"], 1.0, {"A": 1}),
    )
    result_df = make_warehouse(
        spark, *items, segregation_rule=rules(("5 ", "3"), ("3", "5"), ("8", None))
    )
    assert_rows_equal(
        result_df, [("incompatible_in_bin", "02", "A", "3", "5", 2, None, None, None)]
    )


def test_checks_all_declared_classes_between_distinct_items_only(spark):
    items = (
        (
            ["3", "9"],
            1.0,
            {"A": 1, "C": 1},
        ),
        (["5.1"], 1.0, {"A": 1}),
        (["3", "5.1"], 1.0, {"B": 1}),
        (["9"], 1.0, {"C": 1}),
    )
    result_df = make_warehouse(
        spark, *items, segregation_rule=rules(("3", "5.1"), ("9", "9"))
    )
    assert_rows_equal(
        result_df.select("location_id", "hazard_class", "other_class", "item_count"),
        [("A", "3", "5.1", 2), ("C", "9", "9", 2)],
    )


def test_applies_strictest_matching_limit_and_allows_weight_equal_to_limit(spark):
    limits = [
        *(
            limit("bin", 50),
            limit("bin", 900, "02", "A"),
            limit("bin", 9, None, "C"),
            limit("bin", 1, "10"),
        ),
        *(
            limit("warehouse", 500),
            limit("warehouse", 100, "02"),
            limit(None, 1),
            limit("bin", None),
        ),
    ]
    result_df = make_warehouse(
        spark,
        (["3"], 2.0, {"A": 30, "B": 20}),
        (["3"], 1.0, {"B": 10, "C": 10}),
        storage_limit=limits,
    )
    expected = [
        ("bin_over_limit", "02", "A", "3", None, 1, 30, 60.0, 50.0),
        ("bin_over_limit", "02", "C", "3", None, 1, 10, 10.0, 9.0),
        ("warehouse_over_limit", "02", None, "3", None, 2, 70, 120.0, 100.0),
    ]
    assert_rows_equal(result_df, expected)


def test_duplicate_source_rows_do_not_inflate_weight_and_unlisted_warehouse_is_checked(
    spark,
):
    duplicated_tables = dict.fromkeys(
        ("supplier_stock_product", "catalog_supplier", "stock_product", "stored_lot"),
        [{}, {}],
    )
    reports = make_reports(
        spark,
        hazmat_classification=[{"haz_mat_weight": 1.0}],
        inventory_quantity=[
            {},
            {"whid": 46, "qtyinwarehouse": 11},
            {"whid": 46, "qtyinwarehouse": -5},
        ],
        storage_limit=[limit("warehouse", 10), limit("bin", 10)],
        **duplicated_tables,
    )
    result_df = queries.storage_segregation_check(spark, reports).select(
        "rule", "wh_id", "units"
    )
    assert_rows_equal(
        result_df, [("warehouse_over_limit", "46", 11), ("not_placed", "46", 11)]
    )


def test_reports_items_missing_class_or_weight_and_enforces_zero_limit_without_weight(
    spark,
):
    result_df = make_warehouse(
        spark,
        (["n/a"], 1.0, {"A": 4}),
        (["3"], float("nan"), {"A": 5}),
        storage_limit=[limit("bin", 0)],
    )
    zero_limit_violation = ("bin_over_limit", "02", "A", "3", None, 1, 5, None, 0.0)
    assert_rows_equal(
        result_df,
        [
            zero_limit_violation,
            ("not_checkable", "02", None, None, None, 2, 9, None, None),
        ],
    )


def test_extra_declaration_does_not_mask_order_violation_and_unknown_class_is_reported(
    spark,
):
    orders = {
        "mixed": [(1, 1), (2, 1)],
        "returned": [(1, 1), (2, 1), (2, -1)],
        "unknown": [(1, 1), (3, 1)],
        "alone": [(3, 1)],
    }
    reports = make_reports(
        spark,
        hazmat_classification=[
            {"sprid": item, "hazard_class": hazard_class}
            for item, hazard_class in ((1, "3"), (1, "9"), (2, "5.1"), (3, "n/a"))
        ],
        wms_order=[{"order_number": order} for order in orders],
        tran_log=[
            {"control_number": order, "item_number": item, "tran_qty": units}
            for order, lines in orders.items()
            for item, units in lines
        ],
    )
    result_df = queries.incompatible_order_contents(spark, reports).drop("Warehouse")
    assert_rows_equal(result_df, [("mixed", "3", "5.1", 2), ("unknown", None, None, 1)])
