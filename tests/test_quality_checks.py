"""Tests for the data quality checks on sources, declarations, picks and stock.

Expected results are calculated by hand, and the invalid rows are synthetic.
"""

from datetime import date, datetime
from decimal import Decimal

from hazledger.quality import queries
from tests.builders import make_rows, make_reports
from tests.comparison import assert_rows_equal

NAN = float("nan")
PICKED = datetime(2023, 11, 15, 9)


def test_profile_distinguishes_null_blank_and_padded_values_and_includes_empty_tables(
    spark,
):
    products = make_rows(
        "prsku clids",
        (None, None),
        ("", []),
        ("  ", [None]),
        (" P", [1]),
        ("P ", [1]),
        ("P\t", [1]),
    )
    result_df = queries.source_validation(
        spark, make_reports(spark, product=products, supplier_part=[])
    )
    expected = [
        ("product", "prsku", 6, 1, 2, 2),
        ("product", "clids", 6, 1, None, None),
        ("supplier_part", "prsku", 0, 0, 0, 0),
    ]
    assert_rows_equal(
        result_df.where(
            "table_name IN ('product', 'supplier_part') AND column_name IN ('prsku', 'clids')"
        ),
        expected,
    )


def test_duplicate_keys_conflict_only_when_values_differ(spark):
    log_rows = [
        {},
        {},
        {"loaded_at": None},
        *make_rows(
            "tran_log_id tran_qty", (2, 3), (2, None), (3, 3), (None, 3), (None, 3)
        ),
    ]
    result_df = queries.repeated_source_keys(
        spark, make_reports(spark, tran_log=log_rows, wms_order=[])
    )
    expected = [
        ("tran_log", 2, 3, 2, 1, 3),
        ("wms_order", 0, 0, 0, 0, 0),
        ("product", 0, 1, 0, 0, 1),
    ]
    assert_rows_equal(
        result_df.where("table_name IN ('tran_log', 'wms_order', 'product')"), expected
    )


def test_orphan_counts_ignore_null_foreign_keys_and_duplicate_parent_keys(spark):
    reports = make_reports(
        spark,
        supplier_part=make_rows("prsku", "P1", "p1", "p1", "P9", None),
        product=make_rows("prsku", "P1", "P1", None),
        inventory_quantity=make_rows("whid", 20),
    )
    result_rows = queries.orphan_keys(spark, reports).collect()
    assert len(result_rows) == 9
    expected = [
        ("supplier_part.prsku", 5, 1, 3, 2),
        ("inventory_quantity.whid", 1, 0, 1, 1),
    ]
    assert_rows_equal([row for row in result_rows if row.orphan_rows], expected)


def test_spelling_variants_conflict_but_nulls_duplicates_and_signed_zeros_do_not(spark):
    declarations = make_rows(
        "sprid haz_goods haz_mat_weight weight_cells_batts",
        *(
            (1, "Yes", 0.0, NAN),
            (1, "yes", -0.0, NAN),
            (1, "", None, 2.0),
            (1, None, None, None),
            (None, "a"),
            (None, "b"),
        ),
    )
    expected = [
        (1, "haz_goods", 3, "", "yes", None, None),
        (1, "weight_cells_batts", 2, None, None, 2.0, NAN),
    ]
    assert_rows_equal(
        queries.classification_conflicts(
            spark, make_reports(spark, hazmat_classification=declarations)
        ),
        expected,
    )


def test_completeness_combines_rows_per_supplier_and_product(spark):
    declarations = make_rows(
        "supplierid prsku un_id_number packing_group haz_mat_weight",
        *(
            (7, "P1", "UN1", None, None),
            (7, "P1", None, "I", 1.0),
            (7, "P2", " ", "", NAN),
            (None, "P1", "x", "I", 0.0),
            (8, None),
        ),
    )
    result_df = queries.classification_completeness(
        spark, make_reports(spark, hazmat_classification=declarations)
    )
    assert_rows_equal(result_df, [(7, 2, 1, 0, 1, 1, 0.5), (None, 1, 0, 0, 0, 1, 0.0)])


def test_un_number_validation_checks_format_and_uses_max_value_per_item(spark):
    declarations = make_rows(
        "sprid un_id_number",
        (1, "UN1234"),
        (1, "un 12-34"),
        (2, "UN1234"),
        (2, "UN1234"),
        (None, "UN123"),
        (3, None),
    )
    expected = [
        ("UN1234", "UN1234", "valid", 3, 2, 1),
        ("un 12-34", "UN1234", "repairable", 1, 1, 1),
        ("UN123", None, "invalid", 1, 0, 0),
    ]
    assert_rows_equal(
        queries.un_number_validation(
            spark, make_reports(spark, hazmat_classification=declarations)
        ),
        expected,
    )


def test_flags_suppliers_missing_a_declaration_for_a_declared_product(spark):
    reports = make_reports(
        spark,
        product=make_rows("prsku", "P1", "P2"),
        supplier_part=make_rows(
            "prsku supplierid isactive",
            ("P1", 7, True),
            ("P1", 8, False),
            ("P1", 8, True),
            ("P1", 9, None),
            ("P2", 8, True),
        ),
        hazmat_classification=make_rows("supplierid", 7, 7, None),
    )
    assert_rows_equal(
        queries.missing_supplier_declarations(spark, reports),
        [("P1", 8, True, 1), ("P1", 9, False, 1)],
    )


def test_flags_hazards_understated_by_lexicographic_max_and_class_outliers(spark):
    declarations = make_rows(
        "sprid un_id_number hazard_class packing_group haz_goods",
        *(
            (1, "UN1000", "3", "I", "Yes"),
            (1, "un 1000", "3 ", "III", "no"),
            (2, "1000", "3", "II", "No"),
            (2, None, None, None, "Yes"),
        ),
        *((3, "UN1000", "8"), (4, "UN2000", "3"), (5, "UN2000", "8")),
    )
    reports = make_reports(spark, hazmat_classification=declarations)
    assert_rows_equal(
        queries.understated_hazards(spark, reports),
        [(1, "packing_group", "III", "I"), (1, "haz_goods", "no", "Yes")],
    )
    assert_rows_equal(
        queries.un_number_class_outliers(spark, reports),
        [(3, "UN1000", "8", "3", 2 / 3)],
    )


def test_late_arrival_is_based_on_calendar_day_of_first_load(spark):
    log_rows = make_rows(
        "tran_log_id wh_id loaded_at",
        *(
            (1, "10", datetime(2023, 11, 15, 23, 59)),
            (1, "10", datetime(2024, 1, 1)),
            (2, "10", datetime(2023, 11, 16)),
        ),
        *((3, "02", datetime(2023, 11, 15, 8, 59, 59, 500_000)), (4, None, None)),
    )
    expected = [
        ("10", date(2023, 11, 1), 2, 1, 1, 15 * 3600),
        ("02", date(2023, 11, 1), 1, 0, 0, -1),
        (None, date(2023, 11, 1), 1, 0, 0, None),
    ]
    assert_rows_equal(
        queries.late_pick_arrivals(spark, make_reports(spark, tran_log=log_rows)),
        expected,
    )


def test_exclusion_reason_is_first_failed_check(spark):
    overrides_by_reason = {
        "unknown_warehouse": {"wh_id": "77"},
        "not_live_order": {"control_number": "return"},
        "unknown_order": {"control_number": None},
        "unknown_bin": {"location_id": "a"},
        "not_hazmat": {"item_number": None},
        "out_of_range": {"start_tran_date": None},
        "not_pick": {"tran_type": None},
    }
    log_rows = [{}]
    for overrides in overrides_by_reason.values():
        log_rows.append(log_rows[-1] | overrides)
    orders = make_rows("order_number type_id", ("W1", 38), ("W1", 41), ("return", 41))
    reports = make_reports(
        spark,
        tran_log=[{}, *log_rows],
        wms_order=orders,
        bin_location=make_rows("wh_id", "10", "10", "77"),
    )
    assert_rows_equal(
        queries.pick_exclusion_reasons(spark, reports),
        [
            ("10", "reported", 2, 6),
            *(("77", reason, 1, 3) for reason in overrides_by_reason),
        ],
    )


def test_flags_picks_duplicated_by_bin_indicator_and_order_version_fanout(spark):
    reports = make_reports(
        spark,
        tran_log=[{}, {}, {"location_id": "B", "control_number": "W2"}],
        bin_location=make_rows(
            "location_id item_hu_indicator", ("A", "I"), ("A", None), ("B", "I")
        ),
        wms_order=make_rows(
            "order_number order_id", ("W1", 1), ("W1", 2), ("W1", None), ("W2", 3)
        ),
    )
    assert_rows_equal(
        queries.multiplied_picks(spark, reports),
        [(1, PICKED, 1, 3, "W1", 6, 2, 3, 1, 15)],
    )


def test_out_of_stock_item_attributes_are_recovered_from_declarations(spark):
    declarations = make_rows(
        "sprid un_id_number hazard_class",
        (1, "UN1", "3"),
        (2, "UN2", None),
        (2, None, "8"),
    )
    reports = make_reports(
        spark,
        hazmat_classification=declarations,
        tran_log=make_rows("item_number tran_qty", (1, 1), (2, 5), (2, -1)),
    )
    assert_rows_equal(
        queries.shipments_without_attributes(spark, reports),
        [(2, 2, 1, 4, PICKED, "UN2", "8", None)],
    )


def test_each_duplicate_price_row_overcounts_stock(spark):
    low_price, high_price = Decimal(2), Decimal(3)
    prices = make_rows(
        "sprid sprsuid sprwholesale",
        (1, 7, low_price),
        (1, 7, low_price),
        (1, 7, high_price),
        *[(1, 8, None), (1, None, low_price), (2, 7, low_price)] * 2,
    )
    result_df = queries.repeated_prices(
        spark, make_reports(spark, supplier_stock_product=prices)
    )
    assert_rows_equal(
        result_df,
        [(1, 7, 3, 2, low_price, high_price, 30, 20), (1, 8, 2, 0, None, None, 0, 0)],
    )


def test_flags_each_stock_bin_mismatch_type_and_location_report_overstatement(spark):
    reports = make_reports(
        spark,
        hazmat_classification=make_rows("sprid clid", (1, 20), (1, 21), (2, 20)),
        stock_product=make_rows("sprid item_id", (1, 101), (2, 102)),
        inventory_quantity=make_rows("sprid whid", (1, 10), (1, 2), (1, 43), (2, 43)),
        stored_item=make_rows(
            "wh_id location_id",
            ("10", "A"),
            ("10", "B"),
            ("02", "A"),
            ("43", "A"),
            ("43", "A"),
            ("11", "A"),
            ("12", None),
        ),
    )
    expected_mismatches = [
        (2, "43", "no_bin", 10, 0),
        (1, "11", "no_stock", 0, 1),
        (1, "43", "unlisted_warehouse", 10, 1),
        (1, "02", "unpadded_id", 10, 1),
    ]
    assert_rows_equal(queries.stock_bin_mismatches(spark, reports), expected_mismatches)
    expected_overstatement = [
        ("10", 1, 10, 25, 4, 40, 100, 4.0),
        ("2", 1, 10, 25, 2, 20, 50, 2.0),
        ("43", 2, 20, 25, 3, 30, 50, 1.5),
    ]
    assert_rows_equal(
        queries.location_report_overstatement(spark, reports), expected_overstatement
    )


def test_reconciliation_explains_difference_between_snapshot_and_report(spark):
    reports = make_reports(
        spark,
        hazmat_classification=make_rows("sprid", 1, 2),
        inventory_quantity=make_rows(
            "sprid whid qtyinwarehouse",
            (1, 10, 1),
            (2, 10, 2),
            (3, 10, 4),
            (1, 46, 8),
            (2, 46, 16),
            (1, 10, -9),
        ),
        supplier_stock_product=[{}, {}, {}],
    )
    assert_rows_equal(
        queries.stock_reconciliation(spark, reports),
        [("10", 3, 2, 0, 2, 3), ("46", 24, 16, 8, 0, 0)],
    )
