"""Tests for the supplier catalog and supplier report, using hand-computed expected results."""

from dataclasses import replace

from hazledger.reports.suppliers import build_supplier_catalog
from hazledger.settings import PINNED_SETTINGS
from collections import Counter
from statistics import median_low

from hazledger import Sources
from hazledger.named import build_standalone_sql
from hazledger.reports import suppliers
from tests.builders import CODE_LIST_ROWS, make_reports
from tests.comparison import assert_matches_sql, assert_rows_equal


def test_catalog_and_declared_classes_are_cross_joined_per_product(spark):
    reports = make_reports(
        spark,
        product=[{"clids": [20, 21, 21]}],
        hazmat_classification=[{}, {"clid": 21}],
    )
    assert_rows_equal(
        reports.suppliers.select("clid", "ClassID"),
        [(20, 20), (20, 21), (21, 20), (21, 21)],
    )


def test_inactive_offer_is_kept_and_product_without_offers_appears_only_in_catalog(
    spark,
):
    products = [{"prsku": "A"}, {"prsku": "B"}]
    reports = make_reports(
        spark,
        product=products,
        hazmat_classification=products,
        supplier_part=[{"prsku": "B", "isactive": False}],
    )
    assert_rows_equal(reports.suppliers.select("PrSKU", "IsActive"), [("B", False)])
    assert_rows_equal(
        build_supplier_catalog(reports.sources).select("PrSKU", "SupplierID"),
        [("A", None), ("B", 7)],
    )


def test_live_status_is_configurable(spark):
    discontinued = [{"prstatus": 2}]
    assert make_reports(spark, product=discontinued).suppliers.isEmpty()
    assert (
        make_reports(
            spark,
            replace(PINNED_SETTINGS, live_status="Discontinued"),
            product=discontinued,
        ).suppliers.count()
        == 1
    )


def test_scan_sell_reason_takes_precedence_unless_null(spark):
    reasons = [
        {"list_name": "scan_sell_reason", "code_id": 1, "code_label": ""},
        {"list_name": "scan_sell_reason", "code_id": 2},
        {"list_name": "discontinued_reason", "code_id": 1, "code_label": "Recalled"},
    ]
    products = [
        {"prsku": f"P{code}", "pracsid": code, "prdrid": 1} for code in (1, 2, 3)
    ]
    catalog_df = build_supplier_catalog(
        make_reports(
            spark, product=products, code_list=CODE_LIST_ROWS + reasons
        ).sources
    )
    assert_rows_equal(
        catalog_df.select("PrSKU", "Status_Reason"),
        [("P1", ""), ("P2", "Recalled"), ("P3", "Recalled")],
    )


def test_large_catalog_matches_sql_for_skewed_and_non_skewed_products(
    spark, messy_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sources = Sources.from_folder(session, messy_dir)
    table_names = ("product", "supplier_part", "hazmat_classification")
    rows_per_product = Counter(
        row.prsku for name in table_names for row in sources[name].collect()
    )
    monkeypatch.setattr(
        suppliers, "ROWS_PER_PRODUCT", median_low(rows_per_product.values())
    )
    details_df = suppliers.supplier_details(sources, "Live Product")
    assert_matches_sql(details_df, build_standalone_sql("supplier_details"), messy_dir)
