"""Named queries for the intermediate stages of the published reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazledger.reports import classification, shipping, suppliers
from hazledger.reports.views import Reports
from hazledger.settings import PINNED_SETTINGS, Settings


def hazmat_items(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return the items that every report treats as hazmat."""
    return classification.get_hazmat_items(Reports.of(spark, data).declarations)


def hazmat_locations(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the bins of each hazmat item in the reported warehouses."""
    return Reports.of(spark, data, settings).locations


def product_attributes(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return hazard declarations merged by item, product, class and name."""
    return Reports.of(spark, data).product_attributes


def supplier_attributes(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return hazard declarations merged by item, product, class and declaring supplier."""
    return classification.aggregate_supplier_attributes(
        Reports.of(spark, data).declarations
    )


def pick_transactions(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return all distinct picks for customer orders in the shipping window, with hazmat picks tagged."""
    return Reports.of(spark, data, settings).picks


def order_hazmat_totals(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the total hazmat units picked for each order."""
    return shipping.aggregate_order_hazmat_totals(
        Reports.of(spark, data, settings).shipping
    )


def stocked_product_attributes(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return the distinct hazard attributes of in-stock items."""
    return Reports.of(spark, data).stocked_attributes


def supplier_catalog(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return every catalog product by class and supplier, with status, reason and country."""
    return suppliers.build_supplier_catalog(Reports.of(spark, data).sources)
