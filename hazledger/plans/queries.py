"""Named queries that publish tables and return the written data.

If `target` is omitted, output goes to a scratch directory that exists for the lifetime of the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazledger.plans.listing import export_listing
from hazledger.plans.log_archive import archive_log, reconcile_archive
from hazledger.plans.refresh import describe_published, refresh
from hazledger.reports import tables
from hazledger.reports.views import Reports
from hazledger.settings import PINNED_SETTINGS, Settings
from hazledger.sources.store import Store, Table


def _publish(
    table: Table,
    spark: SparkSession,
    data: str | Reports,
    settings: Settings,
    target: str | None,
) -> DataFrame:
    store = Store.open(spark, target)
    refresh(Reports.of(spark, data, settings), store, [table])
    return store.read(table)


def quantity_on_hand(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish hazmat stock and its value per item, warehouse, owning supplier and price."""
    return _publish(tables.QUANTITY_ON_HAND, spark, data, settings, target)


def inventory_by_location(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish hazmat stock with its hazard attributes, repeated for each bin that holds the item."""
    return _publish(tables.INVENTORY_BY_LOCATION, spark, data, settings, target)


def shipping_details(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish the distinct hazmat picks for customer orders in the shipping window."""
    return _publish(tables.SHIPPING_DETAILS, spark, data, settings, target)


def shipment_summary(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish each hazmat pick with its order's total and the stocked product's attributes."""
    return _publish(tables.SHIPMENT_SUMMARY, spark, data, settings, target)


def supplier_details(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish live products per supplier, with the hazard attributes that the supplier declared."""
    return _publish(tables.SUPPLIER_DETAILS, spark, data, settings, target)


def refresh_reports(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish all five dashboard tables and return the row, column and distinct item counts of each."""
    store = Store.open(spark, target)
    refresh(Reports.of(spark, data, settings), store)
    return describe_published(store)


def stock_listing_sorted(
    spark: SparkSession, data: str | Reports, target: str | None = None
) -> DataFrame:
    """Export the full stock report sorted by warehouse number and item."""
    return export_listing(Reports.of(spark, data).stock, Store.open(spark, target))


def tran_log_monthly_folders(
    spark: SparkSession, data: str | Reports, target: str | None = None
) -> DataFrame:
    """Archive the movement log into monthly partitions and reconcile received and stored row counts."""
    store = Store.open(spark, target)
    log = Reports.of(spark, data).sources["tran_log"]
    archive_log(store, log)
    return reconcile_archive(store, log)
