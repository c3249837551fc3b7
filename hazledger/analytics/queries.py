"""Named analytics queries. Extra keyword `options` are forwarded to the underlying function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazledger.analytics import (
    bins,
    estimates,
    history,
    orders,
    segregation,
    shipping,
    stock,
    suppliers,
)
from hazledger.analytics.dashboard import Dashboard
from hazledger.plans.refresh import refresh
from hazledger.reports.shipping import is_pick
from hazledger.reports.suppliers import get_catalog_products
from hazledger.reports.views import Reports
from hazledger.settings import PINNED_SETTINGS, Settings
from hazledger.sources.store import Store


def stock_by_warehouse_and_class(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Aggregate hazmat stock by warehouse and hazard class, with subtotals and a grand total."""
    reports = Reports.of(spark, data)
    return stock.aggregate_by_warehouse_and_class(reports.stock, reports.declarations)


def stock_weight_by_un_number(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Build each warehouse's dangerous goods register, with stock weight by UN number."""
    reports = Reports.of(spark, data)
    return stock.aggregate_weight_by_un_number(reports.stock, reports.declarations)


def lithium_battery_stock(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Aggregate lithium battery stock by warehouse, chemistry and packing."""
    reports = Reports.of(spark, data)
    return stock.aggregate_lithium_stock(reports.stock, reports.declarations)


def stock_value_by_owner(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Aggregate hazmat stock by owning supplier."""
    return stock.aggregate_value_by_owner(Reports.of(spark, data).stock)


def top_stock_items(
    spark: SparkSession, data: str | Reports, **options: int
) -> DataFrame:
    """Return each warehouse's top hazmat items by stock value. Option: per_warehouse."""
    return stock.top_items(Reports.of(spark, data).stock, **options)


def stock_value_pareto(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Rank all hazmat items by stock value, with the cumulative share."""
    return stock.compute_value_pareto(Reports.of(spark, data).stock)


def stock_holds_and_adjustments(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Summarize stock on hold or pending adjustment, per warehouse."""
    return stock.summarize_holds_and_adjustments(Reports.of(spark, data).stock)


def idle_hazmat_stock(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    **options: int,
) -> DataFrame:
    """Find hazmat stock with no recent picks. Option: min_idle_days."""
    reports = Reports.of(spark, data, settings)
    return stock.find_idle_stock(
        reports.stock,
        reports.sources["tran_log"],
        reports.declarations,
        reports.settings,
        **options,
    )


def days_of_cover(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    **options: int,
) -> DataFrame:
    """Compute how many days each item's available stock will last. Option: rate_days."""
    reports = Reports.of(spark, data, settings)
    return stock.days_of_cover(
        reports.stock, reports.shipping, reports.settings.run_date, **options
    )


def mixed_hazard_bins(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find bins that contain items of different hazard classes."""
    reports = Reports.of(spark, data, settings)
    return bins.find_mixed_hazard_bins(reports.locations, reports.declarations)


def shared_bin_groups(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Group hazmat items into connected components by shared bin."""
    return bins.shared_bin_groups(Reports.of(spark, data, settings).locations)


def storage_segregation_check(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Find bins and warehouses that violate the storage rules."""
    return segregation.check_storage(Reports.of(spark, data).sources)


def incompatible_order_contents(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find orders that combine incompatible hazard classes."""
    reports = Reports.of(spark, data, settings)
    return segregation.check_orders(
        reports.shipping, reports.declarations, reports.sources["segregation_rule"]
    )


def monthly_warehouse_shipments(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Aggregate hazmat picks, orders, items and units by warehouse and month."""
    return shipping.aggregate_monthly_by_warehouse(
        Reports.of(spark, data, settings).shipping
    )


def monthly_class_shipments(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Aggregate orders, units and hazmat weight by month, hazard class and packing group."""
    reports = Reports.of(spark, data, settings)
    return shipping.aggregate_monthly_by_class(reports.shipping, reports.declarations)


def hazmat_share_of_picks(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the hazmat share of picks per warehouse and month."""
    return shipping.compute_hazmat_share(Reports.of(spark, data, settings).picks)


def item_shipping_trend(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compare each item's monthly units month over month and year over year."""
    reports = Reports.of(spark, data, settings)
    return shipping.compute_item_trend(reports.shipping, reports.settings)


def rolling_warehouse_volume(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build a gap-filled daily time series per warehouse, with rolling 28-day units and orders."""
    reports = Reports.of(spark, data, settings)
    return shipping.compute_rolling_volume(reports.shipping, reports.settings)


def top_shipped_items(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    **options: int,
) -> DataFrame:
    """Return the most shipped items per month and hazard class. Option: per_class."""
    reports = Reports.of(spark, data, settings)
    return shipping.get_top_items(reports.shipping, reports.declarations, **options)


def store_order_totals(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Aggregate hazmat units by store order."""
    return orders.compute_store_order_totals(Reports.of(spark, data, settings).shipping)


def order_manifests(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the dangerous goods manifest for each order and warehouse."""
    reports = Reports.of(spark, data, settings)
    return orders.build_manifests(reports.shipping, reports.declarations)


def lithium_battery_orders(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    **options: float,
) -> DataFrame:
    """Check the lithium battery weight of each order and warehouse against a limit. Option: weight_limit."""
    reports = Reports.of(spark, data, settings)
    return orders.check_lithium_orders(
        reports.shipping, reports.declarations, **options
    )


def co_shipped_item_pairs(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    **options: int,
) -> DataFrame:
    """Find pairs of hazmat items that are frequently ordered together. Option: min_orders."""
    reports = Reports.of(spark, data, settings)
    return orders.find_co_shipped_pairs(
        reports.shipping, reports.declarations, **options
    )


def unusual_pick_quantities(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    **options: float,
) -> DataFrame:
    """Find outlier picks far above their item's median quantity. Option: factor."""
    return orders.find_quantity_outliers(
        Reports.of(spark, data, settings).shipping, **options
    )


def shipment_audit_sample(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    **options: int,
) -> DataFrame:
    """Draw a deterministic sample of orders, stratified by warehouse and month. Options: per_stratum, seed."""
    return orders.sample_orders_for_audit(
        Reports.of(spark, data, settings).shipping, **options
    )


def approx_distinct_orders(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate distinct orders and items per warehouse and month, with subtotals."""
    return estimates.estimate_distinct_orders(
        Reports.of(spark, data, settings).shipping
    )


def approx_order_size_quantiles(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate quantiles of hazmat units per order, by month."""
    return estimates.estimate_order_size_quantiles(
        Reports.of(spark, data, settings).shipping
    )


def approx_frequent_items(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    **options: float,
) -> DataFrame:
    """Estimate the most frequently picked items in the raw transaction log. Option: min_share."""
    reports = Reports.of(spark, data, settings)
    picks = reports.sources["tran_log"].where(is_pick(reports.settings))
    return estimates.estimate_frequent_items(picks, reports.declarations, **options)


def hazard_class_history(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return the validity intervals of each item's hazard classes."""
    return history.build_class_history(Reports.of(spark, data).declarations)


def classification_at_pick_time(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Aggregate picks by item and hazard class as of pick time."""
    reports = Reports.of(spark, data, settings)
    return history.get_class_at_pick_time(reports.shipping, reports.declarations)


def supplier_scorecard(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Summarize products, owned stock and picks for each supplier of live hazmat products."""
    reports = Reports.of(spark, data, settings)
    return suppliers.build_scorecard(reports.suppliers, reports.stock, reports.shipping)


def products_by_country_and_class(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count live hazmat products and their suppliers by country and hazard class."""
    return suppliers.count_products_by_country_and_class(
        Reports.of(spark, data, settings).suppliers
    )


def hazmat_share_by_product_class(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the hazmat share of live products per product class."""
    reports = Reports.of(spark, data, settings)
    return suppliers.compute_hazmat_share_by_class(
        reports.live_products, reports.declarations
    )


def non_live_products_in_stock(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find hazmat stock for products that are not live in the catalog."""
    reports = Reports.of(spark, data, settings)
    return suppliers.find_non_live_stock(
        reports.stock,
        get_catalog_products(reports.sources),
        reports.settings.live_status,
    )


def supplier_family_roots(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Resolve each supplier to its root company in the supplier hierarchy."""
    return suppliers.find_family_roots(
        Reports.of(spark, data).sources["catalog_supplier"]
    )


def stock_value_by_supplier_family(
    spark: SparkSession, data: str | Reports
) -> DataFrame:
    """Roll up hazmat stock through the supplier hierarchy."""
    reports = Reports.of(spark, data)
    return suppliers.aggregate_family_stock(
        reports.sources["catalog_supplier"], reports.stock
    )


def dashboard_ad_hoc_queries(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    **options: object,
) -> DataFrame:
    """Publish the five tables to a scratch directory and run the dashboard's tile queries. Options: filters, tiles."""
    store = Store.open(spark)
    refresh(Reports.of(spark, data, settings), store)
    return Dashboard(store).page(**options)
