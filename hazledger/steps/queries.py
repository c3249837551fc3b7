"""Named queries that return the intermediate results of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, datediff, expr, lit, to_date

from hazledger.functions import dates, identifiers
from hazledger.operators.joins import deduplicate_with_count, join_skewed
from hazledger.plans.incremental import (
    ORDER_TOTALS,
    PRODUCT_ATTRIBUTES,
    rebuild_order_totals,
)
from hazledger.plans.refresh import refresh
from hazledger.reports import classification, shipping, stock, suppliers
from hazledger.reports.tables import QUANTITY_ON_HAND, SHIPPING_DETAILS
from hazledger.reports.views import Reports
from hazledger.settings import PINNED_SETTINGS, Settings
from hazledger.sources.schemas import HAZARD_ATTRIBUTES, MOVEMENT_COLUMNS
from hazledger.sources.store import Store

# Steps from the stock snapshot to the two stock reports.


def positive_stock_rows(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return snapshot rows with a positive warehouse quantity."""
    return stock.get_positive_stock(Reports.of(spark, data).sources)


def hazmat_stock_rows(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return positive stock rows for hazmat items."""
    sources = Reports.of(spark, data).sources
    return classification.only_hazmat(
        stock.get_positive_stock(sources), sources["hazmat_classification"], "sprid"
    )


def owner_accounts(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return the supplier for each owner account, using the report's column names."""
    return stock.get_owner_accounts(Reports.of(spark, data).sources)


def stock_rows_with_owner(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Left join positive stock rows to their owning supplier and its duplicate count."""
    sources = Reports.of(spark, data).sources
    owners_df = deduplicate_with_count(
        stock.get_owner_accounts(sources), "owner_copies"
    )
    return join_skewed(stock.get_positive_stock(sources), owners_df, "ownerid", "left")


def stock_rows_with_price(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Left join positive stock rows to their owner's prices and duplicate counts. Unknown owners get no price."""
    prices_df = deduplicate_with_count(
        stock.get_wholesale_prices(Reports.of(spark, data).sources), "price_copies"
    )
    return join_skewed(
        stock_rows_with_owner(spark, data), prices_df, ["SprID", "SprOwnerSuID"], "left"
    )


def stock_rows_with_warehouse_text(
    spark: SparkSession, data: str | Reports
) -> DataFrame:
    """Return snapshot rows with the unpadded warehouse ID string that the location report uses to join to bins."""
    snapshot_df = Reports.of(spark, data).sources["inventory_quantity"]
    return snapshot_df.withColumn("warehouse_text", identifiers.warehouse_text("whid"))


def owned_stock(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Sum the six quantities per item, warehouse and owning supplier, before the price join can fan out rows."""
    return stock.aggregate_stock_by_owner(Reports.of(spark, data).sources)


def owned_net_stock(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return the quantity sums before the price join, with the two net quantities added."""
    return stock.with_net_quantities(owned_stock(spark, data))


def unavailable_stock_value(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return the value of units on hand but unavailable for sale, for each stock report row."""
    value_expr = "(QtyInWarehouse - QtyAvailable) * Unit_Wholesale AS unavailable_value"
    return Reports.of(spark, data).stock.selectExpr(*QUANTITY_ON_HAND.key, value_expr)


def stock_with_attributes(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Join the stock report to product attributes, fanning out per attribute group, without the bin join."""
    reports = Reports.of(spark, data)
    return join_skewed(reports.stock, reports.product_attributes, "SprID")


def stock_with_bins(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Join the stock report to bins, fanning out per bin, without the product attribute join."""
    reports = Reports.of(spark, data, settings)
    return stock.with_bins(reports.stock, reports.locations)


def location_report_preview(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the full location report without publishing it."""
    return Reports.of(spark, data, settings).inventory


def stock_report_view(
    spark: SparkSession, data: str | Reports, view: str = "stock_report"
) -> DataFrame:
    """Register the unpublished stock report as a session-scoped temporary view and return it."""
    Reports.of(spark, data).stock.createOrReplaceTempView(view)
    return spark.table(view)


def binned_items(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Join the bin system's lots to their distinct stocked item and product pairs."""
    sources = Reports.of(spark, data).sources
    return join_skewed(
        sources["stored_item"], sources["stock_product"].distinct(), "item_id"
    )


def hazmat_bins(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return the distinct bins of hazmat items across all warehouses, including unlisted ones."""
    return stock.get_hazmat_bins(Reports.of(spark, data).sources)


# Steps from hazard declarations to aggregated attributes.


def declared_ranges(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return the minimum and maximum declared value of each attribute per item."""
    agg_exprs = [
        expr(f"{func}({name}) AS {func}_{name}")
        for name in HAZARD_ATTRIBUTES
        for func in ("min", "max")
    ]
    return Reports.of(spark, data).declarations.groupBy("sprid").agg(*agg_exprs)


def item_attributes(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Aggregate all ten attributes into exactly one row per item."""
    return classification.aggregate_item_attributes(
        Reports.of(spark, data).declarations, "sprid", *HAZARD_ATTRIBUTES
    )


def stored_product_attributes(
    spark: SparkSession, data: str | Reports, target: str | None = None
) -> DataFrame:
    """Overwrite the product attributes table and read it back."""
    store = Store.open(spark, target)
    store.replace(PRODUCT_ATTRIBUTES, Reports.of(spark, data).product_attributes)
    return store.read(PRODUCT_ATTRIBUTES)


# Steps from the movement log to the two shipping reports.


def movement_log(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return the raw movement log, validated against its schema."""
    return Reports.of(spark, data).sources["tran_log"]


def distinct_movements(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Deduplicate the movement log, dropping redelivered rows."""
    return movement_log(spark, data).select(*MOVEMENT_COLUMNS).distinct()


def logged_picks(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Filter the movement log to picks."""
    reports = Reports.of(spark, data, settings)
    return reports.sources["tran_log"].where(shipping.is_pick(reports.settings))


def movements_in_window(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Filter the movement log to rows of any type within the shipping window."""
    reports = Reports.of(spark, data, settings)
    return reports.sources["tran_log"].where(shipping.in_window(reports.settings))


def picks_in_window(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Filter the movement log to picks within the shipping window."""
    reports = Reports.of(spark, data, settings)
    return shipping.get_picks_in_window(reports.sources, reports.settings)


def tagged_picks(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the picks in the window, with hazmat items tagged."""
    declarations_df = Reports.of(spark, data).declarations
    return classification.tag_hazmat(
        picks_in_window(spark, data, settings), declarations_df, "item_number"
    )


def hazmat_pick_rows(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the hazmat picks in the window, before the bin and order joins."""
    return tagged_picks(spark, data, settings).where("hazmat_sprid IS NOT NULL")


def picks_with_bin(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Inner join the picks in the window to their bins, with one row per pick and distinct bin indicator."""
    reports = Reports.of(spark, data, settings)
    return shipping.with_bin_indicator(picks_in_window(spark, reports), reports.sources)


def live_orders(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the distinct versions of orders with a customer order type."""
    reports = Reports.of(spark, data, settings)
    return shipping.get_live_orders(reports.sources, reports.settings)


def movements_with_warehouse(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Inner join the movement log to warehouses, with one row per movement and distinct warehouse label."""
    sources = Reports.of(spark, data).sources
    return join_skewed(
        sources["tran_log"], shipping.get_warehouse_labels(sources), "wh_id"
    )


def _select_movement_times(spark: SparkSession, data: str | Reports) -> DataFrame:
    return movement_log(spark, data).select("tran_log_id", "start_tran_date")


def movement_days(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return the reporting date of each log row."""
    return _select_movement_times(spark, data).withColumn(
        "start_date", to_date("start_tran_date")
    )


def movement_months(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return the month used to report and partition each log row."""
    return _select_movement_times(spark, data).withColumn(
        "tran_date", dates.month_start("start_tran_date")
    )


def movement_month_names(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return the dashboard month label of each log row."""
    return _select_movement_times(spark, data).withColumn(
        "month_name", dates.month_label("start_tran_date")
    )


def movement_ages(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each log row's age in days as of the run date. Rows with a negative age are not reported yet."""
    reports = Reports.of(spark, data, settings)
    age_days = datediff(lit(reports.settings.run_date), to_date("start_tran_date"))
    return _select_movement_times(spark, reports).withColumn("age_days", age_days)


def window_at_arrival(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the start of the shipping window as of each log row's load date."""
    reports = Reports.of(spark, data, settings)
    window_start = add_months(to_date("loaded_at"), -reports.settings.months).alias(
        "window_start"
    )
    return reports.sources["tran_log"].select(
        "tran_log_id", "start_tran_date", "loaded_at", window_start
    )


def order_activity(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each order's hazmat total, row count and latest pick time."""
    return shipping.aggregate_order_activity(Reports.of(spark, data, settings).shipping)


def stored_order_activity(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish the shipping report, then rebuild the order totals table from the published rows."""
    store = Store.open(spark, target)
    refresh(Reports.of(spark, data, settings), store, [SHIPPING_DETAILS])
    rebuild_order_totals(store)
    return store.read(ORDER_TOTALS)


def picks_with_order_total(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the shipping report with each order's total, before the product attribute join can fan out rows."""
    return shipping.with_order_total(Reports.of(spark, data, settings).shipping)


def store_order_numbers(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return all orders with the store order number parsed as an integer, as in the shipment summary."""
    orders_df = Reports.of(spark, data).sources["wms_order"]
    return orders_df.withColumn(
        "Store_order_num_int", identifiers.try_parse_long("store_order_number")
    )


# Steps from the catalog to the supplier report.


def product_status_reasons(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Return each product row's status reason: the scan/sell reason, falling back to the discontinued reason."""
    sources = Reports.of(spark, data).sources
    return suppliers.with_status_reason(sources["product"], sources).select(
        "prsku", "prstatus", "Status_Reason"
    )


def supplier_report_by_product(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the unpublished supplier report, sorted by product for readability."""
    return Reports.of(spark, data, settings).suppliers.orderBy(
        "PrSKU", "SupplierID", "SprID"
    )
