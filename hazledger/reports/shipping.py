"""Shipping reports: hazmat picks for customer orders and hazmat totals per order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, inline, to_date

from hazledger.functions.dates import (
    between_midnights,
    timestamp_ntz_literal,
    month_label,
    month_start,
)
from hazledger.functions.identifiers import warehouse_label, try_parse_long
from hazledger.operators.broadcast import can_broadcast_all, get_broadcast_threshold
from hazledger.operators.grouping import summarize
from hazledger.operators.joins import (
    get_hot_keys,
    join_group_total,
    join_skewed,
    split_by_keys,
)
from hazledger.reports.classification import (
    get_hazmat_items,
    only_hazmat,
    tag_hazmat,
    prune_non_hazmat,
)
from hazledger.reports.stock import get_stocked_product_attributes
from hazledger.reports.tables import (
    SHIPMENT_SUMMARY,
    SHIPPING_DETAILS,
    STOCKED_PRODUCT_COLUMNS,
)
from hazledger.settings import Settings
from hazledger.sources.extracts import Sources

SHIPPING_SOURCES = (
    "tran_log",
    "hazmat_classification",
    "bin_location",
    "wms_order",
    "code_list",
)
# Composite key of a pick: shipping rows that match on these columns belong to the same pick.
PICK_COLUMNS = (
    "tran_log_id",
    "start_tran_date",
    "item_number",
    "tran_qty",
    "order_number",
)
# Broadcast an item's attributes if its shipping rows exceed the row threshold and its variants are within the limit.
BEST_SELLER_ROWS, BEST_SELLER_VARIANTS = 100, 16


def is_pick(settings: Settings) -> Column:
    """Return a predicate matching log rows that are picks."""
    return col("tran_type") == settings.pick_type


def in_window(settings: Settings) -> Column:
    """Return a predicate matching rows in the shipping window, which ends at the start of the run date unless open-ended."""
    if settings.open_ended:
        return col("start_tran_date") >= timestamp_ntz_literal(settings.first_date)
    return between_midnights("start_tran_date", settings.first_date, settings.run_date)


def is_live_order(settings: Settings) -> Column:
    """Return a predicate matching customer orders."""
    return col("type_id").isin(*settings.order_types)


def get_picks_in_window(sources: Sources, settings: Settings) -> DataFrame:
    """Filter the transaction log to picks within the shipping window."""
    return sources["tran_log"].where(is_pick(settings) & in_window(settings))


def get_live_orders(sources: Sources, settings: Settings) -> DataFrame:
    """Return the distinct versions of every customer order."""
    return (
        sources["wms_order"].where(is_live_order(settings)).drop("type_id").distinct()
    )


def get_warehouse_labels(sources: Sources) -> DataFrame:
    """Return the distinct labels of each warehouse, keyed by the transaction log's `wh_id`."""
    cities = sources.codes("warehouse", "wh_id", "city")
    return cities.select(
        "wh_id", warehouse_label("wh_id", "city").alias("Warehouse")
    ).distinct()


def with_bin_indicator(picks: DataFrame, sources: Sources) -> DataFrame:
    """Inner join picks to their bins, returning one row per pick and distinct bin indicator."""
    return join_skewed(
        picks, sources["bin_location"].distinct(), ["wh_id", "location_id"]
    )


def _can_broadcast_lookups(sources: Sources) -> bool:
    return can_broadcast_all(
        get_hazmat_items(sources["hazmat_classification"]),
        sources["bin_location"],
        sources["code_list"],
    )


def _join_bins_and_warehouses(
    picks: DataFrame,
    sources: Sources,
    classify: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> DataFrame:
    """Filter or tag picks with `classify`, add the bin indicator and warehouse label, and deduplicate."""
    declarations = sources["hazmat_classification"]
    picks = picks.withColumnRenamed("control_number", "order_number").select(
        *PICK_COLUMNS, "wh_id", "location_id"
    )

    def join_lookups(rows: DataFrame) -> DataFrame:
        with_bins = with_bin_indicator(
            classify(rows, declarations, "item_number"), sources
        )
        return join_skewed(with_bins, get_warehouse_labels(sources), "wh_id").drop(
            "wh_id", "location_id"
        )

    if _can_broadcast_lookups(sources):
        return join_lookups(picks).distinct()
    # Deduplicate before the shuffle joins, since duplicates compress too well to be detected as skew. After that,
    # only the rare picks logged for multiple bins can produce duplicate rows, so only they need a second distinct.
    pick_bins = summarize(
        picks, *PICK_COLUMNS, bins="collect_set(struct(wh_id, location_id))"
    )
    single_bin, multi_bin = (
        pick_bins.where(f"size(bins) {condition}").select(*PICK_COLUMNS, inline("bins"))
        for condition in ("= 1", "> 1")
    )
    return join_lookups(single_bin).union(join_lookups(multi_bin).distinct())


def _build_date_columns() -> dict[str, Column]:
    return {
        "start_date": to_date("start_tran_date"),
        "month_name": month_label("start_tran_date"),
        "tran_date": month_start("start_tran_date"),
    }


def _build_report_rows(
    picks: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Build report rows from deduplicated picks that are already joined to their bins and warehouses.

    Orders are deduplicated before the join, so the result is distinct too. Date columns are added last to
    keep them out of the shuffles.
    """
    return join_skewed(
        picks, get_live_orders(sources, settings), "order_number"
    ).withColumns(_build_date_columns())


def build_pick_transactions(sources: Sources, settings: Settings) -> DataFrame:
    """Return the distinct picks for customer orders in the shipping window; `hazmat_sprid` is null for non-hazmat items."""
    sources.check(SHIPPING_SOURCES)
    picks = _join_bins_and_warehouses(
        get_picks_in_window(sources, settings), sources, tag_hazmat
    )
    return _build_report_rows(picks, sources, settings).selectExpr(
        *SHIPPING_DETAILS.columns
    )


def shipping_details(sources: Sources, settings: Settings) -> DataFrame:
    """Return the distinct hazmat picks for customer orders in the shipping window.

    Rows are deduplicated on all columns. A redelivered pick appears once, but a pick whose bin, order or
    warehouse has two conflicting lookup rows appears twice.
    """
    sources.check(SHIPPING_SOURCES)
    candidates = get_picks_in_window(sources, settings)
    if not _can_broadcast_lookups(sources):
        candidates = prune_non_hazmat(
            candidates, sources["hazmat_classification"], "item_number"
        )
    picks = _join_bins_and_warehouses(candidates, sources, only_hazmat)
    report_rows = _build_report_rows(picks, sources, settings).selectExpr(
        "*", "item_number AS hazmat_sprid"
    )
    return report_rows.selectExpr(*SHIPPING_DETAILS.columns)


def deduplicate_picks(shipping: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate by pick and warehouse label for summing units. The report repeats picks per indicator and order version."""
    return shipping.select(*PICK_COLUMNS, "Warehouse", *extra_columns).distinct()


def aggregate_order_hazmat_totals(shipping: DataFrame) -> DataFrame:
    """Return the total hazmat units picked for each order."""
    return aggregate_order_activity(shipping).select("Ordernumber", "Total_hazmat")


def aggregate_order_activity(shipping: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate hazmat units, report row count and latest pick time by order and any `extra_keys`."""
    return shipping.groupBy(col("order_number").alias("Ordernumber"), *extra_keys).agg(
        F.sum("tran_qty").alias("Total_hazmat"),
        count("*").alias("pick_rows"),
        F.max("start_tran_date").alias("last_pick"),
    )


def with_order_total(shipping: DataFrame) -> DataFrame:
    """Add `Total_hazmat`, the total units of the order that each row belongs to."""
    return join_group_total(
        shipping, "order_number", F.sum("tran_qty").alias("Total_hazmat")
    )


def _with_attributes(
    rows: DataFrame, inventory: DataFrame, item_row_counts: DataFrame
) -> DataFrame:
    """Left join product attributes by item, using a broadcast join for hot keys (best sellers) to avoid skew."""
    attributes = get_stocked_product_attributes(inventory).selectExpr(
        "*", "SprID AS item_number"
    )
    if get_broadcast_threshold(rows.sparkSession) < 0 or can_broadcast_all(attributes):
        return join_skewed(rows, attributes, "item_number", "left")
    variants = inventory.selectExpr(
        "SprID AS item_number", f"hash({', '.join(STOCKED_PRODUCT_COLUMNS)})"
    ).distinct()
    high_fanout_items = (
        variants.groupBy("item_number").count().where(f"count > {BEST_SELLER_VARIANTS}")
    )
    hot_keys = get_hot_keys(
        item_row_counts.join(high_fanout_items, "item_number", "left_anti"),
        BEST_SELLER_ROWS,
    )
    (hot_rows, cold_rows), (hot_attributes, cold_attributes) = (
        split_by_keys(side, "item_number", hot_keys) for side in (rows, attributes)
    )
    hot_joined = hot_rows.join(broadcast(hot_attributes), "item_number", "left")
    return hot_joined.unionByName(
        join_skewed(cold_rows, cold_attributes, "item_number", "left")
    )


def build_shipment_summary(shipping: DataFrame, inventory: DataFrame) -> DataFrame:
    """Enrich each hazmat pick with its order total, a numeric store order number and product attributes.

    The total is computed before the attribute join fans out any rows. Attributes come from the location report,
    so they are null for sold-out items. Columns derived from the pick time or item are dropped and recomputed
    to keep them out of the shuffles.
    """
    derived_columns = {**_build_date_columns(), "hazmat_sprid": col("item_number")}
    with_totals = with_order_total(shipping.drop(*derived_columns))
    enriched = _with_attributes(
        with_totals, inventory, shipping.groupBy("item_number").count()
    )
    order_columns = {
        "Store_order_num_int": try_parse_long("store_order_number"),
        "Ordernumber": col("order_number"),
    }
    return enriched.withColumns(derived_columns | order_columns).selectExpr(
        *SHIPMENT_SUMMARY.columns
    )
