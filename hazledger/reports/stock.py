"""Stock reports: hazmat quantities, valuations and bin locations per warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hazledger.functions.identifiers import warehouse_text
from hazledger.operators.broadcast import (
    can_broadcast_all,
    distinct_if_shuffled,
    prefilter_by_columns,
)
from hazledger.operators.grouping import summarize
from hazledger.operators.joins import (
    deduplicate_with_count,
    salted_left_join,
    join_skewed,
    join_tiled,
)
from hazledger.reports.classification import (
    get_hazmat_items,
    only_hazmat,
    prune_non_hazmat,
)
from hazledger.reports.tables import (
    INVENTORY_BY_LOCATION,
    QUANTITY_ON_HAND,
    STOCKED_PRODUCT_COLUMNS,
)
from hazledger.sources.extracts import Sources

STOCK_SOURCES = (
    "inventory_quantity",
    "hazmat_classification",
    "stock_product",
    "code_list",
    "catalog_supplier",
    "supplier_stock_product",
)
BIN_SOURCES = ("stored_item", "stock_product", "hazmat_classification")

# Maps each quantity column of the stock report to the snapshot column it sums.
QUANTITIES = {
    "QtyInWarehouse": "qtyinwarehouse",
    "QtyOnHand": "qtyonhand",
    "QtyOnHold": "qtyonhold",
    "QtyAvailable": "qtyavailableforsale",
    "QtyUnprocessedAdjustments": "qtyunprocessedadjustments",
    "QtyUnprocessedCycleCount": "qtyunprocessedcyclecount",
}

# Maps each valuation column to the quantity column that is multiplied by the unit price.
VALUATIONS = {
    "Value": "QtyInWarehouse",
    "Available_Value": "QtyAvailable",
    "Total_Value": "QtyActual",
    "Total_Value_Less_Cycle": "QtyActualLessCycle",
}


def get_positive_stock(sources: Sources) -> DataFrame:
    """Return snapshot rows with a positive warehouse quantity. Other rows never contribute to any quantity."""
    return sources["inventory_quantity"].where("qtyinwarehouse > 0")


def get_owner_accounts(sources: Sources) -> DataFrame:
    """Return the mapping from stock owner accounts to suppliers."""
    return sources["catalog_supplier"].selectExpr(
        "sprownerid AS ownerid", "suid AS SprOwnerSuID", "suname AS SuName"
    )


def get_wholesale_prices(sources: Sources) -> DataFrame:
    """Return the wholesale price rows for each item and supplier."""
    return sources["supplier_stock_product"].selectExpr(
        "sprid AS SprID", "sprsuid AS SprOwnerSuID", "sprwholesale AS Unit_Wholesale"
    )


def aggregate_stock_by_owner(sources: Sources) -> DataFrame:
    """Sum hazmat stock quantities by item, product, named warehouse and owning supplier.

    A supplier's accounts are grouped together, as are all unknown owners. Each duplicate lookup row counts the
    stock again; lookups are deduplicated with counts first, so duplicates scale quantities without join fan-out.
    """
    products = deduplicate_with_count(
        sources["stock_product"].select("sprid", "sprprsku"), "product_copies"
    )
    warehouse_names = deduplicate_with_count(
        sources.codes("wms_warehouse", "whid", "WH_Name"), "name_copies"
    )
    owners = deduplicate_with_count(get_owner_accounts(sources), "owner_copies")

    hazmat_products = only_hazmat(products, sources["hazmat_classification"], "sprid")
    df = get_positive_stock(sources)
    if not can_broadcast_all(hazmat_products, warehouse_names, owners):
        df = prune_non_hazmat(df, sources["hazmat_classification"], "sprid")
        df = summarize(
            df,
            "sprid",
            "whid",
            "ownerid",
            **{name: f"sum({name})" for name in QUANTITIES.values()},
        )
    df = join_skewed(df, hazmat_products, "sprid")
    df = join_skewed(df, warehouse_names, "whid")
    df = join_skewed(df, owners, "ownerid", "left")

    multiplier = "product_copies * name_copies * coalesce(owner_copies, 1)"
    sum_exprs = [
        expr(f"sum({name} * {multiplier}) AS {name}") for name in QUANTITIES.values()
    ]
    grouped = df.groupBy(
        "sprid", "sprprsku", warehouse_text("whid"), "WH_Name", "SprOwnerSuID", "SuName"
    )
    return grouped.agg(*sum_exprs).toDF(
        "SprID", "SprPrSKU", "WHID", "WH_Name", "SprOwnerSuID", "SuName", *QUANTITIES
    )


def with_net_quantities(df: DataFrame) -> DataFrame:
    """Add quantities net of unprocessed adjustments and cycle counts. An all-null sum yields a null result."""
    actual_df = df.selectExpr(
        "*", "QtyInWarehouse - QtyUnprocessedAdjustments AS QtyActual"
    )
    return actual_df.selectExpr(
        "*", "QtyActual - QtyUnprocessedCycleCount AS QtyActualLessCycle"
    )


def _with_valuations(priced_df: DataFrame) -> DataFrame:
    valuation_exprs = (
        f"Unit_Wholesale * {quantity} AS {name}"
        for name, quantity in VALUATIONS.items()
    )
    return with_net_quantities(priced_df).selectExpr("*", *valuation_exprs)


def quantity_on_hand(sources: Sources) -> DataFrame:
    """Return hazmat stock and its wholesale value per item, warehouse, owning supplier and price.

    Two different prices produce two rows, each with the full quantity; a duplicated price doubles the quantity.
    """
    sources.check(STOCK_SOURCES)
    declarations = sources["hazmat_classification"]
    prices = get_wholesale_prices(sources)
    # Filter out non-hazmat prices early only if it does not require an extra shuffle.
    if can_broadcast_all(get_hazmat_items(declarations)):
        prices = only_hazmat(prices, declarations, "SprID")
    prices = deduplicate_with_count(prices, "price_copies")
    priced_df = join_skewed(
        aggregate_stock_by_owner(sources), prices, ["SprID", "SprOwnerSuID"], "left"
    ).selectExpr(
        *QUANTITY_ON_HAND.key,
        *(f"{name} * coalesce(price_copies, 1) AS {name}" for name in QUANTITIES),
    )
    return _with_valuations(priced_df).selectExpr(*QUANTITY_ON_HAND.columns)


def get_hazmat_bins(sources: Sources) -> DataFrame:
    """Return the distinct bins of every hazmat item across all warehouses, whether or not it is in stock."""
    sources.check(BIN_SOURCES)
    items = sources["stock_product"].select("item_id", "sprid").distinct()
    hazmat_items = only_hazmat(items, sources["hazmat_classification"], "sprid")
    lots = sources["stored_item"]
    if not can_broadcast_all(hazmat_items):
        lots = prefilter_by_columns(
            lots, hazmat_items.where("item_id IS NOT NULL").select("item_id")
        )
    hazmat_lots = join_skewed(
        distinct_if_shuffled(lots, hazmat_items), hazmat_items, "item_id"
    )
    return hazmat_lots.select("wh_id", "sprid", "location_id").distinct()


def get_hazmat_locations(sources: Sources, warehouse_ids: Sequence[str]) -> DataFrame:
    """Return the distinct bins of every hazmat item in the given warehouses."""
    return get_hazmat_bins(sources).where(col("wh_id").isin(*warehouse_ids))


def with_bins(stock: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join stock to its item's bins, giving one row per bin, or a null bin if none match.

    Warehouse IDs are compared as strings, so '2' does not match '02'.
    """
    bins = locations.selectExpr("sprid AS SprID", "wh_id AS WHID", "location_id")
    return salted_left_join(stock, bins, ["SprID", "WHID"])


def build_inventory_by_location(
    stock: DataFrame, attributes: DataFrame, locations: DataFrame
) -> DataFrame:
    """Join each stock row to every product attribute group and every bin of its item.

    Quantities are repeated rather than split across rows, so totals must come from the stock report. Net
    quantities and valuations are derived after the joins to keep them out of the shuffles.
    """
    join_fn = (
        join_skewed
        if can_broadcast_all(attributes)
        else partial(join_tiled, share_shuffles=True)
    )
    df = stock.select(*QUANTITY_ON_HAND.key, *QUANTITIES)
    return _with_valuations(
        join_fn(with_bins(df, locations), attributes, "SprID")
    ).selectExpr(*INVENTORY_BY_LOCATION.columns)


def get_stocked_product_attributes(stock_with_attributes: DataFrame) -> DataFrame:
    """Return the attributes of in-stock items, deduplicated across warehouses, owners and bins."""
    return stock_with_attributes.selectExpr(*STOCKED_PRODUCT_COLUMNS).distinct()
