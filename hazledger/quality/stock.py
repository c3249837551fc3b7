"""Reconciliations of the stock reports with their sources and with each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from hazledger.functions.identifiers import padded_warehouse, warehouse_text
from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_skewed
from hazledger.reports.classification import only_hazmat
from hazledger.reports.stock import get_positive_stock
from hazledger.sources.extracts import Sources


def find_duplicate_prices(
    stock: DataFrame, prices: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Find hazmat items with multiple price rows from one supplier, and the surplus units they add to the report."""
    duplicates = summarize(
        prices.where("sprsuid IS NOT NULL"),
        "sprid",
        "sprsuid",
        price_rows="count(*)",
        price_count="count(DISTINCT sprwholesale)",
        min_price="min(sprwholesale)",
        max_price="max(sprwholesale)",
    ).where("price_rows > 1")
    reported = summarize(
        stock, "SprID", "SprOwnerSuID", units="sum(QtyInWarehouse)"
    ).toDF("sprid", "sprsuid", "units")
    joined = only_hazmat(duplicates, declarations, "sprid").join(
        reported, ["sprid", "sprsuid"], "left"
    )
    return joined.selectExpr(
        *duplicates.columns,
        "coalesce(units, 0) AS reported_units",
        "coalesce(units - units DIV price_rows, 0) AS surplus_units",
    )


def find_bin_mismatches(
    stock: DataFrame, bins: DataFrame, warehouse_ids: Sequence[str]
) -> DataFrame:
    """Find stock with no bin in the location report, with the reason, and items that have a bin but no stock.

    `bins` must contain the distinct bins of hazmat items in all warehouses, including those not in `warehouse_ids`.
    """
    stock_totals = summarize(
        stock,
        col("SprID").alias("sprid"),
        padded_warehouse("WHID").alias("wh_id"),
        units="sum(QtyInWarehouse)",
        unpadded="bool_or(length(WHID) = 1)",
    )
    bin_counts = summarize(
        bins.dropna(subset=["wh_id", "location_id"]),
        "sprid",
        "wh_id",
        bin_count="count(*)",
    )
    mismatch_reason = (
        when(isnull("bin_count"), "no_bin")
        .when(isnull("units"), "no_stock")
        .when(~col("wh_id").isin(*warehouse_ids), "unlisted_warehouse")
        .when(col("unpadded"), "unpadded_id")
    )
    joined = stock_totals.join(bin_counts, ["sprid", "wh_id"], "full")
    findings = joined.select(
        "sprid", "wh_id", mismatch_reason.alias("finding"), "units", "bin_count"
    )
    return findings.where("finding IS NOT NULL").fillna(0, ["units", "bin_count"])


def measure_location_overstatement(
    stock: DataFrame, attributes: DataFrame, locations: DataFrame
) -> DataFrame:
    """Measure how much summing the location report overstates each warehouse's stock.

    The report fans out each stock row to one row per attribute group and bin, so its sums are derived from
    those two counts without materializing the report.
    """
    item_totals = summarize(
        stock,
        "SprID",
        "WHID",
        listed="count(*)",
        units="sum(QtyInWarehouse)",
        worth="sum(Value)",
    )
    bin_counts = summarize(locations, "sprid", "wh_id", bins="count(*)").toDF(
        "SprID", "WHID", "bins"
    )
    variant_counts = summarize(attributes, "SprID", variants="count(*)")
    item_totals = join_skewed(
        item_totals.join(bin_counts, ["SprID", "WHID"], "left"), variant_counts, "SprID"
    )
    return summarize(
        item_totals.selectExpr("*", "variants * coalesce(bins, 1) AS repeats"),
        "WHID",
        stock_rows="sum(listed)",
        stock_units="sum(units)",
        stock_value="sum(worth)",
        location_rows="sum(listed * repeats)",
        location_units="sum(units * repeats)",
        location_value="sum(worth * repeats)",
        overstatement="sum(units * repeats) / sum(units)",
    )


def reconcile_snapshot(sources: Sources, stock: DataFrame) -> DataFrame:
    """Reconcile the snapshot's hazmat units with those in the stock report, per warehouse.

    Reported units equal snapshot units, minus units of unknown products, minus remaining units in unknown
    warehouses, plus units double-counted because of duplicate lookup rows.
    """
    item_units = summarize(
        get_positive_stock(sources), "sprid", "whid", units="sum(qtyinwarehouse)"
    )
    item_units = only_hazmat(item_units, sources["hazmat_classification"], "sprid")
    products = (
        sources["stock_product"].selectExpr("sprid", "true AS product").distinct()
    )
    warehouses = (
        sources.codes("wms_warehouse", "whid", "name")
        .selectExpr("whid", "true AS warehouse")
        .distinct()
    )
    snapshot = summarize(
        join_skewed(
            join_skewed(item_units, products, "sprid", "left"),
            warehouses,
            "whid",
            "left",
        ),
        warehouse_text("whid").alias("WHID"),
        snapshot_units="sum(units)",
        unknown_product_units="sum(if(product IS NULL, units, 0))",
        unknown_warehouse_units="sum(if(product AND warehouse IS NULL, units, 0))",
    )
    reported = summarize(stock, "WHID", reported_units="sum(QtyInWarehouse)")
    joined = snapshot.join(reported, "WHID", "left").fillna(0, "reported_units")
    expected_units_sql = (
        "snapshot_units - unknown_product_units - unknown_warehouse_units"
    )
    return joined.selectExpr(
        *snapshot.columns,
        f"reported_units - ({expected_units_sql}) AS repeated_units",
        "reported_units",
    )
