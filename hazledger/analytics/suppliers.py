"""Analytics on suppliers, their products and their corporate hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from hazledger.operators.grouping import summarize
from hazledger.operators.hierarchy import find_roots, sum_descendants
from hazledger.operators.joins import join_group_total, join_skewed
from hazledger.reports.classification import with_classified_flag
from hazledger.sources.scratch import materialize


def build_scorecard(
    suppliers: DataFrame, stock: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Build one row per supplier in the supplier report, with product counts, owned units and picked units.

    Picks are aggregated by item before the join to suppliers. An item counts in full for each of its suppliers.
    """
    offers = summarize(
        suppliers, "SupplierID", "PrSKU", "SprID", active="bool_or(IsActive)"
    )
    offers = materialize(offers, "offers")
    products = summarize(offers, "SupplierID", "PrSKU", active="bool_or(active)")
    scorecard = summarize(
        join_group_total(products, "PrSKU", count("*").alias("sellers")),
        "SupplierID",
        product_count="count(*)",
        active_products="count_if(active)",
        sole_source_products="count_if(sellers = 1)",
    )
    owned_stock = summarize(
        stock,
        col("SprOwnerSuID").alias("SupplierID"),
        owned_units="sum(QtyInWarehouse)",
    )
    item_units = summarize(
        shipping, col("item_number").alias("SprID"), units="sum(tran_qty)"
    )
    supplier_items = join_skewed(
        offers.select("SupplierID", "SprID").distinct(), item_units, "SprID"
    )
    supplier_picks = summarize(supplier_items, "SupplierID", picked_units="sum(units)")
    scorecard = scorecard.join(owned_stock, "SupplierID", "left").join(
        supplier_picks, "SupplierID", "left"
    )
    return scorecard.fillna(0, ["owned_units", "picked_units"])


def count_products_by_country_and_class(suppliers: DataFrame) -> DataFrame:
    """Count live hazmat products, suppliers and active dropship products by country and hazard class."""
    return summarize(
        suppliers,
        "cylongname",
        "Hazard_Classm",
        product_count="count(DISTINCT PrSKU)",
        supplier_count="count(DISTINCT SupplierID)",
        dropship_products="count(DISTINCT PrSKU) FILTER (WHERE sudropship AND IsActive)",
    )


def compute_hazmat_share_by_class(
    live_products: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Compute the share of live products with a hazard declaration in each product class."""
    products = summarize(
        live_products.where("PrSKU IS NOT NULL"),
        "clid",
        "PrSKU",
        name="max(ClInternalRef)",
    )
    return summarize(
        with_classified_flag(products, declarations, "PrSKU"),
        "clid",
        class_name="max(name)",
        product_count="count(*)",
        hazmat_products="count_if(classified)",
        hazmat_share="count_if(classified) / count(*)",
    )


def find_non_live_stock(
    stock: DataFrame, products: DataFrame, live_status: str
) -> DataFrame:
    """Return stock by product and warehouse for products not live in the catalog, with their status and reason."""
    statuses = summarize(
        products.withColumn("live", col("prstatusname").eqNullSafe(live_status)),
        col("PrSKU").alias("SprPrSKU"),
        live="bool_or(live)",
        prstatusname="max(prstatusname)",
        Status_Reason="max(Status_Reason)",
    )
    product_stock = summarize(
        stock.where("SprPrSKU IS NOT NULL"),
        "SprPrSKU",
        "WHID",
        units="sum(QtyInWarehouse)",
        stock_value="sum(Value)",
    )
    non_live_stock = join_skewed(product_stock, statuses, "SprPrSKU", "left").where(
        "live IS NOT TRUE"
    )
    return non_live_stock.selectExpr(
        "SprPrSKU",
        "WHID",
        "live IS NOT NULL AS in_catalog",
        "prstatusname",
        "Status_Reason",
        "units",
        "stock_value",
    )


def build_parent_links(accounts: DataFrame) -> DataFrame:
    """Map each supplier (`node`) to its smallest `parent` ID, ignoring self-references and unknown suppliers."""
    known_ids = accounts.selectExpr("suid AS suparentsuid", "true AS known").distinct()
    candidates = join_skewed(
        accounts.where("suid IS NOT NULL"), known_ids, "suparentsuid", "left"
    )
    return summarize(
        candidates,
        col("suid").alias("node"),
        parent="min(suparentsuid) FILTER (WHERE known AND suparentsuid != suid)",
    )


def find_family_roots(accounts: DataFrame) -> DataFrame:
    """Find each supplier's root company and depth in the hierarchy, unless its parent links lead into a cycle."""
    return find_roots(build_parent_links(accounts)).toDF(
        "suid", "parent_suid", "root_suid", "depth", "looped"
    )


def aggregate_family_stock(accounts: DataFrame, stock: DataFrame) -> DataFrame:
    """Return each supplier's own hazmat stock and a rollup over the supplier and its subsidiaries at any depth."""
    owned_stock = summarize(
        stock,
        col("SprOwnerSuID").alias("node"),
        units="sum(QtyInWarehouse)",
        value="sum(Value)",
    )
    links = build_parent_links(accounts).join(owned_stock, "node", "left")
    links = links.selectExpr(
        "node",
        "parent",
        "1L AS members",
        "coalesce(units, 0) AS units",
        "coalesce(value, 0) AS value",
    )
    return sum_descendants(links, ["members", "units", "value"]).selectExpr(
        "node AS suid",
        "total_members AS family_size",
        "units AS own_units",
        "total_units AS family_units",
        "total_value AS family_value",
    )
