"""Supplier report: the suppliers of each live product and their hazard declarations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from hazledger.operators.broadcast import can_broadcast_all
from hazledger.operators.joins import (
    get_hot_keys,
    salted_left_join,
    join_skewed,
    join_tiled,
    split_by_keys,
)
from hazledger.reports.classification import aggregate_supplier_attributes
from hazledger.reports.tables import CATALOG_COLUMNS, SUPPLIER_DETAILS
from hazledger.sources.extracts import Sources

CATALOG_SOURCES = ("product", "code_list", "supplier_part", "catalog_supplier")
SUPPLIER_SOURCES = (*CATALOG_SOURCES, "hazmat_classification")
# Products with more source rows than this are treated as hot keys and spread across tasks.
ROWS_PER_PRODUCT = 2000


def _join_code_label(
    rows: DataFrame, sources: Sources, list_name: str, code: str, label: str, how: str
) -> DataFrame:
    return join_skewed(
        rows, sources.codes(list_name, code, label).distinct(), code, how
    )


def with_status_reason(products: DataFrame, sources: Sources) -> DataFrame:
    """Replace both reason codes with `Status_Reason`, preferring the scan/sell reason to the discontinued reason."""
    df = _join_code_label(
        products, sources, "scan_sell_reason", "pracsid", "scan_sell", "left"
    )
    df = _join_code_label(
        df, sources, "discontinued_reason", "prdrid", "discontinued", "left"
    )
    df = df.withColumn("Status_Reason", coalesce("scan_sell", "discontinued"))
    return df.drop("pracsid", "prdrid", "scan_sell", "discontinued")


def _get_labelled_products(sources: Sources) -> DataFrame:
    df = sources["product"].withColumnsRenamed(
        {"prsku": "PrSKU", "prbclgid": "PrBclgID"}
    )
    df = _join_code_label(
        df, sources, "product_status", "prstatus", "prstatusname", "inner"
    )
    df = _join_code_label(df, sources, "country", "prcyid", "cylongname", "left")
    df = with_status_reason(df, sources).selectExpr(
        "*", "explode(array_distinct(clids)) AS clid"
    )
    df = _join_code_label(
        df, sources, "product_class", "clid", "ClInternalRef", "inner"
    )
    return df.drop("prstatus", "clids")


def get_catalog_products(sources: Sources) -> DataFrame:
    """Return distinct labelled products per product class, dropping rows with an unknown status or class."""
    return _get_labelled_products(sources).distinct()


def live_products(sources: Sources, status: str) -> DataFrame:
    """Return the rows of `get_catalog_products` with the given status."""
    return get_catalog_products(sources).where(col("prstatusname") == status)


def get_supplier_links(sources: Sources) -> DataFrame:
    """Return the distinct product-supplier links, both active and inactive."""
    return sources["supplier_part"].toDF("PrSKU", "SupplierID", "IsActive").distinct()


def _with_supplier(links: DataFrame, sources: Sources) -> DataFrame:
    """Left join supplier attributes, deduplicated because the source has one row per owner account."""
    suppliers = sources["catalog_supplier"].drop("sprownerid").distinct()
    suppliers = suppliers.withColumnRenamed("suparentsuid", "SuParentSuID").selectExpr(
        "*", "suid AS SupplierID"
    )
    return join_skewed(links, suppliers, "SupplierID", "left")


def build_supplier_catalog(sources: Sources) -> DataFrame:
    """Return catalog products of any status per class and supplier, including products without a supplier.

    Products and offers are each deduplicated before the join, so the joined rows are also distinct.
    """
    sources.check(CATALOG_SOURCES)
    offers = _with_supplier(get_supplier_links(sources), sources)
    return salted_left_join(get_catalog_products(sources), offers, "PrSKU").selectExpr(
        *CATALOG_COLUMNS
    )


def supplier_details(sources: Sources, status: str) -> DataFrame:
    """Return live catalog products per supplier, with that supplier's hazard declarations for the product.

    Declarations are joined on product and supplier only, so every catalog class is paired with every declared
    class. Inactive offers are kept; offers without a declaration are dropped.
    """
    sources.check(SUPPLIER_SOURCES)
    if can_broadcast_all(sources["hazmat_classification"]):
        return _build_details_skew_tolerant(sources, status)
    table_names = ("product", "supplier_part", "hazmat_classification")
    product_skus, offer_skus, declared_skus = (
        sources[name].select("prsku") for name in table_names
    )
    hot_keys = get_hot_keys(
        product_skus.union(offer_skus).union(declared_skus).groupBy("prsku").count(),
        ROWS_PER_PRODUCT,
    )
    splits = zip(
        *(split_by_keys(sources[name], "prsku", hot_keys) for name in table_names)
    )
    hot_sources, cold_sources = (
        sources.replacing(**dict(zip(table_names, tables))) for tables in splits
    )
    return _build_details_copartitioned(cold_sources, status).union(
        _build_details_skew_tolerant(hot_sources, status)
    )


def _build_details_copartitioned(sources: Sources, status: str) -> DataFrame:
    """Build the report for non-skewed products, reusing one shuffle per source for its grouping and both joins."""
    declarations = aggregate_supplier_attributes(
        sources["hazmat_classification"].repartition("prsku")
    )
    links = get_supplier_links(
        sources.replacing(supplier_part=sources["supplier_part"].repartition("prsku"))
    )
    products = (
        _get_labelled_products(sources)
        .where(col("prstatusname") == status)
        .repartition("PrSKU")
        .distinct()
    )
    # Use BETWEEN because an equality predicate would make the supplier a join key and reshuffle both sides.
    offers = links.join(
        declarations, expr("PrSKU = SKU AND SupplierID BETWEEN Suppid AND Suppid")
    )
    return _with_supplier(products.join(offers, "PrSKU"), sources).selectExpr(
        *SUPPLIER_DETAILS.columns
    )


def _build_details_skew_tolerant(sources: Sources, status: str) -> DataFrame:
    """Build the report for products with any row count. Each grouping and join can spread hot keys across tasks."""
    declarations = aggregate_supplier_attributes(
        sources["hazmat_classification"]
    ).selectExpr("*", "SKU AS PrSKU", "Suppid AS SupplierID")
    offers = _with_supplier(
        join_skewed(get_supplier_links(sources), declarations, ["PrSKU", "SupplierID"]),
        sources,
    )
    join_fn = (
        join_skewed
        if can_broadcast_all(declarations)
        else partial(join_tiled, share_shuffles=True)
    )
    return join_fn(live_products(sources, status), offers, "PrSKU").selectExpr(
        *SUPPLIER_DETAILS.columns
    )
