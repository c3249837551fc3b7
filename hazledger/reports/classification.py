"""Hazmat item classification and merging of suppliers' sparse hazard declarations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazledger.operators.broadcast import prefilter_by_columns, prefilter
from hazledger.operators.joins import join_skewed

# Maps each declared attribute to its dashboard column name.
ATTRIBUTE_ALIASES = {
    "haz_goods": "Hazmat_Goods",
    "un_id_number": "UN_ID_NUMBERm",
    "battery_or_battery_included": "Battery_included",
    "hazard_class": "Hazard_Classm",
    "packing_group": "Packing_Groupm",
    "haz_mat_weight": "Haz_Mat_Weightm",
    "lithium_battery": "Lithium_Batterym",
    "battery_comp": "Battery_Compm",
    "weight_cells_batts": "Weight_Cells_Battsm",
    "battery_shipment": "Battery_Shipmentm",
}

# Grouping keys for merged declarations, mapped to their report column names.
PRODUCT_KEY = {
    "sprid": "SprID",
    "prsku": "prsku",
    "clid": "clid",
    "clinternalref": "ClInternalRef",
    "prname": "prname",
}
SUPPLIER_KEY = {
    "sprid": "SprID",
    "prsku": "SKU",
    "clid": "ClassID",
    "clinternalref": "Internal_ref",
    "supplierid": "Suppid",
    "suname": "SupplierName",
}


def get_hazmat_items(declarations: DataFrame, item: str = "SprID") -> DataFrame:
    """Return the distinct items that have a declaration. Any declaration makes an item hazmat, even a 'No'."""
    return declarations.selectExpr(f"sprid AS {item}").distinct()


def prefilter_hazmat(rows: DataFrame, declarations: DataFrame, item: str) -> DataFrame:
    """Drop most non-hazmat rows to reduce downstream shuffles when the hazmat item set is too large to broadcast."""
    return prefilter(rows, get_hazmat_items(declarations, item))


def prune_non_hazmat(rows: DataFrame, declarations: DataFrame, item: str) -> DataFrame:
    """Drop non-hazmat rows before a shuffle: all of them if the hazmat items can be broadcast, otherwise most."""
    return prefilter_by_columns(rows, get_hazmat_items(declarations, item))


def only_hazmat(rows: DataFrame, declarations: DataFrame, item: str) -> DataFrame:
    """Filter to rows whose `item` column is a hazmat item."""
    return join_skewed(rows, get_hazmat_items(declarations, item), item, "left_semi")


def tag_hazmat(rows: DataFrame, declarations: DataFrame, item: str) -> DataFrame:
    """Add `hazmat_sprid`, which equals the `item` column for hazmat items and is null otherwise."""
    hazmat_lookup = get_hazmat_items(declarations, item).selectExpr(
        item, f"{item} AS hazmat_sprid"
    )
    return join_skewed(rows, hazmat_lookup, item, "left")


def with_classified_flag(
    rows: DataFrame, declarations: DataFrame, sku: str
) -> DataFrame:
    """Add a `classified` flag indicating whether the product in the `sku` column has any declaration."""
    classified_skus = declarations.selectExpr(
        f"prsku AS {sku}", "true AS classified"
    ).distinct()
    return join_skewed(rows, classified_skus, sku, "left").fillna(False, "classified")


def greatest_values(
    rows: DataFrame, keys: Iterable[str], columns: Iterable[str]
) -> DataFrame:
    """Group by `keys` and return the max non-null value of each column, keeping the original column names."""
    return rows.groupBy(*keys).agg(*(F.max(name).alias(name) for name in columns))


def merge_declarations(
    declarations: DataFrame, key_aliases: Mapping[str, str]
) -> DataFrame:
    """Merge declarations into one row per key, taking the max non-null value of each attribute.

    Attributes are aggregated independently, so a row can mix values from different declarations. Strings are
    compared by code point rather than severity, so packing group 'III' overrides 'I'.
    """
    return greatest_values(declarations, key_aliases, ATTRIBUTE_ALIASES).toDF(
        *key_aliases.values(), *ATTRIBUTE_ALIASES.values()
    )


def product_attributes(declarations: DataFrame) -> DataFrame:
    """Merge declarations by item, product, product class and name."""
    return merge_declarations(declarations, PRODUCT_KEY)


def aggregate_supplier_attributes(declarations: DataFrame) -> DataFrame:
    """Merge declarations by item, product, product class and declaring supplier."""
    return merge_declarations(declarations, SUPPLIER_KEY)


def aggregate_item_attributes(
    declarations: DataFrame, item: str, *attributes: str
) -> DataFrame:
    """Return exactly one row per hazmat item, keyed by the `item` column, with the max value of each attribute."""
    return greatest_values(
        declarations.where("sprid IS NOT NULL"), ["sprid"], attributes
    ).toDF(item, *attributes)


def with_item_attributes(
    rows: DataFrame, declarations: DataFrame, item: str, *attributes: str
) -> DataFrame:
    """Filter to hazmat rows and add the given item attributes. The join is many-to-one, so it never duplicates rows."""
    return join_skewed(
        rows, aggregate_item_attributes(declarations, item, *attributes), item
    )
