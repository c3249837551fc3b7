"""Validate storage and orders against a site's hazard class segregation rules and weight limits.

Rules come from the `segregation_rule` and `storage_limit` tables and refer to either a class, such as '4', or a
division, such as '4.2'. An item counts under all of its declared classes and uses its maximum declared weight,
so an additional declaration can add a violation but never remove one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, try_element_at

from hazledger.analytics.bins import BIN_KEYS
from hazledger.functions.hazards import normalized_class, valid_weight_or_null
from hazledger.functions.identifiers import padded_warehouse, warehouse_text
from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_skewed
from hazledger.reports.classification import prefilter_hazmat
from hazledger.reports.shipping import deduplicate_picks
from hazledger.reports.stock import get_positive_stock
from hazledger.sources.extracts import Sources
from hazledger.sources.schemas import STORAGE_COLUMNS
from hazledger.sources.scratch import materialize

STORAGE_SOURCES = (
    "inventory_quantity",
    "hazmat_classification",
    "stock_product",
    *STORAGE_COLUMNS,
)
FINDING_COLUMNS = (
    "rule",
    *BIN_KEYS,
    "hazard_class",
    "other_class",
    "item_count",
    "units",
    "hazmat_weight",
    "weight_limit",
)
FINDING_MEASURES = {"item_count": "count(*)", "units": "sum(units)"}


def check_storage(sources: Sources) -> DataFrame:
    """Check on-hand hazmat stock against the storage rules and return one row per finding.

    Warehouse stock is all positive snapshot quantities, regardless of owner or missing lookup rows. Bin stock is
    the bin's deduplicated lots, excluding those with a zero or negative quantity.

    - 'incompatible_in_bin': different items in a bin have two classes that must be segregated.
    - 'bin_over_limit', 'warehouse_over_limit': a location's weight for a class exceeds the strictest applicable limit.
      A limit of zero prohibits the class, even if its weight is unknown.
    - 'not_checkable': a warehouse's items that have no parseable class or no valid weight.
    - 'not_placed': a warehouse's items with no known lot quantity in any bin, so bin weight limits cannot be checked.
    """
    sources.check(STORAGE_SOURCES)
    declarations = sources["hazmat_classification"]
    hazards = _get_item_hazards(declarations)
    warehouse_col = padded_warehouse("wh_id").alias("wh_id")

    stock = prefilter_hazmat(
        get_positive_stock(sources), declarations, "sprid"
    ).withColumn("wh_id", warehouse_text("whid"))
    warehouse_stock = summarize(
        stock, warehouse_col, "sprid", units="sum(qtyinwarehouse)"
    )
    warehouse_stock = materialize(
        join_skewed(warehouse_stock, hazards, "sprid"), "held-items"
    )

    items = join_skewed(
        sources["stock_product"].select("item_id", "sprid").distinct(), hazards, "sprid"
    )
    lots = (
        sources["stored_lot"]
        .dropna(subset=list(BIN_KEYS))
        .where("lot_qty > 0 OR lot_qty IS NULL")
        .distinct()
    )
    bin_stock = summarize(
        join_skewed(lots, items, "item_id"),
        warehouse_col,
        "location_id",
        *hazards.columns,
        units="sum(lot_qty)",
    )
    bin_stock = materialize(bin_stock, "binned-items")

    unplaced_stock = join_skewed(
        warehouse_stock,
        bin_stock.where("units > 0").select("wh_id", "sprid").distinct(),
        ["wh_id", "sprid"],
        "left_anti",
    )
    findings = {
        "incompatible_in_bin": _find_incompatible_classes(
            bin_stock, BIN_KEYS, sources["segregation_rule"]
        ),
        "bin_over_limit": _find_weight_violations(
            bin_stock, BIN_KEYS, sources["storage_limit"].where("scope = 'bin'")
        ),
        "warehouse_over_limit": _find_weight_violations(
            warehouse_stock,
            ["wh_id"],
            sources["storage_limit"].where("scope = 'warehouse'"),
        ),
        "not_checkable": summarize(
            warehouse_stock.where("size(classes) = 0 OR weight IS NULL"),
            "wh_id",
            **FINDING_MEASURES,
        ),
        "not_placed": summarize(unplaced_stock, "wh_id", **FINDING_MEASURES),
    }
    labelled_dfs = (df.withColumn("rule", lit(rule)) for rule, df in findings.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    ).select(*FINDING_COLUMNS)


def check_orders(
    shipping: DataFrame, declarations: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find orders where one warehouse picked different items whose classes must ship in separate parcels.

    A row with null classes counts the items that have no parseable class and were picked with other hazmat items.
    """
    order_keys = ("order_number", "Warehouse")
    order_lines = summarize(
        deduplicate_picks(shipping),
        *order_keys,
        col("item_number").alias("sprid"),
        units="sum(tran_qty)",
    )
    items = materialize(
        join_skewed(
            order_lines.where("units > 0"), _get_item_hazards(declarations), "sprid"
        ),
        "order-items",
    )
    unclassified = summarize(
        items,
        *order_keys,
        item_count="count_if(size(classes) = 0)",
        all_items="count(*)",
    )
    unclassified = unclassified.where("item_count > 0 AND all_items > 1").drop(
        "all_items"
    )
    return _find_incompatible_classes(items, order_keys, rules).unionByName(
        unclassified, allowMissingColumns=True
    )


def _get_item_hazards(declarations: DataFrame) -> DataFrame:
    """Return each hazmat item's `weight` and `classes`. Divisions include their parent class, so '4.2' also adds '4'.

    There are fewer than 100 valid class codes, which bounds the size of every class array in this module.
    """
    parsed_cols = {
        "declared": normalized_class("hazard_class"),
        "weight": valid_weight_or_null("haz_mat_weight"),
    }
    classes_expr = "sort_array(array_union(collect_set(declared), collect_set(substring_index(declared, '.', 1))))"
    return summarize(
        declarations.withColumns(parsed_cols),
        "sprid",
        classes=classes_expr,
        weight="max(weight)",
    )


def _find_weight_violations(
    items: DataFrame, location_keys: Sequence[str], limits: DataFrame
) -> DataFrame:
    exploded = items.selectExpr("*", "explode(classes) AS hazard_class")
    totals = summarize(
        exploded,
        *location_keys,
        "hazard_class",
        **FINDING_MEASURES,
        hazmat_weight="sum(units * weight)",
    )
    totals = totals.withColumn("weight_limit", lit(None).cast("double"))
    limits = limits.withColumns(
        {
            "hazard_class": normalized_class("hazard_class"),
            "wh_id": padded_warehouse("wh_id"),
        }
    )
    # A null key in a limit is a wildcard, so each subset of the location keys needs its own join.
    for join_keys in (
        subset
        for size in range(len(location_keys) + 1)
        for subset in combinations(location_keys, size)
    ):
        applicable_limits = limits.where(
            " AND ".join(
                [
                    "true",
                    *(
                        f"{key} IS NULL"
                        for key in location_keys
                        if key not in join_keys
                    ),
                ]
            )
        )
        strictest_limits = summarize(
            applicable_limits,
            *join_keys,
            "hazard_class",
            allowed="double(min(max_weight))",
        )
        totals = join_skewed(
            totals, strictest_limits, [*join_keys, "hazard_class"], "left"
        )
        totals = totals.withColumn(
            "weight_limit", least("weight_limit", "allowed")
        ).drop("allowed")
    # Round so that floating-point summation order cannot change the result for a total exactly at the limit.
    return totals.where("round(hazmat_weight, 6) > weight_limit OR weight_limit <= 0")


def _find_incompatible_classes(
    items: DataFrame, group_keys: Sequence[str], rules: DataFrame
) -> DataFrame:
    """Find incompatible class pairs in each bin or order. `item_count` counts an item once per matching class."""
    class_a = normalized_class("class_a")
    class_b = normalized_class("class_b")
    rule_pairs = rules.where(class_a.isNotNull() & class_b.isNotNull())
    rule_pairs = rule_pairs.select(
        least(class_a, class_b).alias("hazard_class"),
        greatest(class_a, class_b).alias("other_class"),
    )

    exploded = items.selectExpr("*", "explode(classes) AS name")
    class_stats = summarize(
        exploded,
        *group_keys,
        "name",
        items="struct(count(*) AS n, min(sprid) AS least)",
    )
    class_maps = summarize(
        class_stats,
        *group_keys,
        held="map_from_entries(collect_list(struct(name, items)))",
    )
    candidate_pairs = join_skewed(
        class_maps.selectExpr("*", "explode(held) AS (hazard_class, one)"),
        rule_pairs.distinct(),
        "hazard_class",
    )
    matched_pairs = candidate_pairs.withColumn(
        "other", try_element_at("held", "other_class")
    ).where("other IS NOT NULL")
    return matched_pairs.where(
        "one.n > 1 OR other.n > 1 OR one.least != other.least"
    ).selectExpr(
        *group_keys,
        "hazard_class",
        "other_class",
        "one.n + if(hazard_class = other_class, 0, other.n) AS item_count",
    )
