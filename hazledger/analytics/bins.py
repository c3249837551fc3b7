"""Bin co-location analytics. `locations` contains the distinct (warehouse, item, bin) rows for hazmat items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from hazledger.operators.components import connected_components
from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_group_total
from hazledger.reports.classification import with_item_attributes
from hazledger.sources.scratch import materialize

BIN_KEYS = ("wh_id", "location_id")


def find_mixed_hazard_bins(locations: DataFrame, declarations: DataFrame) -> DataFrame:
    """Return bins whose items span at least two distinct hazard classes."""
    items = with_item_attributes(
        locations.where("location_id IS NOT NULL"),
        declarations,
        "sprid",
        "hazard_class",
    )
    bins = summarize(
        summarize(items, *BIN_KEYS, "hazard_class", items="count(*)"),
        *BIN_KEYS,
        hazard_classes="sort_array(collect_list(hazard_class))",
        item_count="sum(items)",
        unknown_class_items="sum(if(hazard_class IS NULL, items, 0))",
    )
    return bins.where("size(hazard_classes) > 1")


def shared_bin_groups(locations: DataFrame) -> DataFrame:
    """Group each warehouse's items into connected components by shared bin, for stock counts and spill quarantines.

    Each item is linked only to the minimum item id in its bin, so the edge count is linear in the bin size.
    """
    with_anchor = join_group_total(locations, BIN_KEYS, F.min("sprid").alias("anchor"))
    edges = materialize(
        with_anchor.selectExpr("wh_id", "sprid AS a", "anchor AS b"), "bin-links"
    )
    components = connected_components(edges, ["wh_id"]).withColumnRenamed(
        "node", "sprid"
    )

    # Attribute each bin to its minimum item id so that it is counted once per component.
    items = summarize(edges, "wh_id", col("a").alias("sprid"), bins="count_if(a = b)")
    items = items.join(components, ["wh_id", "sprid"], "left")
    items = materialize(
        items.withColumn("component", coalesce("component", "sprid")), "bin-groups"
    )
    return join_group_total(
        items,
        ["wh_id", "component"],
        F.min("sprid").alias("group_id"),
        count("*").alias("group_items"),
        F.sum("bins").alias("group_bins"),
    ).drop("bins", "component")
