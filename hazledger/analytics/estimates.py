"""Approximate aggregations using sketches, whose size is bounded regardless of cardinality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from hazledger.operators.grouping import aggregate_with_subtotals, summarize
from hazledger.reports.classification import tag_hazmat

# Map-side sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 64


def estimate_distinct_orders(shipping: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct orders and items per warehouse and month, with subtotals.

    HyperLogLog sketches are built once and merged to compute the subtotals. With 2^13 registers the
    standard error is about 1.2%.
    """
    sketches = summarize(
        shipping,
        "Warehouse",
        "tran_date",
        picks="count(*)",
        orders=f"hll_sketch_agg(xxhash64(order_number), {precision})",
        items=f"hll_sketch_agg(item_number, {precision})",
    )
    return aggregate_with_subtotals(
        sketches,
        ["Warehouse", "tran_date"],
        ["warehouse", "month"],
        pick_rows="sum(picks)",
        approx_orders="hll_sketch_estimate(hll_union_agg(orders))",
        approx_items="hll_sketch_estimate(hll_union_agg(items))",
    )


def estimate_order_size_quantiles(
    shipping: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of hazmat units per order, by first pick month. Relative rank error is at most 1/accuracy."""
    order_totals = summarize(
        shipping, "order_number", tran_date="min(tran_date)", units="sum(tran_qty)"
    )
    monthly_stats = summarize(
        order_totals.where("units IS NOT NULL"),
        "tran_date",
        order_count="count(*)",
        quantiles=f"percentile_approx(units, array(0.5, 0.9, 0.99), {accuracy})",
        max_units="max(units)",
    )
    return monthly_stats.selectExpr(
        "tran_date",
        "order_count",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
        "max_units",
    )


def estimate_frequent_items(
    picks: DataFrame, declarations: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find items that account for at least `min_share` of picks, using a single-pass frequent-items sketch.

    The sketch is sized to keep the count error below 0.1 * `min_share` of all picks. A threshold of
    0.9 * `min_share` therefore keeps every qualifying item, and none with a share below 0.8 * `min_share`.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must be from 0.0001 to 1, got {min_share}")
    max_items_tracked = math.ceil(50 / min_share)
    k = math.ceil(2 / min_share)
    partial_sketches = summarize(
        picks.where("item_number IS NOT NULL").withColumn(
            "part", spark_partition_id() % MERGE_GROUPS
        ),
        "part",
        picks="count(*)",
        sketch=f"approx_top_k_accumulate(item_number, {max_items_tracked})",
    )
    # Group by a constant so that empty input yields no rows, rather than an empty sketch that cannot be read.
    merged = summarize(
        partial_sketches,
        lit("all"),
        total_picks="sum(picks)",
        top=f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})",
    )
    item_counts = merged.selectExpr(
        "inline(top) AS (item_number, approx_picks)", "total_picks"
    )
    frequent_items = item_counts.where(
        col("approx_picks") >= 0.9 * min_share * col("total_picks")
    )
    tagged = tag_hazmat(frequent_items, declarations, "item_number")
    return tagged.selectExpr(
        *item_counts.columns, "hazmat_sprid IS NOT NULL AS is_hazmat"
    )
