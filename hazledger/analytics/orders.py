"""Order-level analytics. `shipping` is the shipping report DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from hazledger.functions.hazards import says_yes, valid_weight_or_null
from hazledger.functions.identifiers import try_parse_long
from hazledger.operators.cooccurrence import find_frequent_pairs
from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_null_safe, join_skewed
from hazledger.operators.ranking import compute_group_medians, top_k
from hazledger.reports.classification import (
    aggregate_item_attributes,
    with_item_attributes,
)
from hazledger.reports.shipping import deduplicate_picks
from hazledger.sources.scratch import materialize

MANIFEST_LINE_KEYS = ("un_id_number", "hazard_class", "packing_group")


def compute_store_order_totals(shipping: DataFrame) -> DataFrame:
    """Aggregate hazmat picks by parsed store order number. Unparseable numbers are grouped under a null key."""
    return summarize(
        shipping,
        try_parse_long("store_order_number").alias("Store_order_num_int"),
        order_count="count(DISTINCT order_number)",
        warehouse_count="count(DISTINCT Warehouse)",
        pick_rows="count(*)",
        units="sum(tran_qty)",
    )


def build_manifests(shipping: DataFrame, declarations: DataFrame) -> DataFrame:
    """Build a sorted array of dangerous goods manifest lines for each order and warehouse.

    Picks are pre-aggregated into lines, so array size depends on the number of distinct hazards, not on order size.
    """
    picks = with_item_attributes(
        shipping, declarations, "item_number", *MANIFEST_LINE_KEYS
    )
    manifest_lines = summarize(
        picks, "order_number", "Warehouse", *MANIFEST_LINE_KEYS, units="sum(tran_qty)"
    )
    return summarize(
        manifest_lines.where("units > 0"),
        "order_number",
        "Warehouse",
        total_units="sum(units)",
        manifest=f"sort_array(collect_list(struct({', '.join(MANIFEST_LINE_KEYS)}, units)))",
    )


def check_lithium_orders(
    shipping: DataFrame, declarations: DataFrame, weight_limit: float = 5
) -> DataFrame:
    """Check the lithium battery weight of each order and warehouse against a carrier's limit.

    Picks are deduplicated and netted per item, and each item uses its maximum valid declared weight. The `verdict`
    column is 'over_limit', 'within_limit', or 'unknown' if units with a missing weight could still push the order
    over the limit.
    """
    parsed_cols = {
        "lithium": says_yes("lithium_battery"),
        "weight": valid_weight_or_null("weight_cells_batts"),
    }
    batteries = aggregate_item_attributes(
        declarations.withColumns(parsed_cols), "item_number", *parsed_cols
    ).where("lithium")
    picks = deduplicate_picks(join_skewed(shipping, batteries, "item_number"), "weight")
    order_lines = summarize(
        picks,
        "order_number",
        "Warehouse",
        "item_number",
        "weight",
        picked="sum(tran_qty)",
    )
    order_totals = summarize(
        order_lines.where("picked > 0"),
        "order_number",
        "Warehouse",
        item_count="count(*)",
        units="sum(picked)",
        battery_weight="sum(picked * weight)",
        unweighed_units="sum(if(weight IS NULL, picked, 0))",
    )
    # Round so that floating-point summation order cannot change the verdict for an order exactly at the limit.
    verdict = when(F.round("battery_weight", 6) > weight_limit, "over_limit")
    return order_totals.withColumn(
        "verdict",
        verdict.when(col("unweighed_units") > 0, "unknown").otherwise("within_limit"),
    )


def find_co_shipped_pairs(
    shipping: DataFrame, declarations: DataFrame, min_orders: int = 2
) -> DataFrame:
    """Find item pairs that co-occur in at least `min_orders` orders. `lift` is observed over expected co-occurrence."""
    order_lines = materialize(
        shipping.selectExpr("order_number AS basket", "item_number AS item").distinct(),
        "lines",
    )
    total_orders = order_lines.select("basket").distinct().count()
    item_counts = with_item_attributes(
        order_lines.groupBy("item").count(), declarations, "item", "hazard_class"
    )
    pairs = find_frequent_pairs(order_lines, min_orders)
    for side in ("a", "b"):
        pairs = join_skewed(
            pairs,
            item_counts.toDF(f"item_{side}", f"orders_{side}", f"class_{side}"),
            f"item_{side}",
        )
    return pairs.selectExpr(
        "item_a",
        "item_b",
        "class_a",
        "class_b",
        "shared AS shared_orders",
        f"double(shared) * {total_orders} / (double(orders_a) * orders_b) AS lift",
    )


def find_quantity_outliers(shipping: DataFrame, factor: float = 10) -> DataFrame:
    """Find picks above `factor` times their item's median quantity, such as data entry errors or bulk shipments."""
    columns = (
        "tran_log_id",
        "start_tran_date",
        "Warehouse",
        "order_number",
        "item_number",
        "tran_qty",
    )
    picks = materialize(shipping.where("tran_qty > 0").select(*columns), "picks")
    medians = compute_group_medians(picks, "item_number", "tran_qty", "median_qty")
    # Every median is at least 1, so the many small picks can be filtered out before the join.
    candidates = picks.where(col("tran_qty") > factor)
    return join_skewed(candidates, medians, "item_number").where(
        col("tran_qty") > factor * col("median_qty")
    )


def sample_orders_for_audit(
    shipping: DataFrame, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of orders, stratified by warehouse and month.

    Orders are ranked by a hash of the seed, stratum and order number, so the sample is deterministic for a
    given seed regardless of input order, partitioning or recomputation.
    """
    stratum_cols = ["Warehouse", "tran_date"]
    orders = shipping.select(*stratum_cols, "order_number").distinct()
    sample_hash = xxhash64(lit(seed).cast("bigint"), *stratum_cols, "order_number")
    sampled = top_k(
        orders, stratum_cols, [sample_hash, "order_number"], per_stratum, "draw"
    )
    stratum_sizes = summarize(orders, *stratum_cols, stratum_orders="count(*)")
    return join_null_safe(sampled, stratum_sizes, stratum_cols).select(
        *stratum_cols, "draw", "order_number", "stratum_orders"
    )
