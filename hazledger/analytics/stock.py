"""Stock analytics. `stock` is always the stock report, never the location report, which repeats stock rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, desc, lit, to_date, try_divide

from hazledger.functions.dates import timestamp_ntz_literal
from hazledger.functions.hazards import says_yes, valid_weight_or_null
from hazledger.functions.identifiers import padded_warehouse
from hazledger.operators.grouping import aggregate_with_subtotals, summarize
from hazledger.operators.joins import join_skewed
from hazledger.operators.ranking import add_running_totals, top_k
from hazledger.reports.classification import (
    aggregate_item_attributes,
    with_item_attributes,
    prune_non_hazmat,
)
from hazledger.reports.shipping import is_pick
from hazledger.settings import Settings


def aggregate_item_stock(stock: DataFrame) -> DataFrame:
    """Aggregate stock to one row per warehouse and item, across owners and prices."""
    return summarize(
        stock,
        "WHID",
        "SprID",
        units="sum(QtyInWarehouse)",
        available_units="sum(QtyAvailable)",
        stock_value="sum(Value)",
    )


def aggregate_by_warehouse_and_class(
    stock: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Aggregate items, units and value by warehouse and hazard class, with subtotals and a grand total."""
    return aggregate_with_subtotals(
        with_item_attributes(
            aggregate_item_stock(stock), declarations, "SprID", "hazard_class"
        ),
        ["WHID", "hazard_class"],
        ["warehouse", "class"],
        item_count="count(DISTINCT SprID)",
        units="sum(units)",
        available_units="sum(available_units)",
        stock_value="sum(stock_value)",
    )


def aggregate_weight_by_un_number(
    stock: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Aggregate units and hazmat weight by warehouse, UN number and packing group."""
    items = with_item_attributes(
        aggregate_item_stock(stock),
        declarations,
        "SprID",
        "un_id_number",
        "packing_group",
        "haz_mat_weight",
    )
    return summarize(
        items.withColumn("weight", valid_weight_or_null("haz_mat_weight")),
        "WHID",
        "un_id_number",
        "packing_group",
        item_count="count(*)",
        units="sum(units)",
        hazmat_weight="sum(units * weight)",
        unweighed_units="sum(if(weight IS NULL, units, 0))",
    )


def aggregate_lithium_stock(stock: DataFrame, declarations: DataFrame) -> DataFrame:
    """Aggregate stock by warehouse, battery chemistry and packing for items flagged as lithium in any declaration."""
    flagged = declarations.withColumn("lithium", says_yes("lithium_battery"))
    batteries = aggregate_item_attributes(
        flagged,
        "SprID",
        "lithium",
        "battery_comp",
        "battery_shipment",
        "weight_cells_batts",
    )
    items = join_skewed(
        aggregate_item_stock(stock), batteries.where("lithium"), "SprID"
    )
    return summarize(
        items.withColumn("weight", valid_weight_or_null("weight_cells_batts")),
        "WHID",
        "battery_comp",
        "battery_shipment",
        item_count="count(*)",
        units="sum(units)",
        battery_weight="sum(units * weight)",
    )


def aggregate_value_by_owner(stock: DataFrame) -> DataFrame:
    """Aggregate the four stock valuations and the unpriced units by owning supplier."""
    return summarize(
        stock,
        "SprOwnerSuID",
        supplier_name="max(SuName)",
        item_count="count(DISTINCT SprID)",
        warehouse_count="count(DISTINCT WHID)",
        units="sum(QtyInWarehouse)",
        unpriced_units="sum(if(Unit_Wholesale IS NULL, QtyInWarehouse, 0))",
        stock_value="sum(Value)",
        available_value="sum(Available_Value)",
        total_value="sum(Total_Value)",
        total_value_less_cycle="sum(Total_Value_Less_Cycle)",
    )


def top_items(stock: DataFrame, per_warehouse: int = 10) -> DataFrame:
    """Return the top items by stock value in each warehouse."""
    priced_items = aggregate_item_stock(stock).where("stock_value IS NOT NULL")
    ranked = top_k(
        priced_items,
        ["WHID"],
        [desc("stock_value"), "SprID"],
        per_warehouse,
        "item_rank",
    )
    return ranked.select("WHID", "item_rank", "SprID", "units", "stock_value")


def compute_value_pareto(stock: DataFrame) -> DataFrame:
    """Rank items with positive stock value in descending order and compute their cumulative share of the total."""
    items = summarize(stock, "SprID", stock_value="sum(Value)", one="1L").where(
        "stock_value > 0"
    )
    ranked, totals = add_running_totals(
        items,
        [desc("stock_value"), "SprID"],
        {"item_rank": "one", "cumulative_value": "stock_value"},
    )
    share = try_divide(
        col("cumulative_value").cast("double"), lit(float(totals["cumulative_value"]))
    )
    return ranked.select(
        "SprID",
        "item_rank",
        "stock_value",
        "cumulative_value",
        share.alias("cumulative_share"),
    )


def summarize_holds_and_adjustments(stock: DataFrame) -> DataFrame:
    """Summarize stock on hold, pending adjustments and pending cycle counts by warehouse."""
    return summarize(
        stock,
        "WHID",
        units="sum(QtyInWarehouse)",
        held_units="sum(QtyOnHold)",
        held_value="sum(QtyOnHold * Unit_Wholesale)",
        held_share="sum(QtyOnHold) / sum(QtyInWarehouse)",
        pending_adjustments="sum(QtyUnprocessedAdjustments)",
        pending_cycle_counts="sum(QtyUnprocessedCycleCount)",
        negative_net_rows="count_if(QtyActualLessCycle < 0)",
        unknown_net_rows="count_if(QtyActualLessCycle IS NULL)",
    )


def find_idle_stock(
    stock: DataFrame,
    log: DataFrame,
    declarations: DataFrame,
    settings: Settings,
    min_idle_days: int = 180,
) -> DataFrame:
    """Return stock never picked in its warehouse, or last picked at least `min_idle_days` before the run date."""
    picks = log.where(
        is_pick(settings)
        & (col("start_tran_date") <= timestamp_ntz_literal(settings.run_date))
    )
    picks = prune_non_hazmat(picks, declarations, "item_number")
    last_picks = summarize(
        picks,
        col("item_number").alias("SprID"),
        "wh_id",
        last_pick="max(start_tran_date)",
    )
    item_stock = (
        aggregate_item_stock(stock)
        .withColumn("wh_id", padded_warehouse("WHID"))
        .join(last_picks, ["SprID", "wh_id"], "left")
    )
    idle_days = datediff(lit(settings.run_date), to_date("last_pick"))
    return item_stock.where(idle_days.isNull() | (idle_days >= min_idle_days)).select(
        "SprID",
        "WHID",
        "units",
        "stock_value",
        "last_pick",
        idle_days.alias("idle_days"),
    )


def days_of_cover(
    stock: DataFrame, shipping: DataFrame, run_date: date, rate_days: int = 90
) -> DataFrame:
    """Compute days of cover per item from available stock and the pick rate over the `rate_days` before `run_date`."""
    recent_picks = shipping.where(
        col("start_date").between(
            run_date - timedelta(rate_days), run_date - timedelta(1)
        )
    )
    supply = stock.selectExpr(
        "SprID", "coalesce(QtyAvailable, 0) AS available", "0L AS picked"
    )
    demand = recent_picks.selectExpr(
        "item_number AS SprID", "0L AS available", "coalesce(tran_qty, 0) AS picked"
    )
    return summarize(
        supply.unionByName(demand),
        "SprID",
        available_units="sum(available)",
        picked_units="sum(picked)",
        cover_days=f"if(sum(picked) > 0, double(sum(available)) * {rate_days} / sum(picked), NULL)",
    )
