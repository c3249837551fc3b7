"""Shipping volume analytics over time. `shipping` refers to the shipping report DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from hazledger.functions.dates import month_index
from hazledger.functions.hazards import valid_weight_or_null
from hazledger.operators.grouping import summarize
from hazledger.operators.ranking import top_k
from hazledger.reports.classification import with_item_attributes
from hazledger.settings import Settings, shift_months


def aggregate_monthly_by_warehouse(shipping: DataFrame) -> DataFrame:
    """Aggregate picks, orders, items and units by month and warehouse."""
    return summarize(
        shipping,
        "tran_date",
        "month_name",
        "Warehouse",
        pick_rows="count(*)",
        order_count="count(DISTINCT order_number)",
        item_count="count(DISTINCT item_number)",
        units="sum(tran_qty)",
    )


def aggregate_monthly_by_class(
    shipping: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Aggregate orders, units and hazmat weight by month, hazard class and packing group, including sold-out items."""
    picks = with_item_attributes(
        shipping.where("tran_qty > 0"),
        declarations,
        "item_number",
        "hazard_class",
        "packing_group",
        "haz_mat_weight",
    )
    return summarize(
        picks.withColumn("weight", valid_weight_or_null("haz_mat_weight")),
        "tran_date",
        "hazard_class",
        "packing_group",
        order_count="count(DISTINCT order_number)",
        units="sum(tran_qty)",
        hazmat_weight="sum(tran_qty * weight)",
    )


def compute_hazmat_share(picks: DataFrame) -> DataFrame:
    """Compute the hazmat share of all picks by month and warehouse, and count orders mixing hazmat and other goods."""
    orders = summarize(
        picks,
        "tran_date",
        "Warehouse",
        "order_number",
        lines="count(*)",
        hazmat="count(hazmat_sprid)",
    )
    return summarize(
        orders,
        "tran_date",
        "Warehouse",
        pick_rows="sum(lines)",
        hazmat_rows="sum(hazmat)",
        hazmat_share="sum(hazmat) / sum(lines)",
        order_count="count(*)",
        hazmat_orders="count_if(hazmat > 0)",
        mixed_orders="count_if(hazmat > 0 AND hazmat < lines)",
    )


def compute_item_trend(shipping: DataFrame, settings: Settings) -> DataFrame:
    """Compute monthly units per item, with previous-month and previous-year values and a running total.

    A lagged value is 0 if that month has no picks, and null if it precedes the reporting window. Data is
    pre-aggregated, so each window partition holds at most one row per month.
    """
    monthly = summarize(
        shipping, "item_number", "tran_date", units="sum(coalesce(tran_qty, 0))"
    )
    item_window = Window.partitionBy("item_number").orderBy("month")

    def lag_units(months: int) -> Column:
        min_date = shift_months(settings.first_date.replace(day=1), months)
        units = F.sum("units").over(item_window.rangeBetween(-months, -months))
        return when(col("tran_date") >= min_date, coalesce(units, lit(0)))

    return monthly.withColumn("month", month_index("tran_date")).select(
        *monthly.columns,
        lag_units(1).alias("previous_month_units"),
        lag_units(12).alias("previous_year_units"),
        F.sum("units").over(item_window).alias("running_units"),
    )


def compute_rolling_volume(shipping: DataFrame, settings: Settings) -> DataFrame:
    """Compute daily units and rolling 28-day units and orders for each warehouse and day in the reporting window.

    Each pick date opens an interval that ends after 28 days or on the order's next pick date, whichever is
    first. The distinct order count is then a running sum of +1/-1 deltas, which avoids exploding each pick
    into one row per day it affects.
    """
    window_days = 28
    order_days = summarize(
        shipping,
        "Warehouse",
        "order_number",
        "start_date",
        units="sum(coalesce(tran_qty, 0))",
    )
    next_pick_sql = "lead(start_date) OVER (PARTITION BY Warehouse, order_number ORDER BY start_date)"
    intervals = order_days.selectExpr(
        "*", f"least({next_pick_sql}, date_add(start_date, {window_days})) AS end_date"
    )
    deltas = intervals.selectExpr(
        "Warehouse",
        "stack(2, start_date, units, 1L, end_date, 0L, -1L) AS (start_date, units, step)",
    )
    daily_deltas = summarize(
        deltas, "Warehouse", "start_date", units="sum(units)", step="sum(step)"
    )

    # Fill date gaps: each row generates the missing days before it, and a warehouse's last row also those after it.
    warehouse_window = Window.partitionBy("Warehouse").orderBy("start_date")
    fill_start = coalesce(
        lag("start_date").over(warehouse_window) + 1,
        least("start_date", lit(settings.first_date)),
    )
    fill_end = greatest(
        "start_date",
        when(
            lead("start_date").over(warehouse_window).isNull(), lit(settings.run_date)
        ),
    )
    exploded = daily_deltas.withColumn(
        "days", sequence(fill_start, fill_end)
    ).selectExpr("*", "explode(days) AS day")
    daily_series = exploded.selectExpr(
        "Warehouse",
        "day AS start_date",
        "if(day = start_date, units, 0) AS units",
        "if(day = start_date, step, 0) AS step",
    )
    rolling = daily_series.select(
        "Warehouse",
        "start_date",
        "units",
        F.sum("units")
        .over(warehouse_window.rowsBetween(1 - window_days, 0))
        .alias("units_28d"),
        F.sum("step").over(warehouse_window).alias("orders_28d"),
    )
    return rolling.where(
        col("start_date").between(settings.first_date, settings.run_date)
    )


def get_top_items(
    shipping: DataFrame, declarations: DataFrame, per_class: int = 10
) -> DataFrame:
    """Return the top items by units shipped for each month and hazard class."""
    monthly = summarize(
        shipping,
        "tran_date",
        "item_number",
        units="sum(tran_qty)",
        order_count="count(DISTINCT order_number)",
    )
    classified = with_item_attributes(
        monthly.where("units > 0"), declarations, "item_number", "hazard_class"
    )
    ranked = top_k(
        classified,
        ["tran_date", "hazard_class"],
        [desc("units"), "item_number"],
        per_class,
        "item_rank",
    )
    return ranked.select(
        "tran_date", "hazard_class", "item_rank", "item_number", "units", "order_count"
    )
