"""Point-in-time history of each item's hazard class, for auditing past reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_skewed

_ITEM_HISTORY_WINDOW = "(PARTITION BY sprid ORDER BY valid_from NULLS FIRST)"


def _build_class_periods(declarations: DataFrame) -> DataFrame:
    """Build validity intervals for each item's class. A null `valid_from` means a declaration has no `loaded_at`.

    An item's class is the running maximum of its declared classes, so only the first load of each class matters.
    Window partitions therefore hold one row per class, regardless of how many declarations an item has.
    """
    first_seen = summarize(
        declarations.where("sprid IS NOT NULL"),
        "sprid",
        "hazard_class",
        valid_from="if(bool_or(loaded_at IS NULL), NULL, min(loaded_at))",
    )
    running_max = first_seen.selectExpr(
        "sprid",
        "valid_from",
        f"max(hazard_class) OVER {_ITEM_HISTORY_WINDOW} AS hazard_class",
    )
    period_starts = summarize(
        running_max,
        "sprid",
        "hazard_class",
        valid_from="if(bool_or(valid_from IS NULL), NULL, min(valid_from))",
    )
    return period_starts.selectExpr(
        "sprid",
        "valid_from",
        f"lead(valid_from) OVER {_ITEM_HISTORY_WINDOW} AS valid_to",
        "hazard_class",
    )


def build_class_history(declarations: DataFrame) -> DataFrame:
    """Build a contiguous SCD Type 2 hazard class history per item, starting at its first timestamped declaration."""
    return _build_class_periods(declarations.where("loaded_at IS NOT NULL"))


def get_class_at_pick_time(shipping: DataFrame, declarations: DataFrame) -> DataFrame:
    """Aggregate picks by item and hazard class as of pick time, alongside the item's current class.

    A declaration without `loaded_at` is treated as always known. Each item's few periods are collected into
    one array to avoid join fan-out.
    """
    timelines = summarize(
        _build_class_periods(declarations).withColumnRenamed("sprid", "item_number"),
        "item_number",
        periods="sort_array(collect_list(struct(valid_from, hazard_class)), false)",
        class_now="max(hazard_class)",
    )
    as_of_expr = "get(filter(periods, p -> p.valid_from IS NULL OR p.valid_from <= start_tran_date), 0)"
    picks = join_skewed(shipping, timelines, "item_number").selectExpr(
        "*", f"{as_of_expr} AS period"
    )
    return summarize(
        picks.selectExpr(
            "*",
            "period IS NOT NULL AS classified_then",
            "period.hazard_class AS class_then",
        ),
        "item_number",
        "classified_then",
        "class_then",
        "class_now",
        pick_rows="count(*)",
        units="sum(tran_qty)",
        first_pick="min(start_tran_date)",
        last_pick="max(start_tran_date)",
    )
