"""Ranking, running total and median operators that avoid shuffling a whole table or large group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, spark_partition_id

from hazledger.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based row number in `rank_col`.

    Spark limits each map task's output to `k` rows per group before the shuffle, so large groups do not
    cause skew. This optimization applies for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= k)


def add_running_totals(
    df: DataFrame, order_by: SortOrder, totals: Mapping[str, str]
) -> tuple[DataFrame, dict]:
    """Add global running totals and return the resulting DataFrame together with the grand totals.

    `order_by` must have no ties. `totals` maps each output column to the non-null column to sum.

    The input is range-partitioned, and each partition's running sum is offset by the totals of the preceding
    partitions, so only one row per partition is collected to the driver. The partitioned data is materialized
    so that both passes see the same range boundaries.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    sums = partitioned.groupBy("_range").agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    sums_by_range = {row["_range"]: row for row in sums.collect()}
    ordered_sums = [
        sums_by_range.get(index) for index in range(max(sums_by_range, default=0) + 1)
    ]
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    running_totals, grand_totals = {}, {}
    for name, column in totals.items():
        with localcontext(prec=38):
            *offsets, grand_totals[name] = accumulate(
                (row[name] if row else 0 for row in ordered_sums), initial=0
            )
        dtype = dict(sums.dtypes)[name]
        literals = ", ".join(f"CAST('{offset}' AS {dtype})" for offset in offsets)
        running_totals[name] = expr(f"array({literals})[_range]") + F.sum(column).over(
            window
        )
    return partitioned.withColumns(running_totals).drop("_range"), grand_totals


def compute_group_medians(
    df: DataFrame, key_col: str, value_col: str, median_col: str
) -> DataFrame:
    """Compute the exact median of the non-null integer `value_col` for each key.

    For an even row count, the median is the mean of the two middle values. The window runs over a histogram,
    so a task processes a group's distinct values rather than all of its rows.
    """
    histogram = df.groupBy(key_col, value_col).count()
    cumulative_counts = histogram.selectExpr(
        key_col,
        value_col,
        f"2 * sum(count) OVER (PARTITION BY {key_col} ORDER BY {value_col}) AS _twice_reached",
        f"sum(count) OVER (PARTITION BY {key_col}) AS _total",
    )
    lower = f"min({value_col}) FILTER (WHERE _twice_reached >= _total)"
    upper = f"min({value_col}) FILTER (WHERE _twice_reached > _total)"
    return cumulative_counts.groupBy(key_col).agg(
        expr(f"{lower} / 2 + {upper} / 2").alias(median_col)
    )
