"""Grouped aggregation with measures written as SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def _alias_measures(measures: dict[str, str]) -> list[Column]:
    return [expr(f"{expression} AS `{name}`") for name, expression in measures.items()]


def summarize(rows: DataFrame, /, *keys: Column | str, **measures: str) -> DataFrame:
    """Group by `keys` and compute each named SQL measure. Without keys, return a single row."""
    return rows.groupBy(*keys).agg(*_alias_measures(measures))


def greatest_rows(
    rows: DataFrame, keys: Sequence[str], ranking: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of the `ranking` columns for each key. Nulls sort lowest."""
    return summarize(rows, *keys, greatest=f"max(struct({', '.join(ranking)}))").select(
        *keys, "greatest.*"
    )


def aggregate_with_subtotals(
    rows: DataFrame, keys: Sequence[str], labels: Sequence[str], /, **measures: str
) -> DataFrame:
    """Compute the measures for every subset of `keys` in a single cube aggregation.

    The first column, `grain`, joins the `labels` of the grouped keys with '_', or is 'total' for the grand total.
    It distinguishes a rolled-up key from a null key value.
    """
    labels_sql = ", ".join(
        f"if(grouping({key}) = 0, '{label}', NULL)" for key, label in zip(keys, labels)
    )
    grain = f"coalesce(nullif(concat_ws('_', {labels_sql}), ''), 'total')"
    return (
        rows.cube(*keys)
        .agg(*_alias_measures({"grain": grain, **measures}))
        .select("grain", *keys, *measures)
    )
