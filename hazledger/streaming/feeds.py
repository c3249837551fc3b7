"""Streaming table definitions and the logic that updates each table from a batch of changed picks.

Aggregates are never adjusted by deltas. Affected values are recomputed from the stored picks of the same days,
so updates are idempotent: neither a redelivered row nor a replayed batch is double-counted.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazledger.functions.dates import slot_start
from hazledger.operators.broadcast import (
    semi_join,
    prefilter_by_columns,
    approx_semi_join,
)
from hazledger.operators.grouping import greatest_rows, summarize
from hazledger.operators.joins import join_skewed
from hazledger.plans.incremental import ORDER_TOTALS
from hazledger.reports.classification import (
    only_hazmat,
    with_item_attributes,
    prune_non_hazmat,
)
from hazledger.reports.shipping import (
    SHIPPING_SOURCES,
    in_window,
    aggregate_order_activity,
    shipping_details,
)
from hazledger.reports.tables import SHIPPING_DETAILS
from hazledger.settings import Settings
from hazledger.sources.extracts import Sources
from hazledger.sources.schemas import MOVEMENT_COLUMNS, Columns
from hazledger.sources.store import Partitioning, Store, Table
from hazledger.streaming import waves


def _define_keyed_table(
    name: str, columns: Columns, key: tuple[str, ...], ranking: tuple[str, ...]
) -> Table:
    """Define a merge-on-read table that keeps the row with the highest `ranking` values for each key."""
    merge = partial(greatest_rows, keys=key, ranking=ranking)
    return Table(name, columns, Partitioning.hashed(*key, buckets=4), key, merge=merge)


# All picks with a timestamp, for any item, whether or not they match an order and bin yet. The log arrives roughly
# in time order, so each task already spans few monthly partitions and needs no shuffle before writing.
LOGGED_PICKS = Table(
    "logged_picks",
    MOVEMENT_COLUMNS,
    Partitioning.monthly("start_tran_date"),
    order=("start_tran_date", "tran_log_id"),
    merge=lambda picks: picks.distinct(),
    regroup=False,
)

# An order's rows are append-only, so its latest totals are those with the highest row count.
COMPLETENESS_RANKING = ("pick_rows", "Total_hazmat", "last_pick")
LIVE_ORDER_TOTALS = _define_keyed_table(
    "live_order_totals", ORDER_TOTALS.columns, ORDER_TOTALS.key, COMPLETENESS_RANKING
)
ORDER_DAYS = _define_keyed_table(
    "order_days",
    {**ORDER_TOTALS.columns, "start_date": "date"},
    ("Ordernumber", "start_date"),
    COMPLETENESS_RANKING,
)

HOURLY_PICKS = Table(
    "hourly_picks",
    {
        "wh_id": "string",
        "hazard_class": "string",
        "hour_start": "timestamp_ntz",
        "picks": "bigint",
        "units": "bigint",
    },
    Partitioning.monthly("hour_start"),
    key=("wh_id", "hazard_class", "hour_start"),
)

# Sort columns that determine the latest pick: the timestamp first, then tie-breakers.
RECENCY_RANKING = (
    "start_tran_date",
    "tran_log_id",
    "location_id",
    "control_number",
    "tran_qty",
)
ITEM_WAREHOUSE_KEY = ("item_number", "wh_id")
LATEST_PICKS = _define_keyed_table(
    "latest_picks",
    {name: MOVEMENT_COLUMNS[name] for name in (*ITEM_WAREHOUSE_KEY, *RECENCY_RANKING)},
    ITEM_WAREHOUSE_KEY,
    RECENCY_RANKING,
)


@dataclass(frozen=True)
class Change:
    """A batch of `picks` that are new or have new matches in `sources`. May include duplicates and non-hazmat items.

    The tables in `settled` already reflect this batch and all earlier ones.
    """

    store: Store
    sources: Sources
    settings: Settings
    picks: DataFrame
    settled: Collection[Table] = ()

    @property
    def declarations(self) -> DataFrame:
        return self.sources["hazmat_classification"]

    @cached_property
    def same_days(self) -> DataFrame:
        """All stored picks, including duplicates, for the days affected by this batch."""
        return self.store.appended_on(
            LOGGED_PICKS, self.store.days(LOGGED_PICKS, self.picks)
        )

    def report_rows(self, picks: DataFrame) -> DataFrame:
        """Build shipping rows for `picks` of the affected orders. Other orders are filtered out before any shuffle."""
        orders_df = prefilter_by_columns(
            self.sources["wms_order"],
            self.picks.selectExpr("control_number AS order_number"),
        )
        return shipping_details(
            self.sources.replacing(tran_log=picks, wms_order=orders_df), self.settings
        )

    def order_days(self) -> DataFrame:
        """Return all shipping rows of the affected orders on the affected days. May include a few other orders."""
        order_keys_df = self.picks.select("control_number")
        if SHIPPING_DETAILS not in self.settled:
            return self.report_rows(
                _to_log_schema(approx_semi_join(self.same_days, order_keys_df))
            )
        shipping_df = self.store.appended_on(
            SHIPPING_DETAILS, self.store.days(LOGGED_PICKS, self.picks)
        )
        return approx_semi_join(
            shipping_df.where(in_window(self.settings)),
            order_keys_df.toDF("order_number"),
        )


@dataclass(frozen=True)
class Feed:
    """A feed's `tables` (output table first), the `sources` it reads besides the log, and its `update` function.

    If `recounts` is set, the update recomputes from stored rows, so it runs after the changed picks are stored
    and the feeds without `recounts` are updated.
    """

    tables: tuple[Table, ...]
    sources: tuple[str, ...]
    update: Callable[[Change], None]
    recounts: bool = True

    @property
    def table(self) -> Table:
        return self.tables[0]

    @property
    def name(self) -> str:
        return self.table.name


def shipping() -> Feed:
    """Append new rows to the published shipping table."""

    def update(change: Change) -> None:
        change.store.append_missing(
            SHIPPING_DETAILS, change.report_rows(_to_log_schema(change.picks))
        )

    return Feed((SHIPPING_DETAILS,), SHIPPING_SOURCES[1:], update, recounts=False)


def order_totals() -> Feed:
    """Maintain each order's hazmat total, pick count and latest pick time by rolling up its daily totals."""

    def update(change: Change) -> None:
        store = change.store
        order_keys_df = change.picks.selectExpr("control_number AS Ordernumber")
        store.append(
            ORDER_DAYS, aggregate_order_activity(change.order_days(), "start_date")
        )
        # The number of days per order is bounded, so one shuffle by order can serve both the merge and the rollup.
        daily_df = ORDER_DAYS.merge(
            approx_semi_join(store.appended(ORDER_DAYS), order_keys_df).repartition(
                "Ordernumber"
            )
        )
        agg_exprs = {
            "Total_hazmat": "sum(Total_hazmat)",
            "pick_rows": "sum(pick_rows)",
            "last_pick": "max(last_pick)",
        }
        store.append(LIVE_ORDER_TOTALS, summarize(daily_df, "Ordernumber", **agg_exprs))

    return Feed((LIVE_ORDER_TOTALS, ORDER_DAYS), SHIPPING_SOURCES[1:], update)


def hourly_picks() -> Feed:
    """Maintain hourly picks and units per warehouse and hazard class, restating for late picks and classifications."""
    return Feed(
        (HOURLY_PICKS,),
        ("hazmat_classification",),
        partial(_recount, HOURLY_PICKS, 60, count_hours),
    )


def pick_slots(gap_minutes: int = 30) -> Feed:
    """Maintain the time slots that `waves.merge_slots_into_waves` merges into picking waves."""
    table = waves.define_slot_table(gap_minutes)
    count_fn = partial(waves.count_slots, gap_minutes=gap_minutes)
    return Feed(
        (table,),
        ("hazmat_classification",),
        partial(_recount, table, gap_minutes, count_fn),
    )


def latest_picks() -> Feed:
    """Maintain the latest pick per hazmat item and warehouse. A running maximum needs only the changed picks."""

    def update(change: Change) -> None:
        latest_df = LATEST_PICKS.merge(change.picks.where("wh_id IS NOT NULL"))
        change.store.append(
            LATEST_PICKS, only_hazmat(latest_df, change.declarations, "item_number")
        )

    return Feed((LATEST_PICKS,), ("hazmat_classification",), update, recounts=False)


FEEDS = {
    feed.__name__: feed
    for feed in (shipping, order_totals, hourly_picks, pick_slots, latest_picks)
}


def classify_hazmat_picks(picks: DataFrame, declarations: DataFrame) -> DataFrame:
    """Return the deduplicated hazmat picks with their hazard class."""
    deduplicated_df = prune_non_hazmat(picks, declarations, "item_number").distinct()
    return with_item_attributes(
        deduplicated_df, declarations, "item_number", "hazard_class"
    )


def count_hours(picks: DataFrame) -> DataFrame:
    """Count already deduplicated picks and sum their units per warehouse, hazard class and clock hour."""
    hour_start = slot_start("start_tran_date", 60).alias("hour_start")
    return summarize(
        picks,
        "wh_id",
        "hazard_class",
        hour_start,
        picks="count(*)",
        units="sum(tran_qty)",
    )


def summarize_pending_picks(
    store: Store, sources: Sources, settings: Settings
) -> DataFrame:
    """Count hazmat picks in the window per `control_number`, with those missing a bin or order and reported totals."""
    declarations_df = sources["hazmat_classification"]
    picks_df = prune_non_hazmat(
        store.appended(LOGGED_PICKS).where(in_window(settings)),
        declarations_df,
        "item_number",
    )
    picks_df = only_hazmat(picks_df.distinct(), declarations_df, "item_number")
    bins_df = (
        sources["bin_location"]
        .selectExpr("wh_id", "location_id", "true AS known_bin")
        .distinct()
    )
    picks_with_bins_df = join_skewed(
        picks_df, bins_df, ["wh_id", "location_id"], "left"
    )
    counts_df = summarize(
        picks_with_bins_df,
        "control_number",
        picks="count(*)",
        awaiting_bin="count_if(known_bin IS NULL)",
    )
    orders_df = (
        sources["wms_order"]
        .selectExpr("order_number AS control_number", "true AS known_order")
        .distinct()
    )
    totals_df = store.read(LIVE_ORDER_TOTALS).withColumnRenamed(
        "Ordernumber", "control_number"
    )
    joined_df = counts_df.join(orders_df, "control_number", "left").join(
        totals_df, "control_number", "left"
    )
    return joined_df.select(
        *counts_df.columns,
        expr("if(known_order, 0, picks) AS awaiting_order"),
        expr("coalesce(pick_rows, 0) AS report_rows"),
        "Total_hazmat",
    )


def _to_log_schema(picks: DataFrame) -> DataFrame:
    return picks.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS loaded_at")


def _recount(
    table: Table, minutes: int, count: Callable[[DataFrame], DataFrame], change: Change
) -> None:
    """Recompute each warehouse and period that has a changed pick. The number of periods bounds the table size."""
    store, (period_col,) = change.store, table.partitioning.inputs
    period_start = slot_start("start_tran_date", minutes).alias(period_col)
    affected_keys_df = change.picks.select("wh_id", period_start).distinct()
    picks_df = classify_hazmat_picks(
        semi_join(change.same_days.select("*", period_start), affected_keys_df).drop(
            period_col
        ),
        change.declarations,
    )
    months = store.partitions(table, affected_keys_df)
    unchanged_df = store.read(table, months).join(
        affected_keys_df, affected_keys_df.columns, "left_anti"
    )
    store.replace_partitions(table, unchanged_df.unionByName(count(picks_df)), months)
