"""Incremental updates to stored tables. Every job in this module is idempotent."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazledger.functions.dates import between_midnights
from hazledger.operators.broadcast import semi_join, anti_join
from hazledger.plans.last_run import LastRun, IncrementalUpdateError
from hazledger.reports.classification import (
    PRODUCT_KEY,
    greatest_values,
    product_attributes,
)
from hazledger.reports.shipping import (
    in_window,
    aggregate_order_activity,
    build_shipment_summary,
    shipping_details,
)
from hazledger.reports.tables import (
    INVENTORY_BY_LOCATION,
    MERGED_ATTRIBUTES,
    SHIPMENT_SUMMARY,
    SHIPPING_DETAILS,
)
from hazledger.reports.views import Reports
from hazledger.settings import Settings, list_months_between, shift_months
from hazledger.sources.schemas import SOURCE_COLUMNS
from hazledger.sources.scratch import staged
from hazledger.sources.store import Partitioning, Store, Table

# Partitioned by the month of each order's latest pick, so an update rewrites the recent partitions and the oldest one.
ORDER_TOTALS = Table(
    "order_totals",
    {
        "Ordernumber": "string",
        "Total_hazmat": "bigint",
        "pick_rows": "bigint",
        "last_pick": "timestamp_ntz",
    },
    Partitioning.monthly("last_pick"),
    key=("Ordernumber",),
)

PRODUCT_ATTRIBUTES = Table(
    "product_attributes",
    {
        name: SOURCE_COLUMNS["hazmat_classification"][source]
        for source, name in PRODUCT_KEY.items()
    }
    | MERGED_ATTRIBUTES,
    Partitioning.hashed("SprID", "prsku"),
    key=tuple(PRODUCT_KEY.values()),
    merge=partial(
        greatest_values, keys=PRODUCT_KEY.values(), columns=MERGED_ATTRIBUTES
    ),
)


def read_expired_picks(store: Store, settings: Settings) -> DataFrame:
    """Read the stored shipping rows that predate the shipping window, scanning only partitions up to its start."""
    return store.read(SHIPPING_DETAILS).where(
        (col("tran_date") < settings.first_date) & ~in_window(settings)
    )


def advance(reports: Reports, store: Store, last_run: LastRun | None = None) -> None:
    """Update the shipping table to the run date of `reports`: append new and late picks and delete expired ones.

    The order totals and shipment summary are also updated if the store maintains them. Only log rows not processed
    by the last run are read, as determined by `last_run` or, by default, the store's checkpoint. The other sources
    must not have changed in ways that affect older picks; if they have, use `backfill_shipping` or a full refresh.
    """
    sources = reports.sources
    settings = reports.settings
    last_run = last_run or LastRun.load(store, settings)
    if settings.run_date < last_run.run_date:
        raise IncrementalUpdateError(
            f"cannot move back from {last_run.run_date} to {settings.run_date}; run a refresh"
        )
    current_run = LastRun.of(reports)
    incremental_sources = sources.replacing(
        tran_log=last_run.missed(current_run, sources)
    )
    with staged(
        store.spark, shipping_details(incremental_sources, settings), "missed"
    ) as new_picks:
        store.append_missing(SHIPPING_DETAILS, new_picks)
        current = store.read(SHIPPING_DETAILS).where(in_window(settings))
        expired = read_expired_picks(store, settings)
        with staged(
            store.spark,
            new_picks.union(expired).select("order_number").distinct(),
            "orders",
        ) as orders:
            if store.keeps(ORDER_TOTALS):
                _merge_order_totals(store, current, orders)
            if store.keeps(SHIPMENT_SUMMARY):
                _update_summary(store, current, orders)
    # Delete expired rows and save the checkpoint last, so that a retry after a failure finds the same affected orders.
    store.replace_partitions(
        SHIPPING_DETAILS, current, store.partitions(SHIPPING_DETAILS, expired)
    )
    current_run.save(store, settings)


def _merge_order_totals(store: Store, shipping: DataFrame, orders: DataFrame) -> None:
    """Upsert the totals for `orders`, deleting those with no remaining picks.

    Totals are recomputed rather than adjusted by deltas, so redelivered picks and reruns cannot cause
    double counting.
    """
    store.restore(ORDER_TOTALS, lambda: aggregate_order_activity(shipping))
    changes = orders.toDF("Ordernumber").join(
        aggregate_order_activity(semi_join(shipping, orders)), "Ordernumber", "left"
    )
    store.upsert(ORDER_TOTALS, changes, deleted="pick_rows IS NULL")


def _update_summary(
    store: Store, shipping: DataFrame, orders: DataFrame, last: Collection[date] = ()
) -> None:
    """Recompute the summary rows for `orders` and overwrite only the monthly partitions that changed.

    Months in `last` are written last. It must include any summary partitions that `orders` was read from, so that
    a retry after a failure finds the same orders.
    """
    inventory = store.read(INVENTORY_BY_LOCATION)
    store.restore(SHIPMENT_SUMMARY, lambda: build_shipment_summary(shipping, inventory))
    with staged(
        store.spark,
        build_shipment_summary(semi_join(shipping, orders), inventory),
        "summary",
    ) as recomputed:
        combined = recomputed.union(semi_join(store.read(SHIPMENT_SUMMARY), orders))
        changed_months = set(
            store.partitions(
                SHIPMENT_SUMMARY,
                combined.groupBy(*combined.columns).count().where("count = 1"),
            )
        )
        for month_batch in (
            changed_months.difference(last),
            changed_months.intersection(last),
        ):
            unaffected = anti_join(store.read(SHIPMENT_SUMMARY, month_batch), orders)
            store.replace_partitions(
                SHIPMENT_SUMMARY, unaffected.union(recomputed), month_batch
            )


def backfill_shipping(reports: Reports, store: Store, months: Collection[date]) -> None:
    """Rebuild the given monthly partitions of the shipping table from the current sources, leaving the rest untouched.

    The order totals and shipment summary are also updated if the store maintains them.
    """
    target_months = sorted({month.replace(day=1) for month in months})
    start = reports.settings.first_date
    end = reports.settings.run_date
    if not set(target_months) <= set(list_months_between(start, end)):
        raise IncrementalUpdateError(
            f"months outside {start} to {end} would only be emptied; pass the table's own run date"
        )
    if target_months:
        date_filter = between_midnights(
            "start_tran_date", target_months[0], shift_months(target_months[-1], 1)
        )
        store.replace_partitions(
            SHIPPING_DETAILS, reports.shipping.where(date_filter), target_months
        )
        rebuild_order_totals_if_present(store)
        if store.keeps(SHIPMENT_SUMMARY):
            new_orders, old_orders = (
                store.read(table, target_months).select("order_number")
                for table in (SHIPPING_DETAILS, SHIPMENT_SUMMARY)
            )
            with staged(
                store.spark, new_orders.union(old_orders).distinct(), "orders"
            ) as orders:
                _update_summary(
                    store, store.read(SHIPPING_DETAILS), orders, last=target_months
                )


def rebuild_order_totals(store: Store) -> None:
    """Recompute the order totals from the shipping table and overwrite the stored table."""
    store.replace(ORDER_TOTALS, aggregate_order_activity(store.read(SHIPPING_DETAILS)))


def rebuild_order_totals_if_present(store: Store) -> None:
    """Rebuild the order totals to match the shipping table, if the store maintains them."""
    if store.keeps(ORDER_TOTALS):
        rebuild_order_totals(store)


def merge_product_attributes(store: Store, declarations: DataFrame) -> None:
    """Merge new declarations into the stored product attributes.

    Each attribute takes the greater of its stored and incoming values, so nulls never overwrite data and the
    result does not depend on how batches are split or replayed. The table's merge function applies this rule,
    so each batch only needs to be appended.
    """
    store.append(PRODUCT_ATTRIBUTES, product_attributes(declarations))
