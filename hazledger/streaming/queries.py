"""Named streaming queries that process all available source data for a feed and return its output table.

If `target` is set, later calls resume from the previous run's checkpoint. Otherwise a temporary directory is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazledger.reports.views import Reports
from hazledger.settings import PINNED_SETTINGS, Settings
from hazledger.sources.extracts import get_extract_path
from hazledger.sources.store import Store
from hazledger.streaming import feeds
from hazledger.streaming.intake import IngestionPipeline
from hazledger.streaming.runner import StreamRunner
from hazledger.streaming.waves import merge_slots_into_waves


def _start_ingestion(
    store: Store, data_dir: str, settings: Settings, *selected_feeds: feeds.Feed
) -> IngestionPipeline:
    reports = Reports.from_folder(store.spark, data_dir, settings)
    return IngestionPipeline(
        get_extract_path(data_dir, "tran_log"),
        reports,
        StreamRunner(store),
        selected_feeds,
    ).start()


def _run_feed(
    feed: feeds.Feed,
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    target: str | None,
) -> DataFrame:
    store = Store.open(spark, target)
    _start_ingestion(store, data_dir, settings, feed)
    return store.read(feed.table)


def stream_shipping_details(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Build the shipping report by streaming the transaction log."""
    return _run_feed(feeds.shipping(), spark, data_dir, settings, target)


def stream_order_totals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Return the hazmat total per order, updated incrementally as picks arrive."""
    return _run_feed(feeds.order_totals(), spark, data_dir, settings, target)


def stream_hourly_picks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Aggregate hazmat picks by warehouse, hazard class and hour."""
    return _run_feed(feeds.hourly_picks(), spark, data_dir, settings, target)


def stream_pick_waves(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each warehouse's hazmat picks into waves of continuous picking. Option: gap_minutes."""
    return merge_slots_into_waves(
        _run_feed(feeds.pick_slots(gap_minutes), spark, data_dir, settings, target),
        gap_minutes,
    )


def stream_latest_item_pick(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Return the latest pick for each hazmat item and warehouse."""
    return _run_feed(feeds.latest_picks(), spark, data_dir, settings, target)


def stream_pick_recovery(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Run the shipping and order totals feeds, then summarize per order the picks with no matching bin or order yet."""
    store = Store.open(spark, target)
    pipeline = _start_ingestion(
        store, data_dir, settings, feeds.shipping(), feeds.order_totals()
    )
    return feeds.summarize_pending_picks(store, pipeline.sources(), settings)
