"""Streaming feeds converge to the batch result regardless of arrival order, batch size and restarts."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hazledger import Reports, Store
from hazledger.named import build_standalone_sql
from hazledger.settings import PINNED_SETTINGS
from hazledger.sources.schemas import SOURCE_COLUMNS, SchemaError
from hazledger.streaming import feeds
from hazledger.streaming.intake import PICK_JOIN_KEYS, IngestionPipeline
from hazledger.streaming.runner import StreamRunner
from hazledger.streaming.waves import merge_slots_into_waves
from tests.builders import (
    make_arrow_table,
    simulate_interrupted_swap,
    make_reports,
    make_source_tables,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.messy import generate_messy_tables

BASE_TIME = datetime(2023, 11, 15, 9)
STREAMED_SOURCES = ("tran_log", *PICK_JOIN_KEYS)
SHIPPING, TOTALS, HOURS, SLOTS, LATEST = ALL_FEEDS = [
    feed() for feed in feeds.FEEDS.values()
]


class LandingZone:
    """A landing directory that simulates the arrival of source extract files."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        for name in SOURCE_COLUMNS:
            (folder / f"{name}.parquet").mkdir(parents=True)

    def deliver(self, name, rows):
        source_dir = self.folder / f"{name}.parquet"
        target_path = source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
        temp_path = source_dir / f".{target_path.name}"
        pq.write_table(make_arrow_table(SOURCE_COLUMNS[name], rows), temp_path)
        return temp_path.rename(target_path)

    def deliver_typical(self, *names, **overrides):
        for name in (*names, *overrides):
            self.deliver(name, make_source_tables(**overrides)[name])

    def start(self, store, *selected_feeds, **options):
        reports = Reports.from_folder(self.spark, str(self.folder), PINNED_SETTINGS)
        return IngestionPipeline(
            reports.sources.path("tran_log"),
            reports,
            StreamRunner(store, **options),
            selected_feeds,
        ).start()


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, tmp_path / "inbox")


def make_picks_after(*minutes):
    return [{"start_tran_date": BASE_TIME + timedelta(minutes=m)} for m in minutes]


def list_data_files(store):
    return set(Path(store.root).glob("table=*/*/*.parquet"))


class FailAfterWriteStore(Store):
    """A store that interrupts a partition swap after writing a feed's table and fails before the batch is committed."""

    def _stop(self, table):
        if table.name in (feed.name for feed in ALL_FEEDS):
            simulate_interrupted_swap(
                Store(self.spark, self.root), table, self.partitions(table)[-1]
            )
            raise InterruptedError("power cut")

    def append(self, table, rows):
        super().append(table, rows)
        self._stop(table)

    def replace_partitions(self, table, rows, partitions):
        super().replace_partitions(table, rows, partitions)
        self._stop(table)


def test_all_feeds_handle_out_of_order_data_duplicates_late_matches_and_restarts(
    spark, store, inbox, messy_dir
):
    tables = generate_messy_tables(seed=1)
    for name in STREAMED_SOURCES:
        random.Random(3).shuffle(tables[name])
    log_rows = tables["tran_log"]
    inbox.deliver("code_list", tables["code_list"])
    for name in PICK_JOIN_KEYS:
        inbox.deliver(name, tables[name][::2])
    inbox.deliver("tran_log", log_rows[:700])
    with pytest.raises(StreamingQueryException, match="power cut"):
        inbox.start(FailAfterWriteStore(store.spark, store.root), *ALL_FEEDS)
    simulate_interrupted_swap(
        store, feeds.LOGGED_PICKS, store.partitions(feeds.LOGGED_PICKS)[-1]
    )
    inbox.start(store, *ALL_FEEDS)

    for name in PICK_JOIN_KEYS:
        inbox.deliver(name, tables[name][1::2])
    os.utime(inbox.deliver("tran_log", log_rows[500:] + log_rows[:100]), (0, 0))
    pipeline = inbox.start(store, *ALL_FEEDS)
    results = {
        "stream_shipping_details": store.read(SHIPPING.table),
        "stream_order_totals": store.read(TOTALS.table),
        "stream_hourly_picks": store.read(HOURS.table),
        "stream_pick_waves": merge_slots_into_waves(store.read(SLOTS.table), 30),
        "stream_latest_item_pick": store.read(LATEST.table),
        "stream_pick_recovery": feeds.summarize_pending_picks(
            store, pipeline.sources(), PINNED_SETTINGS
        ),
    }
    for query_name, df in results.items():
        assert_matches_sql(df, build_standalone_sql(query_name), messy_dir)


def test_pick_is_pending_until_declaration_bin_and_order_arrive_and_joins_later_versions(
    store, inbox
):
    def ingest_and_summarize_pending():
        return feeds.summarize_pending_picks(
            store, inbox.start(store, TOTALS, HOURS).sources(), PINNED_SETTINGS
        )

    inbox.deliver_typical("code_list", "tran_log")
    assert_rows_equal(ingest_and_summarize_pending(), [])
    inbox.deliver_typical("hazmat_classification")
    assert_rows_equal(ingest_and_summarize_pending(), [("W1", 1, 1, 1, 0, None)])
    inbox.deliver_typical("bin_location", "wms_order")
    assert_rows_equal(ingest_and_summarize_pending(), [("W1", 1, 0, 0, 1, 3)])
    inbox.deliver_typical(
        wms_order=[{"order_id": 901}], hazmat_classification=[{"hazard_class": "8"}]
    )
    assert_rows_equal(ingest_and_summarize_pending(), [("W1", 1, 0, 0, 2, 6)])
    assert_rows_equal(store.read(HOURS.table), [("10", "8", BASE_TIME, 1, 3)])


def test_late_pick_merges_two_waves_in_running_feed(store, inbox):
    inbox.deliver_typical(
        "hazmat_classification", tran_log=make_picks_after(0, 60, 90.5)
    )
    pipeline = inbox.start(store, SLOTS, interval="200 milliseconds")

    def process_and_read_waves():
        for query in pipeline.queries.values():
            query.processAllAvailable()
        start_minute_expr = "minute(wave_start) + 60 * (hour(wave_start) - 9)"
        return merge_slots_into_waves(store.read(SLOTS.table), 30).selectExpr(
            start_minute_expr, "picks"
        )

    try:
        assert_rows_equal(process_and_read_waves(), [(0, 1), (60, 1), (90, 1)])
        inbox.deliver_typical(tran_log=make_picks_after(30))
        assert_rows_equal(process_and_read_waves(), [(0, 3), (90, 1)])
    finally:
        pipeline.stop()


def test_running_feed_emits_pick_once_its_order_arrives(store, inbox):
    inbox.deliver_typical(
        "code_list", *PICK_JOIN_KEYS, tran_log=[{}, {"control_number": "W2"}]
    )
    pipeline = inbox.start(store, SHIPPING, interval="200 milliseconds")
    try:
        pipeline.queries["tran_log"].processAllAvailable()
        inbox.deliver_typical(wms_order=[{"order_number": "W2"}])
        for query in pipeline.queries.values():
            query.processAllAvailable()
    finally:
        pipeline.stop()
    assert_rows_equal(
        store.read(SHIPPING.table).select("order_number"), [("W1",), ("W2",)]
    )


def test_recheck_applies_non_directory_source_to_existing_picks(spark, store, inbox):
    def ingest_and_count_latest(declarations, recheck):
        reports = make_reports(spark, hazmat_classification=declarations)
        IngestionPipeline(
            f"{inbox.folder}/tran_log.parquet", reports, StreamRunner(store), [LATEST]
        ).start(recheck)
        return store.read(LATEST.table).count()

    inbox.deliver_typical("tran_log")
    assert (
        ingest_and_count_latest([], False),
        ingest_and_count_latest([{}], False),
        ingest_and_count_latest([{}], True),
    ) == (0, 0, 1)


def test_skipped_feed_catches_up_from_stored_picks(store, inbox):
    inbox.deliver_typical("hazmat_classification", "tran_log")
    inbox.start(store, HOURS, LATEST)
    inbox.deliver_typical(tran_log=make_picks_after(5))
    inbox.start(store, LATEST)
    inbox.start(store, HOURS)
    assert_rows_equal(store.read(HOURS.table), [("10", "3", BASE_TIME, 2, 6)])


def test_query_failure_propagates_and_stops_other_queries(store, inbox):
    inbox.deliver_typical("hazmat_classification")
    pipeline = inbox.start(
        FailAfterWriteStore(store.spark, store.root), HOURS, interval="200 milliseconds"
    )
    pipeline.queries["hazmat_classification"].processAllAvailable()
    inbox.deliver_typical("tran_log")
    with pytest.raises(StreamingQueryException, match="power cut"):
        pipeline.wait()
    assert not any(query.isActive for query in pipeline.queries.values())


def test_small_batch_only_appends_files_and_stream_is_stateless(spark, store, inbox):
    ids = range(300)
    inbox.deliver_typical(
        "code_list",
        "bin_location",
        hazmat_classification=[{"sprid": n} for n in ids],
        wms_order=[{"order_number": f"W{n}"} for n in ids],
        tran_log=[
            {
                "item_number": n,
                "control_number": f"W{n}",
                "start_tran_date": BASE_TIME - timedelta(n),
            }
            for n in ids
        ],
    )
    inbox.start(store, SHIPPING, TOTALS, LATEST)
    files_before = list_data_files(store)
    conf_before = spark.conf.getAll
    inbox.deliver_typical("tran_log")
    pipeline = inbox.start(store, SHIPPING, TOTALS, LATEST)
    assert (
        files_before < list_data_files(store)
        and len(list_data_files(store) - files_before) == 5
    )
    assert pipeline.queries["tran_log"].lastProgress.stateOperators == []
    assert spark.conf.getAll == conf_before
    assert_rows_equal(
        store.read(TOTALS.table).where("Ordernumber = 'W1'"), [("W1", 6, 2, BASE_TIME)]
    )


def test_latest_pick_is_independent_of_batch_size(store, inbox):
    inbox.deliver_typical("hazmat_classification")
    for minutes in (5, 50, 20):
        inbox.deliver_typical(tran_log=make_picks_after(minutes))
    assert (
        inbox.start(store, LATEST, bytes_per_batch=1)
        .queries["tran_log"]
        .lastProgress.batchId
        == 2
    )
    assert_rows_equal(
        store.read(LATEST.table).select("start_tran_date"),
        [(BASE_TIME + timedelta(minutes=50),)],
    )


def test_feed_can_start_before_any_file_has_arrived(store, inbox):
    inbox.deliver_typical("code_list")
    inbox.start(store, TOTALS)
    assert store.read(TOTALS.table).isEmpty()


def test_log_file_with_missing_column_raises_schema_error(store, inbox):
    pq.write_table(
        make_arrow_table({"tran_log_id": "bigint"}, []),
        inbox.folder / "tran_log.parquet/0.parquet",
    )
    with pytest.raises(SchemaError, match="tran_log.tran_qty is missing"):
        inbox.start(store, LATEST)


@pytest.mark.parametrize("threshold", ["10m", "8"])
def test_shipping_and_totals_feeds_share_one_join_per_change_batch(
    spark, tmp_path, monkeypatch, threshold
):
    session = spark.newSession()
    join_calls = []
    original_report_rows = feeds.Change.report_rows
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr(
        feeds.Change,
        "report_rows",
        lambda *args: join_calls.append(1) or original_report_rows(*args),
    )
    store = Store(session, str(tmp_path / "tables"))
    inbox = LandingZone(session, tmp_path / "inbox")
    orders = [f"W{n}" for n in range(60)]
    log_rows = [
        {"control_number": order, "start_tran_date": BASE_TIME + timedelta(day)}
        for order in orders
        for day in (0, 40)
    ]
    inbox.deliver_typical(
        "code_list", "bin_location", "hazmat_classification", tran_log=log_rows
    )
    for order_batch in (orders[:20], orders[20:50]):
        inbox.deliver_typical(
            wms_order=[{"order_number": order} for order in order_batch]
        )
        inbox.start(store, TOTALS, SHIPPING)
    assert_rows_equal(
        store.read(TOTALS.table),
        [(order, 6, 2, BASE_TIME + timedelta(40)) for order in orders[:50]],
    )
    assert len(join_calls) == 2
