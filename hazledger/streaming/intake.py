"""Ingest the movement log, orders, bins and declarations in any arrival order, and update the feeds.

A pick may arrive months late, more than once, or before its order, bin or declaration. That rules out watermarks,
and streaming state would grow as large as the log, so the streams are stateless. Every pick is persisted to a table,
matched or not. A log micro-batch passes its picks to the feeds, while a micro-batch from another source reprocesses
the stored picks that it matches. Updates are idempotent, so the pipeline can stop at any point without data loss.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from hazledger.operators.broadcast import approx_semi_join
from hazledger.reports.classification import (
    greatest_values,
    aggregate_item_attributes,
    prune_non_hazmat,
)
from hazledger.reports.shipping import is_pick
from hazledger.reports.views import Reports
from hazledger.session import SparkThreadPool
from hazledger.sources import files
from hazledger.sources.extracts import Sources, read_available_files
from hazledger.sources.schemas import MOVEMENT_COLUMNS
from hazledger.sources.scratch import staged
from hazledger.sources.store import Partitioning, Table
from hazledger.streaming.feeds import LOGGED_PICKS, Change, Feed
from hazledger.streaming.runner import StreamRunner

# Join keys for each source that can arrive after its picks, aliased to the pick column names.
PICK_JOIN_KEYS = {
    "hazmat_classification": ["sprid AS item_number"],
    "bin_location": ["wh_id", "location_id"],
    "wms_order": ["order_number AS control_number"],
}
# The hazard class already applied for each item, so that a declaration that changes nothing reprocesses no picks.
KNOWN_ITEMS = Table(
    "known_items",
    {"sprid": "bigint", "hazard_class": "string"},
    Partitioning.hashed("sprid", buckets=1),
    merge=partial(greatest_values, keys=["sprid"], columns=["hazard_class"]),
)


class IngestionPipeline:
    """Updates `feeds` from the log files at `log_path`. Only one pipeline may run per store at a time.

    Other sources that are plain directories are also streamed and must be append-only. The rest are re-read for
    each micro-batch, and their new rows are applied to older picks by starting with `recheck=True`.
    """

    def __init__(
        self,
        log_path: str,
        reports: Reports,
        runner: StreamRunner,
        feeds: Sequence[Feed],
    ):
        self._log_path = log_path
        self._reports = reports
        self._runner = runner
        self._feeds = feeds
        self._store = runner.store
        self._spark = runner.store.spark
        required_sources = {name for feed in feeds for name in feed.sources}
        self._followed = {
            name: path
            for name in PICK_JOIN_KEYS
            if name in required_sources and (path := reports.sources.path(name))
        }
        self.sources().check(required_sources)
        self._one_batch_at_a_time = threading.Lock()
        self.queries: dict[str, StreamingQuery] = {}

    def start(self, recheck: bool = False) -> IngestionPipeline:
        """Start the streams. Without a trigger interval, return once all available data is processed.

        Feeds omitted from the previous run are first backfilled from the stored picks; `recheck` backfills all feeds.
        """
        self._catch_up(recheck)
        for name, path in self._followed.items():
            self.queries[name] = self._runner.follow(
                name, path, partial(self._take_in_matches, name)
            )
        self.queries["tran_log"] = self._runner.follow(
            "tran_log", self._log_path, self._take_in_picks
        )
        return self

    def wait(self) -> None:
        """Block until any stream terminates, then stop the others. Raise the stream's exception if it failed."""
        try:
            while not any(query.awaitTermination(1) for query in self.queries.values()):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all streams. A later run can resume from their checkpoints."""
        for query in self.queries.values():
            query.stop()

    def sources(self) -> Sources:
        """Return a current snapshot of the sources, including all rows that their streams have delivered."""
        snapshots = {
            name: read_available_files(self._spark, name, path)
            for name, path in self._followed.items()
        }
        return self._reports.sources.reopened().replacing(**snapshots)

    def _catch_up(self, recheck: bool) -> None:
        store = self._store
        state_path = f"{self._store.root}/_feeds.json"
        store.create(LOGGED_PICKS)
        store.restore(
            LOGGED_PICKS,
            lambda: self._picks(
                read_available_files(self._spark, "tran_log", self._log_path)
            ),
        )
        store.restore(KNOWN_ITEMS)
        synced_names = (
            []
            if recheck
            else files.read_json_object(self._spark, state_path).get("current", [])
        )
        current_feeds = [
            feed
            for feed in self._feeds
            if feed.name in synced_names
            and not any(map(store.lost_partitions, feed.tables))
        ]
        stale_feeds = [feed for feed in self._feeds if feed not in current_feeds]
        files.write_text(
            self._spark,
            state_path,
            json.dumps({"current": [feed.name for feed in current_feeds]}),
        )
        for table in (table for feed in stale_feeds for table in feed.tables):
            store.create(table)
            store.restore(table)
        if stale_feeds and store.exists(LOGGED_PICKS):
            self._update(stale_feeds, store.appended(LOGGED_PICKS))
        files.write_text(
            self._spark,
            state_path,
            json.dumps({"current": [feed.name for feed in self._feeds]}),
        )

    def _take_in_picks(self, batch_df: DataFrame) -> None:
        with self._one_batch_at_a_time, staged(
            self._spark, self._picks(batch_df), "picks"
        ) as picks_df:
            with SparkThreadPool(self._spark, 1) as pool:
                append_future = pool.submit(self._store.append, LOGGED_PICKS, picks_df)
                self._update(
                    [feed for feed in self._feeds if not feed.recounts], picks_df
                )
            append_future.result()
            self._update([feed for feed in self._feeds if feed.recounts], picks_df)

    def _take_in_matches(self, source: str, batch_df: DataFrame) -> None:
        with self._one_batch_at_a_time:
            if source == "hazmat_classification":
                declared_df = aggregate_item_attributes(
                    batch_df, "sprid", "hazard_class"
                )
                known_df = self._store.read_or_empty(KNOWN_ITEMS).toDF(
                    "known", "known_class"
                )
                is_unchanged = expr(
                    "sprid = known AND known_class <=> greatest(known_class, hazard_class)"
                )
                self._recall(
                    source, declared_df.join(known_df, is_unchanged, "left_anti")
                )
                self._store.append(KNOWN_ITEMS, declared_df)
            else:
                self._recall(source, batch_df)

    def _recall(self, source: str, incoming_df: DataFrame) -> None:
        """Reprocess the stored picks that match `incoming_df` through the feeds that read `source`."""
        if not self._store.exists(LOGGED_PICKS):
            return
        with staged(
            self._spark,
            incoming_df.selectExpr(*PICK_JOIN_KEYS[source]).distinct(),
            "keys",
        ) as keys_df:
            # Most rows arrive before their picks. This check reads only the join keys and timestamps of stored picks.
            if days := self._store.days(
                LOGGED_PICKS,
                approx_semi_join(self._store.appended(LOGGED_PICKS), keys_df),
            ):
                affected_df = approx_semi_join(
                    self._store.appended_on(LOGGED_PICKS, days), keys_df
                )
                affected_df = prune_non_hazmat(
                    affected_df, self.sources()["hazmat_classification"], "item_number"
                )
                with staged(self._spark, affected_df, "picks") as picks_df:
                    self._update(
                        [feed for feed in self._feeds if source in feed.sources],
                        picks_df,
                    )

    def _update(self, feeds: Sequence[Feed], picks_df: DataFrame) -> None:
        if not feeds:
            return
        sources = self.sources()
        picks_df = prune_non_hazmat(
            picks_df, sources["hazmat_classification"], "item_number"
        )
        first_phase_tables = [feed.table for feed in self._feeds if not feed.recounts]
        with SparkThreadPool(self._spark, len(feeds)) as pool:
            for recounts, updated_tables in ((False, []), (True, first_phase_tables)):
                change = Change(
                    self._store,
                    sources,
                    self._reports.settings,
                    picks_df,
                    updated_tables,
                )
                for future in [
                    pool.submit(feed.update, change)
                    for feed in feeds
                    if feed.recounts == recounts
                ]:
                    future.result()

    def _picks(self, log_df: DataFrame) -> DataFrame:
        return (
            log_df.where(is_pick(self._reports.settings))
            .where("start_tran_date IS NOT NULL")
            .select(*MOVEMENT_COLUMNS)
        )
