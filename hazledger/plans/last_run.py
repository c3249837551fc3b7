"""Checkpoint of the log deliveries loaded into the shipping table, used by the next run to detect new data.

Arrival timestamps are not a reliable watermark, since a row may become visible at any time after it was stamped.
Instead, each log file is tracked as a delivery and fingerprinted by size and modification time. If the log is not a
plain directory, a delivery is the rows of one load date, fingerprinted by row count and checksum. Any delivery whose
fingerprint differs from the checkpoint is reprocessed, which is safe because the load is idempotent.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from hazledger.functions.dates import in_day_ranges, timestamp_ntz_literal
from hazledger.operators.grouping import summarize
from hazledger.reports.views import Reports
from hazledger.settings import Settings
from hazledger.sources import files
from hazledger.sources.extracts import Sources
from hazledger.sources.scratch import materialize
from hazledger.sources.store import Store, Table

DELIVERIES = Table("log_deliveries", {"delivery": "string", "fingerprint": "string"})


class IncrementalUpdateError(ValueError):
    """Raised before an incremental job starts if its result would differ from a full rebuild."""


@dataclass(frozen=True, eq=False)
class LastRun:
    """Checkpoint for a stored table: its run date and, if known, the `DELIVERIES` that were processed."""

    run_date: date
    deliveries: DataFrame | None = None

    @classmethod
    def of(cls, reports: Reports) -> LastRun:
        """Snapshot the run date and deliveries that a run over `reports` is about to process."""
        log = reports.sources["tran_log"]
        if reports.sources.path("tran_log"):
            fingerprint = "concat_ws(' ', _metadata.file_size, unix_micros(_metadata.file_modification_time))"
            deliveries = log.where("_metadata.row_index = 0").selectExpr(
                "_metadata.file_path", fingerprint
            )
        else:
            fingerprint = "concat_ws(' ', count(*), sum(hash(tran_log_id, loaded_at)))"
            deliveries = summarize(
                log, expr("string(date(loaded_at))"), fingerprint=fingerprint
            )
        return cls(
            reports.settings.run_date,
            materialize(deliveries.toDF(*DELIVERIES.columns), "deliveries"),
        )

    @classmethod
    def load(cls, store: Store, settings: Settings) -> LastRun:
        """Load the checkpoint, raising if it is missing or any setting other than the run date has changed."""
        record = files.read_json_object(store.spark, _path(store))
        if not record:
            raise IncrementalUpdateError(
                f"{store.root} has no record of a last run; run a refresh, or state the last run"
            )
        saved = record["settings"]
        current = settings.as_record()
        if changed := [
            name
            for name in current
            if name != "run_date" and saved.get(name) != current[name]
        ]:
            raise IncrementalUpdateError(
                f"the shipping table was built with other {' and '.join(changed)}; run a refresh"
            )
        return cls(
            date.fromisoformat(saved["run_date"]), store.read_or_empty(DELIVERIES)
        )

    def save(self, store: Store, settings: Settings) -> None:
        """Persist this checkpoint with the run's settings. Call only after the run's rows have been written."""
        store.replace(DELIVERIES, self.deliveries.hint("rebalance"))
        files.write_text(
            store.spark, _path(store), json.dumps({"settings": settings.as_record()})
        )

    @staticmethod
    def forget(store: Store) -> None:
        """Clear the checkpoint before the table is rebuilt, so that it is never out of sync with the stored rows."""
        if files.read_json_object(store.spark, _path(store)):
            files.write_text(store.spark, _path(store), "{}")

    def missed(self, current_run: LastRun, sources: Sources) -> DataFrame:
        """Return a superset of the log rows this run did not process: new deliveries and rows after its run date."""
        log = sources["tran_log"]
        if self.deliveries is None:
            return log
        # Safe to collect: one name per new file or load date, and Spark already holds the full file listing.
        new_deliveries = [
            row.delivery
            for row in current_run.deliveries.subtract(self.deliveries).collect()
        ]
        if sources.path("tran_log"):
            is_new = col("_metadata.file_path").isin(new_deliveries)
        else:
            is_new_undated = isnull("loaded_at") & lit(None in new_deliveries)
            is_new = (
                in_day_ranges(
                    "loaded_at",
                    [date.fromisoformat(day) for day in new_deliveries if day],
                )
                | is_new_undated
            )
        is_after_run_date = col("start_tran_date") > timestamp_ntz_literal(
            self.run_date
        )
        # Union two scans instead of using OR, so that each predicate can prune files.
        return log.where(is_new & ~is_after_run_date).union(
            log.where(is_after_run_date)
        )


def _path(store: Store) -> str:
    return f"{store.root}/_last_run.json"
