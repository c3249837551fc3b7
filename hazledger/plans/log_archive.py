"""Deduplicated archive of the movement log, partitioned by month so that reports scan only the months they need."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hazledger.functions.dates import month_start
from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_null_safe
from hazledger.settings import Settings, list_months_between
from hazledger.sources.schemas import MOVEMENT_COLUMNS, SOURCE_COLUMNS
from hazledger.sources.store import Partitioning, Store, Table

ARCHIVE = Table(
    "tran_log",
    SOURCE_COLUMNS["tran_log"],
    Partitioning.monthly("start_tran_date", column="tran_month"),
)
QUARANTINE = Table("tran_log_undated", SOURCE_COLUMNS["tran_log"])


def deduplicate_movements(log: DataFrame) -> DataFrame:
    """Deduplicate movements, keeping the earliest `loaded_at`. Rows that share only an ID are not duplicates."""
    return summarize(log, *MOVEMENT_COLUMNS, loaded_at="min(loaded_at)")


def archive_log(store: Store, delivery: DataFrame) -> None:
    """Merge log rows into their monthly partitions. Rows with a null `start_tran_date` are quarantined."""
    dated = delivery.where("start_tran_date IS NOT NULL")
    undated = delivery.where("start_tran_date IS NULL")
    store.require_whole(ARCHIVE)
    store.create(ARCHIVE)
    store.create(QUARANTINE)
    months = store.partitions(ARCHIVE, dated)
    store.replace_partitions(
        ARCHIVE,
        deduplicate_movements(store.read(ARCHIVE, months).unionByName(dated)),
        months,
    )
    store.replace(
        QUARANTINE, deduplicate_movements(store.read(QUARANTINE).unionByName(undated))
    )


def read_archive_window(store: Store, settings: Settings) -> DataFrame:
    """Read the archive partitions that overlap the shipping window, for use in place of the raw log."""
    return store.read(
        ARCHIVE, list_months_between(settings.first_date, settings.run_date)
    )


def reconcile_archive(store: Store, delivery: DataFrame) -> DataFrame:
    """Compare received and stored row counts for each month in a delivery. The null month covers quarantined rows."""
    month = month_start("start_tran_date").alias("tran_month")
    stored = summarize(
        store.read(ARCHIVE).unionByName(store.read(QUARANTINE)),
        month,
        rows_stored="count(*)",
        units="sum(tran_qty)",
        last_arrival="max(loaded_at)",
    )
    return join_null_safe(
        summarize(delivery, month, rows_received="count(*)"),
        stored,
        "tran_month",
        "left",
    )
