"""Sessionize picks into waves of continuous picking using fixed time slots.

A session window would shuffle all of a warehouse's picks to one task and require a watermark that drops late
data. Instead, picks are pre-aggregated into slots no longer than the session gap, so a slot never spans two
waves. Slots are then merged into waves; the slot count per warehouse is bounded by the time range, not by volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, lag

from hazledger.functions.dates import seconds_between, slot_start
from hazledger.operators.grouping import summarize
from hazledger.sources.store import Partitioning, Table


def define_slot_table(gap_minutes: int) -> Table:
    """Define the slot table. Each gap needs its own table because slots are too coarse to reuse for a shorter gap."""
    if gap_minutes < 1:
        raise ValueError(f"gap_minutes must be at least 1, got {gap_minutes}")
    timestamp_columns = dict.fromkeys(
        ("slot_start", "first_pick", "last_pick"), "timestamp_ntz"
    )
    return Table(
        f"pick_slots_{gap_minutes}_minutes",
        {"wh_id": "string", **timestamp_columns, "picks": "bigint", "units": "bigint"},
        Partitioning.monthly("slot_start"),
        key=("wh_id", "slot_start"),
    )


def count_slots(picks: DataFrame, gap_minutes: int) -> DataFrame:
    """Compute the first and last pick time, pick count and total units per warehouse and slot."""
    return summarize(
        picks,
        "wh_id",
        slot_start("start_tran_date", gap_minutes).alias("slot_start"),
        first_pick="min(start_tran_date)",
        last_pick="max(start_tran_date)",
        picks="count(*)",
        units="sum(tran_qty)",
    )


def merge_slots_into_waves(slots_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge slots into one row per wave. A gap of more than `gap_minutes` between picks starts a new wave."""
    warehouse_window = Window.partitionBy("wh_id").orderBy("slot_start")
    gap_seconds = seconds_between(
        lag("last_pick").over(warehouse_window), col("first_pick")
    )
    flagged_df = slots_df.withColumn("after_break", gap_seconds > gap_minutes * 60)
    return summarize(
        flagged_df.withColumn("wave", count_if("after_break").over(warehouse_window)),
        "wh_id",
        "wave",
        wave_start="min(first_pick)",
        wave_end="max(last_pick)",
        picks="sum(picks)",
        units="sum(units)",
    ).drop("wave")
