"""Data quality checks that trace transaction log rows through to the shipping reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from hazledger.functions.dates import between_midnights, month_start, seconds_between
from hazledger.functions.hazards import (
    normalized_class,
    normalized_un_number,
    says_yes,
    valid_weight_or_null,
)
from hazledger.operators.broadcast import can_broadcast_all
from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_null_safe, join_skewed
from hazledger.reports.classification import (
    get_hazmat_items,
    aggregate_item_attributes,
    only_hazmat,
    tag_hazmat,
    with_item_attributes,
    prune_non_hazmat,
)
from hazledger.reports.shipping import (
    PICK_COLUMNS,
    SHIPPING_SOURCES,
    in_window,
    is_live_order,
    is_pick,
    get_warehouse_labels,
)
from hazledger.settings import Settings
from hazledger.sources.extracts import Sources
from hazledger.sources.schemas import MOVEMENT_COLUMNS


def count_late_arrivals(log: DataFrame, settings: Settings) -> DataFrame:
    """Count picks loaded after their transaction date or more than once, per warehouse and month."""
    picks = summarize(
        log.where(is_pick(settings)).where("start_tran_date IS NOT NULL"),
        *MOVEMENT_COLUMNS,
        deliveries="count(*)",
        arrival="min(loaded_at)",
    )
    return summarize(
        picks.withColumn(
            "delay", seconds_between(col("start_tran_date"), col("arrival"))
        ),
        "wh_id",
        month_start("start_tran_date").alias("tran_month"),
        picks="count(*)",
        redelivered_picks="count_if(deliveries > 1)",
        late_picks="count_if(date(arrival) > date(start_tran_date))",
        max_delay_seconds="bigint(floor(max(delay)))",
    )


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _aggregate_excluded_rows(rows: DataFrame) -> DataFrame:
    """Pre-aggregate before a join, nulling the keys of `early` exclusions so they collapse to a few rows per warehouse."""
    key_columns = ("item_number", "location_id", "order_number")
    masked_keys = (
        expr(f"if(early IS NULL, {name}, NULL) AS {name}") for name in key_columns
    )
    return summarize(
        rows,
        "wh_id",
        "early",
        *masked_keys,
        log_rows="sum(log_rows)",
        units="sum(units)",
    )


def count_exclusion_reasons(sources: Sources, settings: Settings) -> DataFrame:
    """Count all log rows by warehouse and outcome: 'reported', or the first rule that excludes the row."""
    sources.check(SHIPPING_SOURCES)
    early_reason = when(_is_not_true(is_pick(settings)), "not_pick").when(
        _is_not_true(in_window(settings)), "out_of_range"
    )
    rows = sources["tran_log"].withColumns({"early": early_reason, "log_rows": lit(1)})
    rows = rows.withColumnsRenamed(
        {"control_number": "order_number", "tran_qty": "units"}
    )
    declarations = sources["hazmat_classification"]
    if not can_broadcast_all(get_hazmat_items(declarations)):
        rows = _aggregate_excluded_rows(rows)
    exclusion_reason = coalesce("early", when(isnull("hazmat_sprid"), "not_hazmat"))
    rows = _aggregate_excluded_rows(
        tag_hazmat(rows, declarations, "item_number").withColumn(
            "early", exclusion_reason
        )
    )

    bins = (
        sources["bin_location"]
        .selectExpr("wh_id", "location_id", "true AS known_bin")
        .distinct()
    )
    orders = sources["wms_order"].withColumn("live", is_live_order(settings))
    warehouses = (
        get_warehouse_labels(sources)
        .selectExpr("wh_id", "true AS known_warehouse")
        .distinct()
    )

    rows = join_skewed(rows, bins, ["wh_id", "location_id"], "left")
    rows = join_skewed(
        rows,
        summarize(orders, "order_number", live="count_if(live) > 0"),
        "order_number",
        "left",
    )
    rows = join_skewed(rows, warehouses, "wh_id", "left")
    outcome_sql = """CASE
        WHEN early IS NOT NULL THEN early
        WHEN known_bin IS NULL THEN 'unknown_bin'
        WHEN live IS NULL THEN 'unknown_order'
        WHEN NOT live THEN 'not_live_order'
        WHEN known_warehouse IS NULL THEN 'unknown_warehouse'
        ELSE 'reported'
    END"""
    return summarize(
        rows,
        "wh_id",
        expr(outcome_sql).alias("outcome"),
        log_rows="sum(log_rows)",
        units="sum(units)",
    )


def find_duplicated_picks(shipping: DataFrame) -> DataFrame:
    """Find picks duplicated in the shipping report, with distinct counts of the varying columns and the surplus units."""
    # Duplicates are rare, so filter to them first and compute the three expensive distinct counts on that subset only.
    duplicate_keys = (
        summarize(shipping, *PICK_COLUMNS, listings="count(*)")
        .where("listings > 1")
        .select(*PICK_COLUMNS)
    )
    return summarize(
        join_null_safe(shipping, duplicate_keys, PICK_COLUMNS, "left_semi"),
        *PICK_COLUMNS,
        report_rows="count(*)",
        indicator_count="count(DISTINCT struct(item_hu_indicator))",
        order_versions="count(DISTINCT struct(order_id, store_order_number))",
        label_count="count(DISTINCT struct(Warehouse))",
        surplus_units="tran_qty * (count(*) - 1)",
    )


def find_shipments_without_attributes(
    shipping: DataFrame, stock: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Find sold-out items, whose attributes are null in the shipment summary, and look them up in the declarations."""
    stocked_items = stock.selectExpr("SprID AS item_number").distinct()
    sold_out_items = summarize(
        join_skewed(shipping, stocked_items, "item_number", "left_anti"),
        "item_number",
        pick_rows="count(*)",
        order_count="count(DISTINCT order_number)",
        units="sum(tran_qty)",
        last_pick="max(start_tran_date)",
    )
    return with_item_attributes(
        sold_out_items,
        declarations,
        "item_number",
        "un_id_number",
        "hazard_class",
        "packing_group",
    )


def measure_summary_overstatement(
    shipping: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Compare monthly picked units with the sums of the shipment summary's `tran_qty` and `Total_hazmat`.

    The summary fans out each pick to one row per matching row in `attributes` and repeats the order total on
    every row. Its sums are derived from those row counts without materializing the summary.
    """
    variant_counts = summarize(
        attributes, col("SprID").alias("item_number"), variants="count(*)"
    )
    monthly_orders = summarize(
        join_skewed(shipping, variant_counts, "item_number", "left").fillna(
            1, "variants"
        ),
        "order_number",
        "tran_date",
        pick_rows="count(*)",
        units="sum(tran_qty)",
        summary_rows="sum(variants)",
        summary_units="sum(variants * tran_qty)",
    )
    # The input is pre-aggregated, so each order's window partition has only one row per month.
    with_totals = monthly_orders.selectExpr(
        "*", "sum(units) OVER (PARTITION BY order_number) AS order_total"
    )
    return summarize(
        with_totals,
        "tran_date",
        **{
            name: f"sum({name})"
            for name in ("pick_rows", "units", "summary_rows", "summary_units")
        },
        summed_order_totals="sum(CAST(order_total AS decimal(19,0)) * summary_rows)",
    )


def find_undocumented_shipments(
    shipping: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Find shipped items declared dangerous that lack the UN number, hazard class or weight needed for shipping papers.

    A value counts as present if any declaration has it in a form that can be normalized. Order and unit counts
    use deduplicated picks and help prioritize which suppliers to contact.
    """
    flag_columns = {
        "dangerous": says_yes("haz_goods"),
        "has_number": normalized_un_number("un_id_number").isNotNull(),
        "has_class": normalized_class("hazard_class").isNotNull(),
        "has_weight": valid_weight_or_null("haz_mat_weight").isNotNull(),
    }
    item_flags = aggregate_item_attributes(
        declarations.withColumns(flag_columns), "item_number", *flag_columns
    )
    incomplete_items = item_flags.where(
        "dangerous AND NOT (has_number AND has_class AND has_weight)"
    ).selectExpr(
        "item_number",
        "NOT has_number AS no_un_number",
        "NOT has_class AS no_hazard_class",
        "NOT has_weight AS no_weight",
    )
    return summarize(
        join_skewed(
            shipping.where("tran_qty > 0").select(*PICK_COLUMNS),
            incomplete_items,
            "item_number",
        ).distinct(),
        *incomplete_items.columns,
        order_count="count(DISTINCT order_number)",
        units="sum(tran_qty)",
        last_pick="max(start_tran_date)",
    )


def find_unrecorded_bins(
    log: DataFrame,
    bins: DataFrame,
    declarations: DataFrame,
    settings: Settings,
    days: int = 90,
) -> DataFrame:
    """Find bins with a hazmat pick in the last `days` days but no record of that item in the bin system.

    Unless such a bin has since been emptied, it holds hazmat that the location report and the storage rules miss.
    `bins` must contain the distinct bins of hazmat items in all warehouses. Redelivered picks are deduplicated.
    """
    is_recent = between_midnights(
        "start_tran_date", settings.run_date - timedelta(days), settings.run_date
    )
    picks = (
        log.where(is_pick(settings) & is_recent)
        .dropna(subset=["wh_id", "location_id"])
        .select(*MOVEMENT_COLUMNS)
    )
    picked_bins = summarize(
        prune_non_hazmat(picks, declarations, "item_number").distinct(),
        "wh_id",
        "location_id",
        col("item_number").alias("sprid"),
        picks="count(*)",
        units="sum(tran_qty)",
        last_pick="max(start_tran_date)",
    )
    return only_hazmat(picked_bins, declarations, "sprid").join(
        bins, ["wh_id", "location_id", "sprid"], "left_anti"
    )
