"""Named queries for the data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazledger.quality import declarations, picks, sources, stock
from hazledger.reports.stock import get_hazmat_bins
from hazledger.reports.suppliers import get_supplier_links
from hazledger.reports.views import Reports
from hazledger.settings import PINNED_SETTINGS, Settings


def source_validation(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Validate every source schema and count the null, blank and padded values in each column."""
    return sources.profile_columns(Reports.of(spark, data).sources)


def repeated_source_keys(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Count duplicate and conflicting keys, which cause join fan-out and inflate report totals."""
    return sources.count_duplicate_keys(Reports.of(spark, data).sources)


def orphan_keys(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Count source rows whose foreign key has no match in the referenced table."""
    return sources.count_orphan_keys(Reports.of(spark, data).sources)


def classification_conflicts(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Find attributes with conflicting values across an item's declarations."""
    return declarations.find_attribute_conflicts(Reports.of(spark, data).declarations)


def classification_completeness(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Count each supplier's declared products that are missing a required attribute."""
    return declarations.summarize_completeness(Reports.of(spark, data).declarations)


def un_number_validation(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Profile raw UN numbers and their normalized forms."""
    return declarations.profile_un_number_spellings(
        Reports.of(spark, data).declarations
    )


def missing_supplier_declarations(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find suppliers that offer a live hazmat product without a declaration for it."""
    reports = Reports.of(spark, data, settings)
    return declarations.find_undeclared_offers(
        reports.live_products, get_supplier_links(reports.sources), reports.declarations
    )


def late_pick_arrivals(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count late-arriving and redelivered picks in the transaction log."""
    reports = Reports.of(spark, data, settings)
    return picks.count_late_arrivals(reports.sources["tran_log"], reports.settings)


def pick_exclusion_reasons(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count all log rows by outcome: reported, or the reason for exclusion."""
    reports = Reports.of(spark, data, settings)
    return picks.count_exclusion_reasons(reports.sources, reports.settings)


def multiplied_picks(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find picks that appear more than once in the shipping report."""
    return picks.find_duplicated_picks(Reports.of(spark, data, settings).shipping)


def shipments_without_attributes(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find shipped items that have sold out, with the attributes missing from the shipment summary."""
    reports = Reports.of(spark, data, settings)
    return picks.find_shipments_without_attributes(
        reports.shipping, reports.stock, reports.declarations
    )


def repeated_prices(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Find duplicate price rows and the surplus units they add to the stock report."""
    reports = Reports.of(spark, data)
    return stock.find_duplicate_prices(
        reports.stock, reports.sources["supplier_stock_product"], reports.declarations
    )


def stock_bin_mismatches(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find stock with no matching bin, and bins whose item has no stock."""
    reports = Reports.of(spark, data, settings)
    return stock.find_bin_mismatches(
        reports.stock, get_hazmat_bins(reports.sources), reports.settings.warehouse_ids
    )


def location_report_overstatement(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Measure how much summing the location report overstates each warehouse's stock."""
    reports = Reports.of(spark, data, settings)
    return stock.measure_location_overstatement(
        reports.stock, reports.product_attributes, reports.locations
    )


def stock_reconciliation(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Reconcile the stock report with the snapshot, showing dropped and double-counted units per warehouse."""
    reports = Reports.of(spark, data)
    return stock.reconcile_snapshot(reports.sources, reports.stock)


def understated_hazards(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Find items whose merged attributes are less severe than one of their declarations."""
    return declarations.find_understated_hazards(Reports.of(spark, data).declarations)


def un_number_class_outliers(spark: SparkSession, data: str | Reports) -> DataFrame:
    """Find items whose hazard class differs from the majority class for their UN number."""
    return declarations.find_hazard_class_outliers(Reports.of(spark, data).declarations)


def declared_product_class_mismatches(
    spark: SparkSession, data: str | Reports
) -> DataFrame:
    """Find products declared under a product class that does not match the catalog."""
    reports = Reports.of(spark, data)
    return declarations.find_product_class_mismatches(
        reports.declarations, reports.sources["product"]
    )


def shipment_summary_overstatement(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Measure how much summing the shipment summary overstates each month's picks."""
    reports = Reports.of(spark, data, settings)
    return picks.measure_summary_overstatement(
        reports.shipping, reports.stocked_attributes
    )


def undocumented_shipments(
    spark: SparkSession, data: str | Reports, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find dangerous goods shipped without a valid UN number, hazard class or weight."""
    reports = Reports.of(spark, data, settings)
    return picks.find_undocumented_shipments(reports.shipping, reports.declarations)


def picks_from_unrecorded_bins(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    **options: int,
) -> DataFrame:
    """Find recent hazmat picks from bins with no record of the item. The `days` option sets the lookback window."""
    reports = Reports.of(spark, data, settings)
    log = reports.sources["tran_log"]
    bins = get_hazmat_bins(reports.sources)
    return picks.find_unrecorded_bins(
        log, bins, reports.declarations, reports.settings, **options
    )
