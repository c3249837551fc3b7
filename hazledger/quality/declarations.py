"""Data quality checks for issues in supplier hazard declarations that the reports' merged attributes would hide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, stack

from hazledger.functions.hazards import (
    normalized_class,
    normalized_un_number,
    packing_severity,
    says_yes,
    valid_weight_or_null,
)
from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_skewed
from hazledger.reports.classification import aggregate_item_attributes
from hazledger.sources.schemas import HAZARD_ATTRIBUTES

YES_NO_ATTRIBUTES = ("haz_goods", "battery_or_battery_included", "lithium_battery")


def find_attribute_conflicts(declarations: DataFrame) -> DataFrame:
    """Return one row per item and attribute with conflicting declared values, including the min and max value."""
    stack_args = ", ".join(
        (
            f"'{name}', {name}, double(NULL)"
            if dtype == "string"
            else f"'{name}', string(NULL), {name}"
        )
        for name, dtype in HAZARD_ATTRIBUTES.items()
    )
    unpivoted = declarations.where("sprid IS NOT NULL").selectExpr(
        "sprid",
        f"stack({len(HAZARD_ATTRIBUTES)}, {stack_args}) AS (attribute, text, number)",
    )
    value_ranges = summarize(
        unpivoted.where("text IS NOT NULL OR number IS NOT NULL").distinct(),
        "sprid",
        "attribute",
        value_count="count(*)",
        min_text="min(text)",
        max_text="max(text)",
        min_number="min(number)",
        max_number="max(number)",
    )
    return value_ranges.where("value_count > 1")


def summarize_completeness(declarations: DataFrame) -> DataFrame:
    """Count each supplier's declared products that are missing a UN number, hazard class, packing group or weight."""
    product_flags = summarize(
        declarations.where("prsku IS NOT NULL").withColumn(
            "weight", valid_weight_or_null("haz_mat_weight")
        ),
        "supplierid",
        "prsku",
        has_number="count_if(trim(un_id_number) != '') > 0",
        has_class="count_if(trim(hazard_class) != '') > 0",
        has_group="count_if(trim(packing_group) != '') > 0",
        has_weight="count(weight) > 0",
    )
    return summarize(
        product_flags,
        "supplierid",
        product_count="count(*)",
        no_un_number="count_if(NOT has_number)",
        no_hazard_class="count_if(NOT has_class)",
        no_packing_group="count_if(NOT has_group)",
        no_weight="count_if(NOT has_weight)",
        complete_share="count_if(has_number AND has_class AND has_group AND has_weight) / count(*)",
    )


def profile_un_number_spellings(declarations: DataFrame) -> DataFrame:
    """Profile each raw UN number: its normalized form, usage counts and how many items have it as their merged value."""
    with_un_number = declarations.where("un_id_number IS NOT NULL")
    usage_counts = summarize(
        with_un_number,
        "un_id_number",
        row_count="count(*)",
        item_count="count(DISTINCT sprid)",
    )
    merged_counts = summarize(
        aggregate_item_attributes(with_un_number, "sprid", "un_id_number"),
        "un_id_number",
        wins="count(*)",
    )
    normalized = usage_counts.withColumn(
        "normalized", normalized_un_number("un_id_number")
    )
    return normalized.join(merged_counts, "un_id_number", "left").selectExpr(
        "un_id_number",
        "normalized",
        "CASE WHEN normalized IS NULL THEN 'invalid' WHEN normalized = un_id_number THEN 'valid'"
        " ELSE 'repairable' END AS verdict",
        "row_count",
        "item_count",
        "coalesce(wins, 0) AS winning_items",
    )


def find_undeclared_offers(
    live_products: DataFrame, supplier_links: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Find suppliers that offer a live hazmat product without a declaration, which the supplier report omits."""
    declared_offers = declarations.selectExpr(
        "prsku AS PrSKU", "supplierid AS SupplierID"
    ).distinct()
    hazmat_products = summarize(
        declared_offers, "PrSKU", declaring_suppliers="count(SupplierID)"
    )
    live_hazmat = hazmat_products.join(
        live_products.select("PrSKU").distinct(), "PrSKU", "left_semi"
    )
    offers = summarize(
        supplier_links.where("SupplierID IS NOT NULL"),
        "PrSKU",
        "SupplierID",
        any_active="count_if(IsActive) > 0",
    )
    return join_skewed(
        offers.join(declared_offers, ["PrSKU", "SupplierID"], "left_anti"),
        live_hazmat,
        "PrSKU",
    )


def find_understated_hazards(declarations: DataFrame) -> DataFrame:
    """Find items whose merged attribute is less severe than one of their declarations.

    The merge takes the lexicographic max, so packing group 'III' overrides the more dangerous 'I', and 'no'
    overrides 'Yes'. Returns one row per item and attribute, with the `reported` value and the most `severe` one.
    """
    severities = {name: says_yes(name).cast("int") for name in YES_NO_ATTRIBUTES}
    severities["packing_group"] = packing_severity("packing_group")
    stack_args = [
        arg
        for name, severity in severities.items()
        for arg in (lit(name), name, severity)
    ]
    unpivoted = declarations.select(
        "sprid",
        stack(lit(len(severities)), *stack_args).alias("attribute", "text", "severity"),
    )
    item_severities = summarize(
        unpivoted.dropna(),
        "sprid",
        "attribute",
        merged="max(struct(text, severity))",
        worst="max(struct(severity, text))",
    )
    understated = item_severities.where("worst.severity > merged.severity")
    return understated.selectExpr(
        "sprid", "attribute", "merged.text AS reported", "worst.text AS severe"
    )


def find_hazard_class_outliers(declarations: DataFrame) -> DataFrame:
    """Find items whose declared hazard class differs from the majority class for their UN number.

    A UN number determines the class, so one of the two is likely wrong. Values are normalized first, and
    each item counts once per class. UN numbers with no strict majority class are skipped.
    """
    item_classes = declarations.select(
        "sprid",
        normalized_un_number("un_id_number").alias("un_number"),
        normalized_class("hazard_class").alias("declared_class"),
    )
    item_classes = item_classes.dropna().distinct()
    top_classes = summarize(
        summarize(item_classes, "un_number", "declared_class", votes="count(*)"),
        "un_number",
        usual_class="max_by(declared_class, votes)",
        agreement="max(votes) / sum(votes)",
    )
    return join_skewed(
        item_classes, top_classes.where("agreement > 0.5"), "un_number"
    ).where("declared_class != usual_class")


def find_product_class_mismatches(
    declarations: DataFrame, products: DataFrame
) -> DataFrame:
    """Find catalog products declared under a product class that matches none of their catalog listings.

    The supplier report joins declarations to products regardless of class, which hides declarations that
    may be stale or intended for another product.
    """
    declared_classes = summarize(
        declarations.where("clid IS NOT NULL"),
        "prsku",
        "clid",
        "supplierid",
        declarations="count(*)",
        last_declared="max(loaded_at)",
    )
    catalog_classes = products.selectExpr("prsku", "explode(clids) AS clid").distinct()
    unmatched = join_skewed(
        declared_classes, catalog_classes, ["prsku", "clid"], "left_anti"
    )
    return join_skewed(
        unmatched, products.select("prsku").distinct(), "prsku", "left_semi"
    )
