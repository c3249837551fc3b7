"""Feature extraction and the train/holdout split for the product models."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, stack

TERM_HASH_RANGE = 2**18
FEATURE_COUNT = 2**15


def extract_product_terms(df: DataFrame, **fields: Column) -> DataFrame:
    """Return one row per non-null `prsku`, with `terms` collected from the array `fields` and a `held_out` flag.

    Terms are hashed into a fixed range before aggregation, which bounds the array size regardless of how many
    rows a product has. Products whose SKU ends in 0 or 5 are held out for model evaluation.
    """
    stack_args = (
        arg
        for name, values in fields.items()
        for arg in (lit(name), values.cast("array<string>"))
    )
    stacked = df.where("prsku IS NOT NULL").select(
        "prsku", stack(lit(len(fields)), *stack_args).alias("field", "list")
    )
    values = stacked.selectExpr("prsku", "field", "explode_outer(list) AS value")
    terms = values.selectExpr(
        "prsku",
        f"if(value IS NULL, NULL, pmod(hash(field, value), {TERM_HASH_RANGE})) AS term",
    )
    product_terms = terms.groupBy("prsku").agg(collect_set("term").alias("terms"))
    return product_terms.selectExpr("*", "right(prsku, 1) IN ('0', '5') AS held_out")


def build_term_vectorizer() -> HashingTF:
    """Build the pipeline stage that vectorizes `terms` into `features`."""
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
