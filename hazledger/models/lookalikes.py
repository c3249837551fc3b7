"""Find likely undeclared dangerous goods by fuzzy matching unclassified product names against classified ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hazledger.functions.text import words
from hazledger.operators.grouping import summarize
from hazledger.operators.similarity import find_similar_sets
from hazledger.reports.classification import with_classified_flag


def find_lookalike_products(
    products: DataFrame, declarations: DataFrame, min_similarity: float = 0.75
) -> DataFrame:
    """Return the (unclassified, classified) product pairs whose name token similarity is at least `min_similarity`."""
    product_names = summarize(
        products.where("prsku IS NOT NULL"), "prsku", name="max(prname)"
    )
    tokenized = with_classified_flag(product_names, declarations, "prsku").withColumn(
        "tokens", words("name")
    )
    token_sets = tokenized.selectExpr(
        "prsku AS id", "tokens", "NOT classified AS on_left"
    )
    return find_similar_sets(token_sets, min_similarity).toDF(
        "prsku", "classified_sku", "similarity"
    )
