"""Suggest a hazard class for products whose declared class is missing or questionable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, lit

from hazledger.functions.hazards import valid_class_or_null
from hazledger.functions.text import words
from hazledger.models.features import extract_product_terms, build_term_vectorizer
from hazledger.sources.scratch import materialize

SUGGESTION_COLUMNS = ("prsku", "declared_class", "held_out", "suggested_class")


def extract_product_features(declarations: DataFrame) -> DataFrame:
    """Return each declared product's `declared_class` and the terms from its names and product classes."""
    descriptions = declarations.select(
        "prsku", "prname", "clid", "clinternalref"
    ).distinct()
    terms = extract_product_terms(
        descriptions,
        word=words("prname"),
        product_class=array("clid"),
        class_word=words("clinternalref"),
    )
    declared_class = F.max(valid_class_or_null(col("hazard_class"))).alias(
        "declared_class"
    )
    return terms.join(declarations.groupBy("prsku").agg(declared_class), "prsku")


def train(training_df: DataFrame, classes: Sequence[str], model_dir: str) -> None:
    """Fit a naive Bayes model, which trains in a single pass, and save it to a new directory."""
    labelled = training_df.withColumn(
        "label", array_position(lit(list(classes)), col("declared_class")) - 1.0
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="suggested_class", labels=list(classes)
    )
    Pipeline(
        stages=[build_term_vectorizer(), NaiveBayes(smoothing=0.1), label_decoder]
    ).fit(labelled).save(model_dir)


def predict_classes(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Add a `suggested_class` column predicted by the saved model."""
    return (
        PipelineModel.load(model_dir)
        .transform(features_df)
        .select(*features_df.columns, "suggested_class")
    )


def suggest_classes(
    declarations: DataFrame, model_dir: str, retrain: bool = True
) -> DataFrame:
    """Train on labelled products outside the holdout set, then suggest a class for every product.

    Suggestions are null if there is no training data. With `retrain=False`, use the model saved in `model_dir`.
    """
    features_df = extract_product_features(declarations)
    if retrain:
        features_df = materialize(features_df, "examples")
        training_df = features_df.where("NOT held_out AND declared_class IS NOT NULL")
        # Safe to collect: there are at most 99 valid classes.
        classes = sorted(
            row[0] for row in training_df.select("declared_class").distinct().collect()
        )
        if not classes:
            return features_df.selectExpr(
                "*", "string(NULL) AS suggested_class"
            ).select(*SUGGESTION_COLUMNS)
        train(training_df, classes, model_dir)
    return predict_classes(features_df, model_dir).select(*SUGGESTION_COLUMNS)
