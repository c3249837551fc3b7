"""Score products by their resemblance to declared hazmat products, to flag likely undeclared ones for review."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazledger.functions.text import words
from hazledger.models.features import extract_product_terms, build_term_vectorizer
from hazledger.reports.classification import with_classified_flag
from hazledger.sources.scratch import materialize

SCORE_COLUMNS = ("prsku", "classified", "held_out", "score")


def extract_product_features(products: DataFrame) -> DataFrame:
    """Return each catalog product's terms: its name tokens and product classes."""
    return extract_product_terms(
        products, word=words("prname"), product_class=col("clids")
    )


def train(training_df: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression of `classified` on `terms`, and save it to a new directory.

    Features are not standardized, so regularization penalizes rare words the most. This keeps the model from
    overfitting to brand names, which would hide the undeclared products it is meant to find.
    """
    regression = LogisticRegression(
        maxIter=20, regParam=0.001, standardization=False, family="binomial"
    )
    labelled = training_df.selectExpr("terms", "double(classified) AS label")
    Pipeline(stages=[build_term_vectorizer(), regression]).fit(labelled).save(model_dir)


def score(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's `score`, from 0 to 1, rounded to remove floating-point noise from summation order."""
    scored = PipelineModel.load(model_dir).transform(features_df)
    return scored.select(
        *features_df.columns,
        F.round(vector_to_array("probability")[1], 6).alias("score"),
    )


def score_catalog(
    products: DataFrame, declarations: DataFrame, model_dir: str, retrain: bool = True
) -> DataFrame:
    """Train on products outside the holdout set, then score every product.

    Scores are 0.5 if there is no training data. With `retrain=False`, use the model saved in `model_dir`.
    """
    features_df = with_classified_flag(
        extract_product_features(products), declarations, "prsku"
    )
    if retrain:
        features_df = materialize(features_df, "examples")
        training_df = features_df.where("NOT held_out")
        if training_df.isEmpty():
            return features_df.withColumn("score", lit(0.5)).select(*SCORE_COLUMNS)
        train(training_df, model_dir)
    return score(features_df, model_dir).select(*SCORE_COLUMNS)
