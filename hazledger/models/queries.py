"""Named queries for the models.

A trained model is saved to `model_dir`, or to a scratch directory by default. With `retrain=False`, the model saved
in `model_dir` is applied to the current data instead, so that scoring can run more often than training.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hazledger.models.class_suggestions import suggest_classes
from hazledger.models.forecast import forecast_picks
from hazledger.models.hazmat_classifier import score_catalog
from hazledger.models.lookalikes import find_lookalike_products
from hazledger.models.seasons import cluster_seasonal_profiles
from hazledger.reports.views import Reports
from hazledger.settings import PINNED_SETTINGS, Settings
from hazledger.sources.scratch import create_scratch_folder


def _resolve_model_dir(
    spark: SparkSession, model_dir: str | None, retrain: bool
) -> str:
    if not (model_dir or retrain):
        raise ValueError(
            "scoring without training needs the model_dir of a saved model"
        )
    return model_dir or f"{create_scratch_folder(spark, 'models')}/model"


def lookalike_unclassified_products(
    spark: SparkSession, data: str | Reports, **options: float
) -> DataFrame:
    """Find unclassified products whose names closely match a classified product's. Option: min_similarity."""
    sources = Reports.of(spark, data).sources
    return find_lookalike_products(
        sources["product"], sources["hazmat_classification"], **options
    )


def hazmat_product_classifier(
    spark: SparkSession,
    data: str | Reports,
    model_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict each catalog product's probability of being hazmat. Options: model_dir, retrain."""
    reports = Reports.of(spark, data)
    model_path = _resolve_model_dir(spark, model_dir, retrain)
    return score_catalog(
        reports.sources["product"], reports.declarations, model_path, retrain
    )


def hazard_class_suggestions(
    spark: SparkSession,
    data: str | Reports,
    model_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Return the predicted and declared hazard class of each declared product. Options: model_dir, retrain."""
    return suggest_classes(
        Reports.of(spark, data).declarations,
        _resolve_model_dir(spark, model_dir, retrain),
        retrain,
    )


def warehouse_pick_forecast(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    days_back: int = 28,
) -> DataFrame:
    """Forecast four weeks of daily picks per warehouse from `days_back` days before the run date (0: no backtest)."""
    reports = Reports.of(spark, data, settings)
    return forecast_picks(
        reports.shipping, reports.settings.run_date - timedelta(days_back)
    )


def item_season_clusters(
    spark: SparkSession,
    data: str | Reports,
    settings: Settings = PINNED_SETTINGS,
    **options: int,
) -> DataFrame:
    """Cluster hazmat items by their seasonal picking pattern. Options: min_picks, clusters, starts."""
    return cluster_seasonal_profiles(
        Reports.of(spark, data, settings).shipping, **options
    )
