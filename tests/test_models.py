"""Tests for model accuracy on holdout data and for leakage of holdout data into training."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from hazledger import Reports
from hazledger.models import hazmat_classifier, queries
from hazledger.models.class_suggestions import suggest_classes
from hazledger.models.forecast import forecast_picks, forecast_network_picks
from hazledger.models.hazmat_classifier import score_catalog
from hazledger.models.seasons import cluster_seasonal_profiles
from hazledger.settings import PINNED_SETTINGS
from hazledger.sources.scratch import materialize
from tests.builders import make_reports
from tests.comparison import assert_rows_equal

HOLDOUT_CONDITION = "right(prsku, 1) IN ('0', '5')"
FEBRUARY = date(2024, 2, 1)


@pytest.fixture(scope="module")
def large(spark, large_sample_dir):
    return Reports.from_folder(spark, large_sample_dir, PINNED_SETTINGS)


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    return Reports.from_folder(spark, messy_dir, PINNED_SETTINGS)


@pytest.fixture(scope="module")
def shipping(large):
    return materialize(large.shipping, "shipping")


def test_classifier_holdout_auc_exceeds_threshold(large, tmp_path):
    holdout_rows = (
        score_catalog(large.sources["product"], large.declarations, f"{tmp_path}/model")
        .where("held_out")
        .collect()
    )
    negative_scores = sorted(row.score for row in holdout_rows if not row.classified)
    doubled_ranks = [
        bisect_left(negative_scores, row.score)
        + bisect_right(negative_scores, row.score)
        for row in holdout_rows
        if row.classified
    ]
    assert fmean(doubled_ranks) / (2 * len(negative_scores)) > 0.85


def test_classifier_ignores_holdout_labels_and_saved_model_reproduces_scores(
    messy, tmp_path
):
    products_df = messy.sources["product"]
    scores = (
        score_catalog(products_df, messy.declarations, f"{tmp_path}/all")
        .select("prsku", "score")
        .collect()
    )
    assert_rows_equal(
        [row[:1] for row in scores], products_df.select("prsku").dropna().distinct()
    )
    assert all(0 <= row.score <= 1 for row in scores)

    retrained_df = score_catalog(
        products_df,
        messy.declarations.where(f"NOT {HOLDOUT_CONDITION}"),
        f"{tmp_path}/fewer",
    )
    assert_rows_equal(retrained_df.select("prsku", "score"), scores)
    rescored_df = hazmat_classifier.score(
        hazmat_classifier.extract_product_features(products_df), f"{tmp_path}/all"
    )
    assert_rows_equal(rescored_df.select("prsku", "score"), scores)


@pytest.mark.parametrize(("sku", "score"), [("P1", 1.0), ("P2", 0.0), ("P5", 0.5)])
def test_classifier_handles_single_label_or_empty_training_set(
    spark, tmp_path, sku, score
):
    reports = make_reports(
        spark, product=[{"prsku": sku, "prname": None, "clids": None}]
    )
    assert_rows_equal(
        score_catalog(
            reports.sources["product"], reports.declarations, f"{tmp_path}/m"
        ).select("score"),
        [(score,)],
    )


@pytest.mark.parametrize(
    "query", [queries.hazmat_product_classifier, queries.hazard_class_suggestions]
)
def test_saved_model_is_applied_without_retraining(spark, messy, tmp_path, query):
    expected = query(spark, messy, model_dir=f"{tmp_path}/model").collect()
    assert_rows_equal(
        query(spark, messy, model_dir=f"{tmp_path}/model", retrain=False), expected
    )
    with pytest.raises(ValueError, match="model_dir"):
        query(spark, messy, retrain=False)


def test_suggestions_beat_majority_class_baseline_on_holdout(large, tmp_path):
    rows = (
        suggest_classes(large.declarations, f"{tmp_path}/model")
        .where("declared_class IS NOT NULL")
        .collect()
    )
    majority_class = Counter(
        row.declared_class for row in rows if not row.held_out
    ).most_common(1)[0][0]
    accuracy_gains = [
        (row.declared_class == row.suggested_class)
        - (row.declared_class == majority_class)
        for row in rows
        if row.held_out
    ]
    assert fmean(accuracy_gains) > 0.4


def test_suggestions_use_training_classes_and_ignore_holdout_labels(messy, tmp_path):
    rows = suggest_classes(messy.declarations, f"{tmp_path}/all").collect()
    classes_by_sku = {}
    for sku, hazard_class in (
        messy.declarations.select("prsku", "hazard_class")
        .dropna(subset="prsku")
        .collect()
    ):
        classes_by_sku.setdefault(sku, set()).update(
            {hazard_class} & {"1.4", "2.1", "3", "4.2", "5.1", "8", "9"}
        )
    expected = [
        (sku, max(classes, default=None), sku.endswith(("0", "5")))
        for sku, classes in classes_by_sku.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert {row.suggested_class for row in rows} <= {
        row.declared_class for row in rows if not row.held_out
    } - {None}

    relabelled_df = messy.declarations.withColumn(
        "hazard_class", expr(f"if({HOLDOUT_CONDITION}, '7', hazard_class)")
    )
    retrained_df = suggest_classes(relabelled_df, f"{tmp_path}/other").select(
        "prsku", "suggested_class"
    )
    assert_rows_equal(retrained_df, [(row.prsku, row.suggested_class) for row in rows])


@pytest.mark.parametrize(("declared", "suggested"), [("3", "3"), ("Class 3", None)])
def test_suggestions_handle_single_class_or_empty_training_set(
    spark, tmp_path, declared, suggested
):
    featureless_row = {
        "prsku": "P2",
        "hazard_class": None,
        "prname": None,
        "clid": None,
        "clinternalref": None,
    }
    declarations_df = make_reports(
        spark, hazmat_classification=[{"hazard_class": declared}, featureless_row]
    ).declarations
    assert_rows_equal(
        suggest_classes(declarations_df, f"{tmp_path}/m").select("suggested_class"),
        [(suggested,)] * 2,
    )


@pytest.mark.parametrize(
    "start", [FEBRUARY, date(2023, 11, 6), date(2023, 8, 20), date(2022, 8, 1)]
)
def test_forecast_beats_seasonal_naive_baseline(shipping, start):
    rows = forecast_picks(shipping, start).collect()
    absolute_error = sum(abs(row.forecast_picks - row.actual_picks) for row in rows)
    assert absolute_error < 0.9 * sum(
        abs(row.baseline_picks - row.actual_picks) for row in rows
    )
    assert sum(row.forecast_picks for row in rows) == pytest.approx(
        sum(row.actual_picks for row in rows), rel=0.2
    )


def test_forecast_reports_actuals_and_baseline_without_leaking_future_picks(messy):
    start = date(2024, 1, 5)
    pick_counts = Counter(
        map(tuple, messy.shipping.select("Warehouse", "start_date").collect())
    )
    expected = [
        (
            warehouse,
            start + timedelta(day_offset),
            pick_counts[warehouse, start + timedelta(day_offset)],
            pick_counts[warehouse, start + timedelta(day_offset % 7 - 7)],
        )
        for warehouse in {warehouse for warehouse, day in pick_counts if day < start}
        for day_offset in range(28)
    ]
    forecast_df = forecast_picks(messy.shipping, start)
    assert_rows_equal(forecast_df.drop("forecast_picks"), expected)
    history_only_forecast_df = forecast_picks(
        messy.shipping.where(col("start_date") < start), start
    )
    assert_rows_equal(
        history_only_forecast_df.drop("actual_picks"), forecast_df.drop("actual_picks")
    )


def test_network_forecast_captures_growth_and_weekly_and_yearly_seasonality():
    def simulate_picks(day_offset):
        seasonal_factor = 3 if 0 <= day_offset % 364 < 70 else 1
        return (
            0
            if (FEBRUARY + timedelta(day_offset)).weekday() == 6
            else seasonal_factor * (20 if day_offset >= -364 else 10)
        )

    history = {
        FEBRUARY + timedelta(day_offset): simulate_picks(day_offset)
        for day_offset in range(-728, 0)
        if simulate_picks(day_offset)
    }
    assert forecast_network_picks(history, FEBRUARY, 28)[14:] == pytest.approx(
        [2 * simulate_picks(day_offset) for day_offset in range(14, 28)]
    )


def test_seasonal_clusters_are_compact_and_converged(shipping):
    item_month_counts = Counter(
        (item, day.month)
        for item, day in shipping.select("item_number", "start_date").collect()
    )
    counts_by_item = {
        item: [item_month_counts[item, month] for month in range(1, 13)]
        for item, _ in item_month_counts
    }
    rows = cluster_seasonal_profiles(shipping).collect()
    expected = [
        (item, sum(counts), [n / sum(counts) for n in counts])
        for item, counts in counts_by_item.items()
        if sum(counts) >= 24
    ]
    assert_rows_equal([row[:3] for row in rows], expected)

    profiles = np.array([row.profile for row in rows])
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_single_profile_forms_one_cluster(spark):
    assert_rows_equal(
        cluster_seasonal_profiles(make_reports(spark).shipping, min_picks=1),
        [(1, 1, [0.0] * 10 + [1.0, 0.0], 0)],
    )
