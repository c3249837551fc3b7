"""Cluster hazmat items by their seasonal picking pattern, to plan storage space."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazledger.operators.grouping import summarize
from hazledger.session import SparkThreadPool
from hazledger.sources.scratch import materialize


def build_seasonal_profiles(shipping: DataFrame, min_picks: int) -> DataFrame:
    """Return the share of picks per month (January first, years pooled) for items with at least `min_picks` picks."""
    shares_sql = ", ".join(
        f"count_if(month = {month}) / count(*)" for month in range(1, 13)
    )
    picks = shipping.selectExpr("item_number", "month(start_date) AS month")
    profiles = summarize(
        picks, "item_number", pick_rows="count(*)", profile=f"array({shares_sql})"
    )
    return profiles.where(f"pick_rows >= {min_picks}")


def cluster_seasonal_profiles(
    shipping: DataFrame, min_picks: int = 24, clusters: int = 4, starts: int = 3
) -> DataFrame:
    """Cluster the profiles with k-means, keeping the lowest-cost seeded run, as one run can converge on outliers."""
    profiles = materialize(build_seasonal_profiles(shipping, min_picks), "profiles")
    (has_variation,) = profiles.selectExpr("min(profile) != max(profile)").first()
    if not has_variation:
        return profiles.selectExpr("*", "0 AS cluster")
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    estimators = [
        KMeans(predictionCol="cluster", k=clusters, maxIter=40, tol=0.001, seed=seed)
        for seed in range(starts)
    ]
    with SparkThreadPool(shipping.sparkSession, starts) as pool:
        models = list(
            pool.map(lambda estimator: estimator.fit(features_df), estimators)
        )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
