"""Cluster cost centers by their seasonal spending patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.scale.scratch import checkpoint


def build_seasonal_profiles(costs: DataFrame, min_postings: int = 24) -> DataFrame:
    """Return the ``shares`` of postings per calendar month for cost centers with at least ``min_postings`` dated postings."""
    months = costs.select("costcenterid", F.month("date").alias("month")).dropna()
    shares = F.array(
        *(F.count_if(F.col("month") == month) / F.count("*") for month in range(1, 13))
    )
    profiles = months.groupBy("costcenterid").agg(
        F.count("*").alias("postings"), shares.alias("shares")
    )
    return profiles.where(F.col("postings") >= min_postings)


def cluster_by_seasonality(
    costs: DataFrame, num_clusters: int = 4, min_postings: int = 24, num_runs: int = 3
) -> DataFrame:
    """Run k-means on the seasonal profiles and return each cost center's ``cluster`` and ``distance`` to its centroid.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` fits is kept. The number of
    clusters is capped at the number of distinct profiles.
    """
    profiles = checkpoint(build_seasonal_profiles(costs, min_postings))
    num_clusters = profiles.select("shares").distinct().limit(num_clusters).count()
    if num_clusters > 1:
        features = profiles.withColumn("features", array_to_vector(F.col("shares")))
        models = (
            KMeans(k=num_clusters, seed=seed, initSteps=5, maxIter=100, tol=1e-5).fit(
                features
            )
            for seed in range(num_runs)
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features)
    else:
        assignments = profiles.withColumn("prediction", F.lit(0))
    mean = F.array(*(F.avg(F.col("shares")[index]) for index in range(12))).alias(
        "mean"
    )
    centroids = assignments.groupBy("prediction").agg(mean)
    squared_distance = sum(
        (F.col("shares")[index] - F.col("mean")[index]) ** 2 for index in range(12)
    )
    return assignments.join(F.broadcast(centroids), "prediction").select(
        "costcenterid",
        "postings",
        F.col("prediction").cast("long").alias("cluster"),
        F.sqrt(squared_distance).alias("distance"),
    )
