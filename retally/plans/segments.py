"""User segmentation by rating behavior."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.scratch import materialize

HIGH_RATING_THRESHOLD = 4


def build_user_features(valid_df: DataFrame) -> DataFrame:
    """Compute each user's action count and the fractions of actions that are deletes and high ratings."""
    action_count = F.count("*")
    return valid_df.groupBy("user_id").agg(
        action_count.alias("actions"),
        (F.count_if(F.col("points").isNull()) / action_count).alias("delete_share"),
        (F.count_if(F.col("points") >= HIGH_RATING_THRESHOLD) / action_count).alias(
            "high_share"
        ),
    )


def segment_users(features_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each user a ``segment`` by k-means clustering on the standardized features."""
    features_df = materialize(features_df)
    scaled_cols = _standardize_features(
        features_df, [F.log("actions"), F.col("delete_share"), F.col("high_share")]
    )
    # Many users have identical features, so train on distinct points weighted by count.
    points_df = materialize(
        features_df.groupBy(F.array(*scaled_cols).alias("point")).count()
    )
    centroids = _fit_centroids(points_df, num_segments)

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (feature - coord) * (feature - coord)
            for feature, coord in zip(scaled_cols, centroid)
        )

    distances = F.array(*[squared_distance(centroid) for centroid in centroids])
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return features_df.withColumn("segment", nearest_index.cast("int"))


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    stats = df.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]


def _fit_centroids(points_df: DataFrame, num_segments: int) -> list[list[float]]:
    sample_points = [row.point for row in points_df.take(num_segments + 1)]
    if len(sample_points) <= num_segments:
        return sorted(sample_points) or [[0.0]]
    vectors_df = points_df.select(array_to_vector("point").alias("features"), "count")
    model = KMeans(
        k=num_segments, weightCol="count", maxIter=50, tol=0.005, seed=0
    ).fit(vectors_df)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())
