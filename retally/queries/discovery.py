"""Graph analytics, recommendation and segmentation queries over book ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retally.plans import network, rating_models, ratings, segments
from retally.plans.rating_models import BaselineBiasModel
from retally.queries.datasets import load_live_points, valid_actions


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar books for each book, by cosine similarity of their reader sets."""
    similar_df = network.find_similar_books(load_live_points(spark, data_dir))
    return similar_df.select(
        "book_id", "position", "other_book_id", "shared", "similarity"
    )


def reader_book_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the user-book graph of live ratings; small ones are isolated groups."""
    return network.find_connected_components(load_live_points(spark, data_dir))


def book_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's PageRank in the user-book graph of live ratings."""
    return network.compute_book_pagerank(load_live_points(spark, data_dir))


def book_adjusted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's average rating, adjusted for user bias."""
    model = BaselineBiasModel.fit(
        load_live_points(spark, data_dir), "points", iterations=10, shrinkage=5
    )
    return model.adjusted_averages()


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline bias model on 80% of the live ratings and predict the held-out 20%."""
    live_df = rating_models.filter_ratings_in_range(
        ratings.get_live_ratings(valid_actions(spark, data_dir))
    )
    train_df, test_df = rating_models.split_train_test(live_df)
    model = BaselineBiasModel.fit(train_df, "rating", iterations=2, shrinkage=2)
    return model.predict(test_df.drop("seq"))


def book_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated books per user, holding out the 20% test split so hit rate can be measured."""
    train_df, _ = rating_models.split_train_test(load_live_points(spark, data_dir))
    return rating_models.recommend_books(train_df)


def reader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by rating volume, delete frequency and average rating."""
    return segments.segment_users(
        segments.build_user_features(valid_actions(spark, data_dir))
    )
