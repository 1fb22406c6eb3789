"""Models trained on live ratings: bias-adjusted averages, rating predictions and recommendations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retally.operators.communities import detect_communities
from retally.operators.graph import BipartiteGraph
from retally.operators.lookup import salted_join
from retally.operators.ranking import top_n_per_group
from retally.operators.running import with_running_aggregates
from retally.plans.ratings import USER_BOOK_KEY
from retally.scratch import materialize

# Inclusive bounds of the rating scale.
LOWEST, HIGHEST = 1.0, 5.0

_RANKS_PER_ROW = 1000


@dataclass(frozen=True)
class BaselineBiasModel:
    """Baseline predictor that models a rating as the global mean plus a user bias and a book bias.

    See Koren, "Factorization meets the neighborhood" (KDD 2008), on baseline estimates.
    """

    mean: float
    users: DataFrame
    books: DataFrame

    @classmethod
    def fit(
        cls, ratings_df: DataFrame, value_col: str, iterations: int, shrinkage: float
    ) -> BaselineBiasModel:
        """Fit book and user biases alternately, regularizing each with ``shrinkage`` extra zero residuals."""
        if iterations < 1:
            raise ValueError("iterations must be at least 1")
        with BipartiteGraph(
            ratings_df.select(*USER_BOOK_KEY, value_col), *USER_BOOK_KEY
        ) as graph:
            mean = graph.edges.agg(F.avg(value_col)).first()[0]
            mean = (LOWEST + HIGHEST) / 2 if mean is None else mean
            bias = F.sum(F.col(value_col) - mean - F.col("message")) / (
                F.count("*") + shrinkage
            )
            users_df = graph.nodes("user_id").withColumn("value", F.lit(0.0))
            books_df = graph.send(users_df, "user_id", F.col("value"), bias)
            for _ in range(iterations - 1):
                users_df = graph.send(books_df, "book_id", F.col("value"), bias)
                books_df = graph.send(users_df, "user_id", F.col("value"), bias)
            books_df = materialize(books_df)
            users_df = materialize(
                graph.send(books_df, "book_id", F.col("value"), bias)
            )
        output_cols = "count", "offset"
        return cls(
            mean,
            users_df.toDF("user_id", *output_cols),
            books_df.toDF("book_id", *output_cols),
        )

    def adjusted_averages(self) -> DataFrame:
        """Return each book's average rating adjusted for user bias."""
        adjusted_average = (F.col("offset") + self.mean).alias("adjusted_average")
        return self.books.select("book_id", "count", adjusted_average)

    def predict(self, pairs_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale. Unknown users and books have zero bias."""
        scored_df = pairs_df.withColumn("prediction", F.lit(self.mean))
        adjusted_prediction = (
            F.col("prediction") + F.coalesce("offset", F.lit(0.0))
        ).alias("prediction")
        for join_key, bias_df in (("user_id", self.users), ("book_id", self.books)):
            joined_df = salted_join(
                scored_df,
                bias_df.drop("count"),
                join_key,
                "left",
                bias_df.select(join_key, "count"),
            )
            scored_df = joined_df.select(*pairs_df.columns, adjusted_prediction)
        clipped_prediction = F.least(
            F.greatest("prediction", F.lit(LOWEST)), F.lit(HIGHEST)
        )
        return scored_df.withColumn("prediction", clipped_prediction)


def filter_ratings_in_range(ratings_df: DataFrame) -> DataFrame:
    """Cast live ratings to double and keep those within the rating scale."""
    numeric_df = ratings_df.withColumn("rating", F.col("rating").try_cast("double"))
    return numeric_df.filter(F.col("rating").between(LOWEST, HIGHEST))


def split_train_test(
    ratings_df: DataFrame, test_modulus: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split ratings deterministically into train and test sets by ``seq`` modulo ``test_modulus``."""
    materialized_df = materialize(ratings_df)
    is_test = F.col("seq") % test_modulus == 0
    return materialized_df.filter(~is_test), materialized_df.filter(is_test)


def recommend_books(ratings_df: DataFrame, size: int = 10) -> DataFrame:
    """Recommend the unrated books that each user is most likely to rate.

    Users are clustered into communities, and books are ranked by reader count within each one.
    Short lists fall back to the most popular books overall, which have a negative ``score``.
    Every step is linear in the number of ratings, even when they are skewed toward one user.
    """
    pairs_df = materialize(ratings_df.select(USER_BOOK_KEY))
    users_df = detect_communities(pairs_df, *USER_BOOK_KEY)
    books_df = materialize(
        pairs_df.groupBy("book_id").agg(F.count("*").alias("readers"))
    )
    popularity = -1 / F.col("readers")

    members_df = salted_join(
        pairs_df,
        users_df.drop("degree"),
        "user_id",
        counts=users_df.select("user_id", "degree"),
    )
    counts_df = (
        members_df.groupBy("community", "book_id").count().filter(F.col("count") > 1)
    )
    community_df = salted_join(
        counts_df, books_df, "book_id", counts=books_df
    ).withColumn("score", F.col("count") + popularity)
    global_community = {"community": F.lit(0)}
    fallback_df = _select_candidate_books(
        books_df.withColumns({**global_community, "score": popularity}),
        users_df.withColumns(global_community),
        size,
    )

    candidates_df = (
        _select_candidate_books(community_df, users_df, size)
        .union(fallback_df)
        .join(pairs_df, USER_BOOK_KEY, "left_anti")
    )
    scored_df = candidates_df.groupBy(*USER_BOOK_KEY).agg(F.max("score").alias("score"))
    top_books_df = top_n_per_group(
        scored_df, ["user_id"], [F.desc("score"), F.asc("book_id")], size
    )
    return top_books_df.select("user_id", "position", "book_id", "score")


def _select_candidate_books(
    books_df: DataFrame, users_df: DataFrame, size: int
) -> DataFrame:
    """Select the community's top n + ``size`` books for a user with n ratings, to allow for ``size`` unrated ones."""
    books_df = books_df.withColumn(
        "standing", F.struct((-F.col("score")).alias("behind"), "book_id")
    )
    ranked_df = with_running_aggregates(
        books_df,
        ["community"],
        {"rank": (F.sum, F.lit(1).cast("bigint"))},
        order=["standing"],
    )

    # Explode ranks in two stages so that row size stays bounded however many ratings a user has.
    max_rank = F.col("degree") + size
    chunks_df = users_df.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW)))
    )
    ranks = F.sequence("first", F.least(F.col("first") + _RANKS_PER_ROW - 1, max_rank))
    join_key = F.struct("community", "rank").alias("place")
    user_ranks_df = chunks_df.withColumn("rank", F.explode(ranks)).select(
        "user_id", join_key
    )
    return salted_join(
        user_ranks_df, ranked_df.select(join_key, "book_id", "score"), "place"
    ).select(*USER_BOOK_KEY, "score")
