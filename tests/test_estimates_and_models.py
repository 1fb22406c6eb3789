"""Tests for approximate queries and models: sketches against exact counts, models against held-out data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retally.functions.clock import DAY_MS, HOUR_MS
from retally.plans import accounts as account_plans
from retally.plans import anomalies, estimates, rating_models, segments
from retally.plans.rating_models import BaselineBiasModel
from retally.queries import (
    accounts,
    activity,
    discovery,
    rating_streams,
    words,
    words_sql,
)
from retally.queries.datasets_sql import WITH_ACTIONS, WITH_TRANSACTIONS
from tests.support import (
    make_action,
    append_file,
    assert_same_rows,
    create_dataframe,
    make_payment,
    collect_sorted_rows,
    run_sql,
)

USER_BOOK_KEY = ["user_id", "book_id"]

with_medium_data_only = pytest.mark.parametrize("data", ["medium_data"], indirect=True)


@pytest.fixture(scope="module", params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def actions(data):
    return run_sql(
        f"{WITH_ACTIONS} SELECT * FROM actions ORDER BY seq", data
    ).to_pandas()


def test_approx_distinct_readers_within_tolerance(spark, data, actions):
    reader_counts = dict(
        collect_sorted_rows(activity.book_distinct_readers_approx(spark, data))
    )
    assert reader_counts == pytest.approx(
        actions.groupby("book_id").user_id.nunique().to_dict(), rel=0.05
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    def estimate_readers(num_copies, num_partitions):
        df = spark.range(0, 100_000 * num_copies, 1, num_partitions)
        user_id = (F.col("id") % 100_000).cast("string").alias("user_id")
        return (
            estimates.estimate_distinct_readers(
                df.select(user_id, F.lit("b").alias("book_id"))
            )
            .first()
            .readers
        )

    assert (
        estimate_readers(1, 1)
        == estimate_readers(3, 40)
        == pytest.approx(100_000, rel=0.03)
    )


def test_rolling_active_users(spark, data, actions):
    result = collect_sorted_rows(activity.active_readers_rolling_approx(spark, data))
    assert [row[0] for row in result] == sorted(actions.day.unique())
    for day, *estimated_counts in result:
        age_days = actions.day.map(lambda action_day, day=day: (day - action_day).days)
        exact_counts = [
            actions[age_days.between(0, lookback)].user_id.nunique()
            for lookback in (0, 6, 10**6)
        ]
        assert estimated_counts == pytest.approx(exact_counts, rel=0.05)


def test_late_increment_merges_into_existing_daily_sketch(spark, tmp_path):
    table = estimates.daily_users_table(spark, str(tmp_path))
    for increment_id, visits in {
        "a": [("", 0), ("x", 7)],
        "b": [("", 0), ("y", 0), ("y", 6)],
    }.items():
        df = create_dataframe(spark, visits, "user_id string, day bigint")
        estimates.merge_daily_users(
            table,
            df.withColumn("ts", F.timestamp_millis(df.day * DAY_MS)),
            increment_id,
        )
    result = collect_sorted_rows(estimates.estimate_rolling_active_users(table.read()))
    assert [row[1:] for row in result] == [(2, 2, 2), (1, 2, 2), (1, 2, 3)]


def test_amount_quantiles(spark, data):
    payments = run_sql(
        f"{WITH_TRANSACTIONS} SELECT day, amount FROM payments", data
    ).to_pandas()
    result = collect_sorted_rows(accounts.amount_quantiles_approx(spark, data))
    assert len(result) == 5 * payments.day.nunique()
    for day, percentile, amount, transaction_count in result:
        amounts = payments[payments.day == day].amount
        assert transaction_count == len(amounts)
        assert amount in set(amounts)
        assert (
            (amounts < amount).mean() - 0.005
            <= percentile / 100
            <= (amounts <= amount).mean() + 0.005
        )


def test_frequent_words(spark, data):
    exact_counts = (
        run_sql(words_sql.PUBLISHED_WORD_COUNTS, data)
        .to_pandas()
        .set_index("word")["count"]
    )
    result = words.frequent_words_approx(spark, data).toPandas().set_index("word")
    total = exact_counts.sum()
    assert set(result.total) == {total}
    assert set(exact_counts[exact_counts >= total / 1000].index) <= set(result.index)
    assert exact_counts[result.index].min() >= total / 2000
    assert (exact_counts[result.index] - result.estimate).between(0, total / 4000).all()


def test_windows_only_drop_actions_behind_watermark(spark, data, actions):
    window_keys = ["bucket", "window_start_ms"]
    flagged_actions = actions.assign(
        in_time=actions.ts_ms.cummax() - actions.ts_ms < DAY_MS
    )
    bounds = flagged_actions.groupby(window_keys).in_time.agg(["sum", "size"])
    result = rating_streams.rating_windows_late_stream(spark, data).toDF(
        *window_keys, "found"
    )
    joined = bounds.join(result.toPandas().set_index(window_keys), how="outer").fillna(
        0
    )
    assert joined.found.between(joined["sum"], joined["size"]).all()
    assert joined.found.sum() < len(actions)


@with_medium_data_only
def test_predictions_outperform_mean_baseline_on_held_out_ratings(spark, data, actions):
    current_ratings = actions[actions.is_live].assign(
        number=lambda pdf: pdf.rating.astype(float)
    )
    current_ratings = current_ratings[current_ratings.number.between(1, 5)]
    result = discovery.rating_prediction(spark, data).toPandas()
    assert len(result) == (current_ratings.seq % 5 == 0).sum()
    assert result.prediction.between(1, 5).all()
    training_mean = current_ratings[current_ratings.seq % 5 != 0].number.mean()
    assert np.linalg.norm(result.rating - result.prediction) < 0.8 * np.linalg.norm(
        result.rating - training_mean
    )


@pytest.mark.usefixtures("small_groups")
def test_held_out_ratings_do_not_leak_into_predictions(spark, tmp_path):
    def predict_ratings(held_out_value):
        training_ratings = [1, 2.5, 4, 44, None, 3, 5]
        ratings = [
            training_ratings[seq % 7] if seq % 5 else held_out_value
            for seq in range(200)
        ]
        log = [
            make_action(seq, seq // 3, seq % 3, rating)
            for seq, rating in enumerate(ratings)
        ]
        append_file(tmp_path / str(held_out_value) / "rating_actions.parquet", log)
        return collect_sorted_rows(
            discovery.rating_prediction(
                spark, str(tmp_path / str(held_out_value))
            ).drop("rating")
        )

    predictions = predict_ratings(1)
    assert len(predictions) == 40
    assert_same_rows(predictions, predict_ratings(5))


def test_cold_start_prediction_falls_back_to_mean_or_scale_midpoint(spark):
    schema = "user_id string, book_id string, rating double"
    unseen_df = create_dataframe(spark, [("new", "new", 1.0)], schema)
    for training_rows, expected in (
        ([("a", "x", 5.0), ("b", "x", 4.0)], 4.5),
        ([], 3.0),
    ):
        model = BaselineBiasModel.fit(
            create_dataframe(spark, training_rows, schema),
            "rating",
            iterations=1,
            shrinkage=2,
        )
        assert model.predict(unseen_df).first().prediction == expected


def get_training_books_by_user(actions):
    return (
        actions[actions.is_live & (actions.seq % 5 != 0)]
        .groupby("user_id")
        .book_id.agg(set)
    )


def test_recommends_up_to_ten_unrated_books_per_user_ordered_by_score(
    spark, data, actions
):
    books_by_user = get_training_books_by_user(actions)
    all_books = set().union(*books_by_user)
    result = (
        discovery.book_recommendations(spark, data).toPandas().sort_values("position")
    )
    assert set(result.user_id) == {
        user for user, rated_books in books_by_user.items() if rated_books != all_books
    }
    for user, recommendations in result.groupby("user_id"):
        unrated_books = all_books - books_by_user[user]
        assert list(recommendations.position) == list(
            range(1, min(10, len(unrated_books)) + 1)
        )
        assert len(set(recommendations.book_id) & unrated_books) == len(recommendations)
        assert recommendations.score.is_monotonic_decreasing


@with_medium_data_only
def test_recommendations_outperform_popularity_baseline_on_held_out_ratings(
    spark, data, actions
):
    held_out_pairs = set(
        actions[actions.is_live & (actions.seq % 5 == 0)][USER_BOOK_KEY].itertuples(
            index=False
        )
    )
    books_by_user = get_training_books_by_user(actions)
    reader_counts = Counter(
        book for rated_books in books_by_user for book in rated_books
    )
    books_by_popularity = sorted(
        reader_counts, key=lambda book: (-reader_counts[book], book)
    )
    baseline_pairs = {
        (user, book)
        for user, rated_books in books_by_user.items()
        for book in [book for book in books_by_popularity if book not in rated_books][
            :10
        ]
    }
    recommended_pairs = set(
        collect_sorted_rows(discovery.book_recommendations(spark, data), *USER_BOOK_KEY)
    )
    assert len(recommended_pairs & held_out_pairs) > 1.5 * len(
        baseline_pairs & held_out_pairs
    )


@pytest.mark.usefixtures("small_groups")
def test_recommends_remaining_books_when_user_has_rated_nearly_all(spark):
    edges = [("avid", f"b{book}") for book in range(1200)] + [
        ("other", "b0"),
        ("other", "z"),
    ]
    result = rating_models.recommend_books(
        create_dataframe(spark, edges, "user_id string, book_id string"), size=2
    )
    assert collect_sorted_rows(result, "user_id", "position", "book_id") == [
        ("avid", 1, "z"),
        ("other", 1, "b1"),
        ("other", 2, "b10"),
    ]


def test_segments_converge_with_low_within_cluster_variance(spark, data, actions):
    result = discovery.reader_segments(spark, data).toPandas()
    assert dict(zip(result.user_id, result.actions)) == Counter(actions.user_id)
    features = np.column_stack(
        [np.log(result.actions), result.delete_share, result.high_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(features)), result.segment].sum()
        <= 0.4 * (features**2).sum()
    )


def test_segmentation_with_fewer_distinct_points_than_clusters(spark):
    user_features = [("a", 1, 0.0, 0.5), ("b", 1, 0.0, 0.5), ("c", 9, 0.0, 0.5)]
    schema = "user_id string, actions bigint, delete_share double, high_share double"
    result = segments.segment_users(create_dataframe(spark, user_features, schema))
    assert collect_sorted_rows(result, "user_id", "segment") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


def test_injected_anomalies_score_highest(spark):
    normal_payments = [
        make_payment(
            2 * day + offset,
            customer,
            base_amount + day % 5,
            ts_ms=day * DAY_MS + hour * HOUR_MS,
        )
        for day in range(60)
        for offset, (customer, base_amount, hour) in enumerate(
            [("ann", 10, 9), ("bo", 9000, 22)]
        )
    ]
    amount_outlier = make_payment(500, "ann", 9000, ts_ms=60 * DAY_MS + 9 * HOUR_MS)
    hour_outlier = make_payment(501, "ann", 11, ts_ms=22 * HOUR_MS)
    sign_outlier = make_payment(502, "ann", -11, ts_ms=61 * DAY_MS + 9 * HOUR_MS)
    burst = [
        make_payment(600 + i, "bo", 9001, ts_ms=22 * HOUR_MS + 1 + i) for i in range(30)
    ]
    new_customer_payment = make_payment(400, "cy", 12, ts_ms=9 * HOUR_MS)
    log_df = create_dataframe(
        spark,
        [
            *normal_payments,
            amount_outlier,
            hour_outlier,
            sign_outlier,
            *burst,
            new_customer_payment,
        ],
    )
    scored = anomalies.score_transactions(
        account_plans.filter_valid_transactions(
            account_plans.decode_transactions(log_df)
        )
    )
    scores = dict(collect_sorted_rows(scored, "seq", "anomaly_score"))
    assert len(scores) == 154
    assert sorted(sorted(scores, key=scores.get)[-33:]) == [
        500,
        501,
        502,
        *range(600, 630),
    ]


def test_most_card_payments_match_customer_baseline(spark, medium_data):
    scored = accounts.card_anomaly_scores(spark, medium_data).toPandas()
    assert np.isfinite(scored.anomaly_score).all()
    assert scored.timing_share.median() > 2 * 3 / 24
    assert scored.sign_share.median() > 0.9


def test_every_transaction_has_finite_anomaly_score(spark, awkward_data):
    scored = accounts.transaction_anomaly_scores(spark, awkward_data).toPandas()
    payments = run_sql(f"{WITH_TRANSACTIONS} SELECT seq FROM payments", awkward_data)
    assert sorted(scored.seq) == sorted(payments["seq"].to_pylist())
    assert np.isfinite(scored.anomaly_score).all()
