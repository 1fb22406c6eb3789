"""Tests for physical plan properties that determine query performance at scale."""

import pytest

from retally.queries import (
    accounts,
    activity,
    colours,
    quality,
    rating_history,
    ratings,
)


@pytest.fixture(params=["small_data", "large_data"])
def plan_of(spark, request, capsys):
    def explain(query):
        query(spark, request.getfixturevalue(request.param)).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (ratings.rating_actions_decode, 0),
        (ratings.rating_changelog, 0),
        (ratings.current_ratings, 1),
        (ratings.book_rating_stats, 2),
        (ratings.rating_distribution, 2),
        (ratings.top_rated_books, 2),
        (rating_history.rating_order_conflicts, 1),
        (activity.rating_counts_windowed, 1),
        (accounts.account_balances, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_payloads_are_parsed_once_and_partially_aggregated_before_each_shuffle(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    nodes = plan.splitlines()
    shuffle_inputs = [
        child for node, child in zip(nodes, nodes[1:]) if "Exchange" in node
    ]
    assert plan.count("from_json") == plan.count("FileScan") == 1
    assert len(shuffle_inputs) == shuffles
    assert all("partial_" in node for node in shuffle_inputs)
    assert "Python" not in plan


def test_values_are_counted_without_sorting(plan_of):
    assert "Sort" not in plan_of(ratings.rating_distribution) + plan_of(
        colours.colour_counts
    )


def test_field_profile_parses_each_log_once(plan_of):
    assert plan_of(quality.payload_field_profile).count("from_json") == 2


def test_scans_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<value:string>" in plan_of(activity.book_action_counts)
    assert "ReadSchema: struct<key:string,value:string>" in plan_of(
        accounts.account_balances
    )
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan_of(
        colours.colour_counts
    )
