"""Compare running aggregates, folds and salted joins with reference implementations on skewed data.

One hot key holds about half the rows.
"""

import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from retally.operators.fold import fold
from retally.operators.lookup import salted_join
from retally.operators.ranking import with_global_position
from retally.operators.running import with_running_aggregates, with_next, with_previous
from retally.operators.slicing import IS_HOT_COLUMN, SLICE_COLUMN, slice_hot_keys
from retally.plans.overdrafts import compute_balances_without_overdraft
from retally.scratch import materialize
from retally.session import default_settings
from tests.support import create_dataframe, in_order, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("small_groups")

SCHEMA = "seq bigint, key string, amount bigint"


def make_skewed_rows(size):
    rng = random.Random(size)
    sequence_numbers = [
        -(2**63),
        *sorted(rng.sample(range(-(10**12), 10**12), size)),
        2**63 - 1,
    ]
    keys = ["hot", "hot", "hot", None, None]
    return [
        (
            seq,
            rng.choice([*keys, f"k{rng.randrange(30)}"]),
            rng.choice([None, *range(-3, 6)]),
        )
        for seq in sequence_numbers
    ]


def group_by_key(rows):
    grouped = defaultdict(list)
    for seq, key, amount in rows:
        grouped[key].append((seq, amount))
    return grouped


def test_splits_only_hot_keys_into_small_consecutive_slices(spark):
    sliced_df, has_hot_keys = slice_hot_keys(
        create_dataframe(spark, make_skewed_rows(1500), SCHEMA), ["key"], "seq"
    )
    actual = collect_sorted_rows(sliced_df, "seq", "key", SLICE_COLUMN)
    assert has_hot_keys
    assert len(actual) == 1502
    assert collect_sorted_rows(
        sliced_df.filter(IS_HOT_COLUMN).select("key").distinct()
    ) == [(None,), ("hot",)]
    assert max(Counter(row[1:] for row in actual).values()) <= 60
    slice_ids = [slice_id for _, key, slice_id in actual if key == "hot"]
    assert slice_ids == sorted(slice_ids)
    assert set(slice_ids) == set(range(slice_ids[-1] + 1))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_reference(spark, keys):
    rows = make_skewed_rows(800)
    expected = []
    for history in group_by_key(
        [(seq, key if keys else 0, amount) for seq, key, amount in rows]
    ).values():
        seen_amounts = []
        for seq, amount in history:
            seen_amounts += [] if amount is None else [amount]
            expected.append(
                (
                    seq,
                    sum(seen_amounts) if seen_amounts else None,
                    min(seen_amounts, default=None),
                )
            )
    aggregates = {"total": (F.sum, F.col("amount")), "lowest": (F.min, F.col("amount"))}
    result_df = with_running_aggregates(
        create_dataframe(spark, rows, SCHEMA), keys, aggregates
    )
    assert result_df.columns == ["seq", "key", "amount", "total", "lowest"]
    assert collect_sorted_rows(result_df, "seq", "total", "lowest") == in_order(
        expected
    )


def test_plan_size_stays_bounded_with_thousands_of_slices(spark, capsys):
    counts_df = with_running_aggregates(
        spark.range(200_000).toDF("seq"), [], {"count": (F.sum, F.lit(1))}
    )
    counts_df.explain()
    assert capsys.readouterr().out.count("_cuts") < 100
    assert (
        counts_df.agg(F.count_if(F.col("count") == F.col("seq") + 1)).first()[0]
        == 200_000
    )


def test_running_aggregates_resume_from_previous_totals(spark):
    df = create_dataframe(spark, make_skewed_rows(800), SCHEMA)
    aggregates = {"total": (F.sum, F.col("amount"))}
    previous_totals_df = (
        df.filter("seq < 0").groupBy("key").agg(F.sum("amount").alias("total"))
    )
    resumed_df = with_running_aggregates(
        df.filter("seq >= 0"), ["key"], aggregates, carried=previous_totals_df
    )
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(
        with_running_aggregates(df, ["key"], aggregates).filter("seq >= 0")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_dataframe(spark, make_skewed_rows(800), SCHEMA)
    lookup_df = create_dataframe(
        spark,
        [("hot", 1), ("k3", 2), (None, 3), ("unused", 4)],
        "key string, found int",
    )
    assert collect_sorted_rows(
        salted_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    lookup_df = create_dataframe(spark, [("hot", 1)], "key string, found int")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with default_settings(spark, shuffle_join_conf):
        joined_df = salted_join(
            create_dataframe(spark, make_skewed_rows(800), SCHEMA), lookup_df, "key"
        )
        rows_per_partition = Counter(
            collect_sorted_rows(joined_df, F.spark_partition_id())
        )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


@pytest.mark.parametrize("shift", [with_previous, with_next])
def test_lag_and_lead_preserve_values_and_nulls_across_slices(spark, shift):
    rows = make_skewed_rows(800)
    expected = []
    for history in group_by_key(
        rows if shift is with_previous else rows[::-1]
    ).values():
        expected += [
            (current[0], *adjacent)
            for current, adjacent in zip(history, [(None, None), *history])
        ]
    result_df = shift(
        create_dataframe(spark, rows, SCHEMA),
        ["key"],
        {"other_seq": "seq", "other": "amount"},
    )
    assert collect_sorted_rows(result_df, "seq", "other_seq", "other") == in_order(
        expected
    )


def test_fold_preserves_row_order_across_slices(spark):
    rows = make_skewed_rows(250)
    expected = [
        (key, "".join("?" if amount is None else str(amount) for _, amount in history))
        for key, history in group_by_key(rows).items()
    ]

    def append_amount(acc, row):
        return F.concat(acc, F.coalesce(row["amount"].cast("string"), F.lit("?")))

    assert collect_sorted_rows(
        fold(create_dataframe(spark, rows, SCHEMA), ["key"], F.lit(""), append_amount)
    ) == in_order(expected)


def test_fold_raises_on_null_accumulator_instead_of_looping(spark):
    df = create_dataframe(spark, make_skewed_rows(250), SCHEMA)
    with pytest.raises(ValueError, match="returned null"):
        fold(df, ["key"], F.lit(0.0), lambda acc, row: acc + row["amount"])


@pytest.mark.parametrize(
    "amounts", [range(-3, 9), range(-6, 4)], ids=["saver", "spender"]
)
def test_speculative_fold_is_exact_and_needs_far_fewer_passes_than_slices(
    spark, monkeypatch, amounts
):
    rng = random.Random(0)
    rows = [(seq, "hot", rng.choice(amounts)) for seq in range(1200)]
    balance, declined_seqs = 0, []
    for seq, _, amount in rows:
        if balance + amount < 0:
            declined_seqs.append(seq)
        else:
            balance += amount

    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr("retally.operators.fold.materialize", materialize_spy)
    result_df = compute_balances_without_overdraft(
        create_dataframe(spark, rows, "seq bigint, customer string, amount bigint")
    )
    expected = (
        "hot",
        len(rows) - len(declined_seqs),
        len(declined_seqs),
        balance,
        min(declined_seqs, default=None),
    )
    assert collect_sorted_rows(result_df) == [expected]
    assert materialize_spy.call_count <= 10  # The fold materializes once per pass.


def test_running_aggregates_and_fold_handle_empty_input(spark):
    empty_df = create_dataframe(spark, [], SCHEMA)
    assert with_running_aggregates(
        empty_df, [], {"total": (F.sum, F.col("amount"))}
    ).isEmpty()
    assert fold(empty_df, ["key"], F.lit(0), lambda acc, row: acc + 1).isEmpty()


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_global_position_follows_sort_order_across_partitions(spark, count):
    values = [max(value, count // 2) for value in range(count)]
    df = create_dataframe(
        spark, [(value,) for value in values], "value bigint"
    ).repartition(5)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted_rows(
            with_global_position(df, [F.desc("value")]), "position", "value"
        )
    assert sorted(actual) == list(enumerate(reversed(values), 1))
