"""Ordered per-key fold for logic that built-in aggregates cannot express.

A fold is sequential, but a hot key must not be processed by a single task. Its slices are therefore
folded speculatively in parallel, each from a predicted start state. The results are then chained in
order, and any slice whose result is invalid for its actual start state is retried with a better
prediction. The first retried slice always starts from the correct state, so every pass makes
progress and the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.operators.slicing import IS_HOT_COLUMN, SLICE_COLUMN, slice_hot_keys
from retally.scratch import materialize

FoldStep = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class SpeculationStrategy:
    """Defines how a speculative slice result is reused for the slice's actual start state.

    ``restart(state)`` returns the state to fold a slice from, e.g. with its counters reset to zero.
    ``splice(state, opening, closing)`` takes a slice that was folded from ``opening`` to ``closing``
    and returns its end state had it started at ``state``, or null if that cannot be determined. It
    must succeed when ``opening`` is ``restart(state)``. Each pass folds at most ``slices_per_pass``
    slices per key.
    """

    restart: Callable[[Column], Column]
    splice: Callable[[Column, Column, Column], Column]
    slices_per_pass: int = 2000


_SEQUENTIAL_STRATEGY = SpeculationStrategy(
    restart=lambda state: state,
    splice=lambda state, opening, closing: F.when(state.eqNullSafe(opening), closing),
    slices_per_pass=1,
)


def fold(
    df: DataFrame,
    keys: Sequence[str],
    initial: Column,
    step: FoldStep,
    speculation: SpeculationStrategy = _SEQUENTIAL_STRATEGY,
    order: str = "seq",
) -> DataFrame:
    """Return each key's final ``state``, applying ``step(state, row)`` in order starting from ``initial``.

    ``row`` is a struct of the non-key columns. ``step`` is evaluated in the JVM and must not return
    null. No task holds more than one slice of a key's rows at a time.
    """
    sliced, has_hot_keys = slice_hot_keys(df, keys, order)
    row = F.struct(order, *[name for name in df.columns if name not in (*keys, order)])

    def collect_slices(condition: Column) -> DataFrame:
        grouped = sliced.filter(condition).groupBy(*keys, SLICE_COLUMN)
        return grouped.agg(F.sort_array(F.collect_list(row)).alias("rows"))

    state = F.aggregate("rows", initial, step).alias("state")
    folded = collect_slices(~F.col(IS_HOT_COLUMN)).select(*keys, state)
    if not has_hot_keys:
        return folded
    hot_slices = collect_slices(F.col(IS_HOT_COLUMN)).select(
        F.struct(*keys).alias("key"), SLICE_COLUMN, "rows"
    )
    hot_states = _fold_slices(materialize(hot_slices), initial, step, speculation)
    return folded.unionByName(hot_states.select("key.*", "state"))


def _fold_slices(
    slices: DataFrame, initial: Column, step: FoldStep, speculation: SpeculationStrategy
) -> DataFrame:
    null_state = F.when(F.lit(False), initial)
    slice_results = slices.select(
        "key", SLICE_COLUMN, null_state.alias("opening"), null_state.alias("closing")
    )
    last_resolved = -1
    while True:
        chained = materialize(_chain_slice_results(slice_results, initial, speculation))
        pending = chained.select("key", F.inline("doubtful"))
        min_slice, max_slice = pending.agg(
            F.min(SLICE_COLUMN), F.max(SLICE_COLUMN)
        ).first()
        if min_slice is None:
            return chained
        if min_slice <= last_resolved:
            raise ValueError(
                "the step returned null, or splice refused a slice's true opening state"
            )
        last_resolved = min_slice
        to_retry = slices.filter(
            F.col(SLICE_COLUMN).between(min_slice, max_slice)
        ).join(pending, ["key", SLICE_COLUMN])
        retried = to_retry.select(
            "key", SLICE_COLUMN, "opening", F.aggregate("rows", F.col("opening"), step)
        )
        unchanged = chained.select("key", F.inline("trials")).join(
            pending, ["key", SLICE_COLUMN], "left_anti"
        )
        slice_results = unchanged.union(retried)


def _chain_slice_results(
    slice_results: DataFrame, initial: Column, speculation: SpeculationStrategy
) -> DataFrame:
    """Chain each key's slice results into a ``state``, which is exact if ``doubtful`` lists no slices to retry."""

    def build_retry(slice_id: Column, state: Column) -> Column:
        return F.array(
            F.struct(
                slice_id.alias(SLICE_COLUMN),
                speculation.restart(state).alias("opening"),
            )
        )

    def build_accumulator(state: Column, pending: Column) -> Column:
        return F.struct(state.alias("state"), pending.alias("doubtful"))

    def merge_result(acc: Column, result: Column) -> Column:
        state, pending = acc["state"], acc["doubtful"]
        is_computed = result["closing"].isNotNull()
        spliced = F.when(
            is_computed, speculation.splice(state, result["opening"], result["closing"])
        )
        should_retry = spliced.isNull() & (
            F.size(pending) < speculation.slices_per_pass
        )
        pending = F.when(
            should_retry, F.concat(pending, build_retry(result[SLICE_COLUMN], state))
        ).otherwise(pending)
        return build_accumulator(F.coalesce(spliced, result["closing"], state), pending)

    sorted_results = F.sort_array(
        F.collect_list(F.struct(SLICE_COLUMN, "opening", "closing"))
    ).alias("trials")
    initial_acc = build_accumulator(
        initial, F.slice(build_retry(F.lit(0), initial), 1, 0)
    )
    final_acc = F.aggregate("trials", initial_acc, merge_result)
    return (
        slice_results.groupBy("key")
        .agg(sorted_results)
        .withColumn("end", final_acc)
        .select("key", "trials", "end.*")
    )
