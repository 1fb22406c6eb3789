"""Streaming aggregation over a table with updates and deletes, using retractions.

Spark's streaming aggregations emit a key's new value but never its previous one, so a downstream
aggregation has nothing to retract. The retraction step recovers the previous value by reading its
own output back as a second input. For each key, its state then holds both the latest record and
the latest record already emitted; if their values differ, the batch has changed that key.

This uses a single built-in aggregation. It runs in the JVM, partially aggregates hot keys before
the shuffle, and has a cost proportional to the batch size rather than the table size.

It requires each micro-batch to see everything that the previous one wrote, which
:meth:`retally.streaming.job.Job.follow` guarantees.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.streaming.job import Job
from retally.streaming.records import union_streams

_ROW_COUNT_COLUMN = "_rows"


def add_retraction_step(
    job: Job,
    name: str,
    changelog: DataFrame,
    keys: Sequence[str],
    value_column: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add a step that maintains a table from a staged ``changelog``, and return its signed changes.

    The result has the changelog's columns plus a ``weight``: -1 for a retracted row, 1 for an
    inserted row, and 0 for a value that was received but never live, so that its group still
    exists. A record that repeats the live value produces no row. Records are ordered by ``seq``,
    so they may be duplicated or arrive out of order; a null in ``value_column`` deletes the key.
    All changes from a batch are emitted atomically.

    ``initial`` is a stream of stored rows, including tombstones, used to bootstrap the table.
    """
    fields = [column for column in changelog.columns if column not in keys]
    incoming = changelog.withColumn("weight", F.lit(0))
    changes = job.follow(name, incoming.schema)
    is_insert = F.col("weight") == 1
    has_value = F.col(value_column).isNotNull()
    inputs = [incoming, changes.filter(is_insert)]
    if initial is not None:
        inputs.append(initial.select(*changelog.columns, F.lit(1).alias("weight")))

    # Aggregate each field separately: Spark hash-aggregates numbers but must sort-aggregate structs.
    def get_latest_record(seq: Column, weight: int) -> Column:
        latest_fields = [F.max_by(field, seq).alias(field) for field in fields]
        return F.struct(*latest_fields, F.lit(weight).alias("weight"))

    before = get_latest_record(F.when(is_insert, F.col("seq")), weight=-1).alias(
        "before"
    )
    after = get_latest_record(F.col("seq"), weight=1).alias("after")
    table = union_streams(*inputs).groupBy(*keys).agg(before, after)
    before_after_rows = table.select(*keys, F.inline(F.array("before", "after")))

    def emit_changes(batch: DataFrame, batch_id: int) -> None:
        grouped = batch.groupBy(
            [column for column in changelog.columns if column != "seq"]
        )
        is_in_state = F.bool_or(F.col("weight") != 0).alias("is_held")
        net_changes = grouped.agg(
            F.max("seq").alias("seq"),
            F.sum("weight").cast("int").alias("weight"),
            is_in_state,
        )
        should_emit = is_insert | (
            has_value & ((F.col("weight") < 0) | ~F.col("is_held"))
        )
        job.pass_on(
            name, net_changes.filter(should_emit).select(incoming.columns), batch_id
        )

    job.each_batch(name, union_streams(before_after_rows, incoming), emit_changes)
    return changes.filter(has_value)


def add_running_totals_step(
    job: Job,
    name: str,
    changes: DataFrame,
    group_keys: Sequence[str],
    measures: Mapping[str, Column],
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Add a step that sums ``measures`` over each group's live rows, given signed ``changes``.

    ``handler`` receives the groups whose totals changed in a batch, with the old and new totals in
    the ``before`` and ``after`` structs. ``before`` is null for a new group.
    """
    signed_measures = {
        column: (F.col("weight") * expr).cast("bigint")
        for column, expr in measures.items()
    }
    deltas = changes.withColumns(
        {**signed_measures, _ROW_COUNT_COLUMN: F.lit(1).cast("bigint")}
    ).select(*group_keys, *measures, _ROW_COUNT_COLUMN)
    running_totals = deltas.groupBy(*group_keys).agg(
        F.struct(
            *[F.sum(column).alias(column) for column in (*measures, _ROW_COUNT_COLUMN)]
        ).alias("state")
    )

    def emit_changed_totals(batch: DataFrame, batch_id: int) -> None:
        after = {
            column: F.max(F.col("state")[column])
            for column in (*measures, _ROW_COUNT_COLUMN)
        }
        before = F.struct(
            *[(after[column] - F.sum(column)).alias(column) for column in measures]
        )
        groups = batch.groupBy(*group_keys).agg(
            F.when(after[_ROW_COUNT_COLUMN] > F.sum(_ROW_COUNT_COLUMN), before).alias(
                "before"
            ),
            F.struct(*[after[column].alias(column) for column in measures]).alias(
                "after"
            ),
        )
        handler(groups.filter(~F.col("before").eqNullSafe(F.col("after"))), batch_id)

    job.each_batch(name, union_streams(running_totals, deltas), emit_changed_totals)


def live_count() -> Column:
    """Return an aggregate over signed changes that counts the live rows."""
    return F.sum("weight")


def live_sum(value: Column) -> Column:
    """Return an aggregate over signed changes that sums ``value`` across the live rows."""
    return F.sum(F.col("weight") * value)
