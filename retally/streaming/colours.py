"""Streaming job that counts favourite colours from ``user,colour`` lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.functions.numbers import to_big_endian
from retally.plans.colours import COLOURS, choices, decode_lines
from retally.streaming import topics
from retally.streaming.job import Job
from retally.streaming.locations import Output, Source, open_source
from retally.streaming.records import to_topic_records, union_with_rejects
from retally.streaming.retractions import add_running_totals_step, add_retraction_step


def favourite_colour_job(
    spark: SparkSession,
    source: Source,
    output: Output,
    state: str,
    strict: bool = False,
    allowed: Sequence[str] = COLOURS,
) -> Job:
    """Publish valid choices keyed by user, and each colour's user count as an 8-byte big-endian integer."""

    def build_changelog(lines: DataFrame) -> DataFrame:
        return choices(lines, allowed).drop("ts")

    def build_updates_and_rejects(lines: DataFrame) -> DataFrame:
        updates = to_topic_records(
            choices(lines, allowed),
            topics.COLOUR_UPDATES,
            "user_name",
            "colour",
            "seq",
            "ts",
        )
        return union_with_rejects(updates, lines, topics.COLOUR_REJECTS)

    def publish_counts(changed_totals: DataFrame, batch_id: int) -> None:
        encoded_count = to_big_endian(F.col("after.users"))
        job.output.publish(
            to_topic_records(
                changed_totals, topics.COLOUR_COUNTS, "colour", encoded_count
            ),
            batch_id,
        )

    job = Job(spark, output, state)
    decoded = decode_lines(open_source(spark, source))
    staged = job.stage(
        "choices",
        decoded,
        keep=build_changelog,
        publish=build_updates_and_rejects,
        strict=strict,
    )
    changes = add_retraction_step(
        job, "current-colours", staged, ["user_name"], "colour"
    )
    add_running_totals_step(
        job, "counts", changes, ["colour"], {"users": F.lit(1)}, publish_counts
    )
    return job
