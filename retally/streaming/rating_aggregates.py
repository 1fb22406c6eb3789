"""Arbitrary aggregates over each group's live ratings, including non-invertible ones such as min and max.

The job keeps a histogram of live ratings by points for each group. A replaced rating can be
retracted from the histogram, and any aggregate can be computed from it at a cost independent of
the number of ratings in the group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.streaming import topics
from retally.streaming.job import Job
from retally.streaming.locations import Output, Source
from retally.streaming.memory import KeyedState
from retally.streaming.ratings import add_point_change_steps
from retally.streaming.records import to_json_records

_HISTOGRAM_SCHEMA = "group string, cells array<struct<points bigint, ratings bigint>>"


def rating_aggregates_job(
    spark: SparkSession,
    source: Source,
    output: Output,
    state: str,
    by: str | Column = "book_id",
    aggregates: Mapping[str, Column] | None = None,
) -> Job:
    """Publish ``aggregates`` as JSON for each group whose live ratings change.

    Aggregates are evaluated over one row per distinct ``points`` value, with its count of live
    ``ratings`` and its ``deviation`` from the group mean. An empty group has one row, with null
    points and 0 ratings. The default aggregates come from :func:`build_dispersion_aggregates`.
    """
    job = Job(spark, output, state)
    histograms = KeyedState(job, "histograms", _HISTOGRAM_SCHEMA, ["group"])
    agg_exprs = [
        aggregate.alias(name)
        for name, aggregate in (aggregates or build_dispersion_aggregates()).items()
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updated_histograms = job.store(_update_histograms(batch))
        if updated_histograms.isEmpty():
            return
        histograms.remember(updated_histograms, batch_id)
        results = (
            _explode_shifted_bins(updated_histograms).groupBy("group").agg(*agg_exprs)
        )
        job.output.publish(
            to_json_records(results, topics.RATING_AGGREGATES, "group"), batch_id
        )

    group_key = (F.col(by) if isinstance(by, str) else by).cast("string").alias("group")
    changes = add_point_change_steps(job, source).select(group_key, "points", "weight")
    job.each_batch("aggregates", histograms.beside(changes), process_batch)
    return job


def build_dispersion_aggregates() -> dict[str, Column]:
    """Return count, population variance, min and max aggregates for :func:`rating_aggregates_job`."""
    count = F.sum("ratings")
    return {
        "count": count,
        "variance": F.zeroifnull(
            F.try_divide(F.sum(F.col("deviation") ** 2 * F.col("ratings")), count)
        ),
        "lowest": F.min("points"),
        "highest": F.max("points"),
    }


def _explode_shifted_bins(histograms: DataFrame) -> DataFrame:
    """Explode histograms into one row per bin, with its deviation from the group mean.

    Points are shifted by the group minimum before casting to double, to preserve precision for large values.
    """

    def offset_from_min(points: Column) -> Column:
        return (points.cast("decimal(20,0)") - F.col("lowest")).cast("double")

    def weighted_sum(value_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "cells",
            F.lit(0.0),
            lambda acc, cell: acc + value_fn(cell) * cell["ratings"],
        )

    mean = F.try_divide(
        weighted_sum(lambda cell: offset_from_min(cell["points"])),
        weighted_sum(lambda cell: F.lit(1)),
    )
    groups = histograms.withColumn("lowest", F.array_min("cells.points")).withColumn(
        "mean", mean
    )
    bins = groups.select("group", "lowest", "mean", F.inline_outer("cells")).fillna(
        {"ratings": 0}
    )
    deviation = offset_from_min(F.col("points")) - F.col("mean")
    return bins.select("group", "points", "ratings", deviation.alias("deviation"))


def _update_histograms(batch: DataFrame) -> DataFrame:
    """Apply the signed changes in ``batch`` to its histogram state rows, and return the affected groups."""
    delta_bins = F.array(
        F.struct("points", F.col("weight").cast("bigint").alias("ratings"))
    )
    bins = (
        batch.select("group", "weight", F.inline(F.coalesce("cells", delta_bins)))
        .groupBy("group", "points")
        .agg(F.sum("ratings").alias("ratings"), F.count("weight").alias("changes"))
    )
    non_empty_bins = F.collect_list(
        F.when(F.col("ratings") > 0, F.struct("points", "ratings"))
    )
    groups = bins.groupBy("group").agg(
        non_empty_bins.alias("cells"), F.sum("changes").alias("changes")
    )
    return groups.filter(F.col("changes") > 0).drop("changes")
