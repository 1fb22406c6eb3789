"""Mix sources to target weights by balanced sampling of whole documents.

A source with a sampling rate of 1.4 includes each document once, and a second time with probability
0.4. The cube method balances those draws so that both word and document totals match their expected
values. Each source is split into blocks that run the flight phase independently. The few units left
undecided are merged into progressively fewer blocks, and only the final block runs the landing
phase. As a result, a source of any size misses its target by less than one document.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retally.llm import cube
from retally.llm.columns import unique_column_name, split_words
from retally.operators.lookup import salted_join
from retally.scratch import materialize

# Undecided units a block carries into the next pass. A higher value gives the landing phase smaller
# documents to finish with.
_MAX_UNDECIDED_PER_BLOCK = 64
# Number of blocks merged into one between passes.
_FAN_IN = 8
# Maximum fraction of all documents per block, so that a large source never bottlenecks on one task.
_BLOCK_FRACTION = 1 / 128


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = 20_000,
) -> DataFrame:
    """Compute the ``copies`` of each document needed to match ``weights`` (``source``, ``weight``).

    The word budget, ``share`` of the corpus's words, is split among the sources by weight. Each
    target is capped at ``max_repeats`` times its source's word count, and the excess is redistributed
    to the other sources by weight. Returns ``doc_id``, ``source``, ``size`` (in words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (words sampled). The result depends on
    ``seed`` and ``block_rows``, but not on row order or partitioning.

    Null is treated as a regular source. Sources without a finite, positive weight are not sampled.
    A null text has size 0. Rows with the same id and source are treated as one document, and their
    sizes are summed.
    """
    doc_sizes = docs.groupBy("doc_id", F.struct("source").alias("stratum"))
    doc_sizes = materialize(
        doc_sizes.agg(F.sum(F.size(split_words("text"))).alias("size"))
    )
    sources_df = doc_sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    sources_df = materialize(_with_targets(sources_df, weights, share, max_repeats))

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = salted_join(
        doc_sizes, sources_df, "stratum", counts=sources_df.select("stratum", "rows")
    ).withColumns(
        {
            "whole": F.floor(sampling_rate),
            "chance": sampling_rate - F.floor(sampling_rate),
            "lot": F.xxhash64(F.lit(seed), "doc_id"),
            "blocks": F.ceil(
                F.greatest(
                    F.col("rows") / block_rows, F.col("row_share") / _BLOCK_FRACTION
                )
            ),
        }
    )
    decided_df = _draw(units.drop("rows", "row_share"))
    copies = F.col("whole") + F.col("chance").cast("bigint")
    sample_cols = copies.alias("copies"), (copies * F.col("size")).alias("taken")
    return decided_df.select(
        "doc_id", "stratum.source", "size", "source_size", "target", *sample_cols
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` as specified by ``plan``, adding a one-based ``copy`` number."""
    key_col = unique_column_name(docs, "_document")
    copies_col = unique_column_name(docs, "_copies")
    join_key = F.struct("doc_id", "source")
    copies_df = plan.filter(F.col("copies") > 0).select(
        join_key.alias(key_col), F.col("copies").alias(copies_col)
    )
    # Use a shuffle hash join on the plan to avoid sorting the texts.
    sampled_df = docs.withColumn(key_col, join_key).join(
        copies_df.hint("shuffle_hash"), key_col
    )
    return sampled_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)


def _with_targets(
    sources_df: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``row_share`` and its word ``target``, allocated by capped, weighted water-filling."""
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < np.inf)).groupBy(
        F.struct("source").alias("stratum")
    )
    weighted_df = sources_df.join(
        valid_weights.agg(F.max(weight).alias("weight")), "stratum", "left"
    )
    weighted_df = materialize(
        weighted_df.fillna({"weight": 0.0}).withColumn(
            "limit", max_repeats * F.col("source_size")
        )
    )
    total_words, total_rows = weighted_df.agg(
        F.zeroifnull(F.sum("source_size")), F.sum("rows")
    ).first()
    target = F.least(
        "limit", F.col("weight") * _solve_water_level(weighted_df, share * total_words)
    )
    return weighted_df.select(
        *sources_df.columns,
        target.alias("target"),
        (F.col("rows") / total_rows).alias("row_share"),
    )


def _solve_water_level(sources_df: DataFrame, word_budget: float) -> float:
    """Find the words per unit of ``weight`` that meet ``word_budget`` with each source capped at ``limit``.

    Each iteration redistributes the excess of the capped sources and needs only two sums, regardless
    of the number of sources. This is Newton's method on a piecewise linear function, so it converges
    exactly in a few iterations.
    """
    level = 0.0
    while True:
        is_capped = F.col("limit") <= F.col("weight") * level
        capped_words = F.zeroifnull(F.sum(F.when(is_capped, F.col("limit"))))
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_level,) = sources_df.agg(
            F.try_divide(word_budget - capped_words, uncapped_weight)
        ).first()
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _draw(units: DataFrame) -> DataFrame:
    """Resolve every inclusion probability (``chance``) to 0 or 1 in O(log ``blocks``) passes."""
    is_decided = F.col("chance").isin(0.0, 1.0)
    decided_dfs: list[DataFrame] = []
    while not decided_dfs or not units.isEmpty():
        blocked_df = units.withColumn("block", F.pmod("lot", "blocks"))
        flight_result_df = materialize(
            blocked_df.groupBy("stratum", "block").applyInArrow(
                _run_block_flight_phase, blocked_df.schema
            )
        )
        decided_dfs.append(flight_result_df.filter(is_decided))
        units = flight_result_df.filter(~is_decided).withColumn(
            "blocks", F.ceil(F.col("blocks") / _FAN_IN)
        )
    return reduce(DataFrame.union, decided_dfs)


def _run_block_flight_phase(units: pa.Table) -> pa.Table:
    units = units.sort_by([("size", "descending"), ("lot", "ascending")])
    probabilities = units["chance"].to_numpy().copy()
    sizes = units["size"].to_numpy().astype(float)
    num_blocks = units["blocks"][0].as_py()
    rng = np.random.default_rng([abs(units["lot"][0].as_py()), num_blocks])
    cube.run_flight_phase(probabilities, sizes, rng, leave=_MAX_UNDECIDED_PER_BLOCK)
    if num_blocks == 1:
        cube.run_landing_phase(probabilities, sizes, rng)
    field_index = units.schema.get_field_index("chance")
    return units.set_column(
        field_index, units.field(field_index), pa.array(probabilities)
    )
