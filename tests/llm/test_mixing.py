"""Tests for cube sampling (balance, inclusion probabilities) and source mixing (targets, copy counts)."""

import random

import numpy as np
import pytest

from retally.llm import cube, queries
from retally.llm.mixing import apply_mix, plan_mix
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import create_dataframe, collect_sorted_rows

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_mixture_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
        }
        targets |= {source: 3 * sizes[source] for source in capped}
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.mark.parametrize("seed", range(40))
def test_flight_phase_preserves_totals_and_landing_error_is_bounded(seed):
    rng = np.random.default_rng(seed)
    size_samples = [
        rng.lognormal(5, 1.5, 3000),
        rng.integers(0, 3, 3000),
        np.full(3000, 7),
        rng.pareto(0.7, 3000),
    ]
    sizes = np.sort(size_samples[seed % 4][: rng.choice([1, 2, 5, 70, 3000])].round())[
        ::-1
    ].astype(float)
    initial_probs = np.full(len(sizes), rng.choice([0.001, 0.3, 0.5, 0.97]))
    probs = initial_probs.copy()
    cube.run_flight_phase(probs, sizes, rng, leave=10)
    assert np.count_nonzero(probs % 1) <= 10
    assert [probs.sum(), probs @ sizes] == pytest.approx(
        [initial_probs.sum(), initial_probs @ sizes]
    )
    cube.run_landing_phase(probs, sizes, rng)
    assert set(probs) <= {0, 1}
    assert abs((probs - initial_probs).sum()) < 2
    assert abs((probs - initial_probs) @ sizes) <= sizes[0] / 2 + 1e-6


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.lognormal(4, 1, 90).round())[::-1]
    initial_probs = rng.random(90)
    trials = np.tile(initial_probs, (400, 1))
    for probs in trials:
        cube.run_flight_phase(probs, sizes, rng, leave=2)
    assert trials.mean(axis=0) == pytest.approx(initial_probs, abs=0.1)


@pytest.mark.usefixtures("small_groups")
def test_skewed_source_stays_balanced_when_split_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "b", "tiny", None], [60, 25, 1, 14], k=3000)
    docs = create_dataframe(
        spark,
        [(i, "w " * rng.randrange(200), source) for i, source in enumerate(sources)],
        SOURCE_DOCS_SCHEMA,
    )
    weights = {"hot": 1.0, "b": 2.0, "tiny": 3.0, None: 1.0}
    plans = [
        plan_mix(
            docs.repartition(n),
            create_dataframe(spark, weights.items(), WEIGHTS_SCHEMA),
            block_rows=300,
        )
        for n in (1, 5)
    ]
    assert collect_sorted_rows(plans[0]) == collect_sorted_rows(plans[1])

    rows = plans[0].collect()
    rows_by_source = {
        source: [row for row in rows if row.source == source] for source in weights
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    assert len(rows) == 3000
    for source, target in reference_mixture_targets(sizes, weights).items():
        source_rows, rate = rows_by_source[source], target / sizes[source]
        assert [(row.source_size, row.target) for row in source_rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(source_rows)
        assert {row.copies for row in source_rows} <= {np.floor(rate), np.ceil(rate)}
        assert abs(sum(row.taken for row in source_rows) - target) <= 100
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 2


def test_handles_edge_case_rows_and_sources(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, None, "x"),
        (3, "", "empty"),
        (4, "w " * 500_000, "unweighted"),
        (5, "d", "negative"),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, rows, SOURCE_DOCS_SCHEMA),
        "size",
        "stratum",
        "copies",
        "_copies",
        "weight",
        "copy",
    )
    plan = plan_mix(
        docs,
        create_dataframe(
            spark,
            [("x", 1.0), ("empty", 1.0), ("negative", -1.0), ("absent", 9.0)],
            WEIGHTS_SCHEMA,
        ),
    )
    assert collect_sorted_rows(plan, "doc_id", "size", "target", "copies") == [
        (None, 1, 15.0, 3),
        (1, 4, 15.0, 3),
        (2, 0, 15.0, 3),
        (3, 0, 0.0, 0),
        (4, 500_000, 0.0, 0),
        (5, 1, 0.0, 0),
    ]
    expected = [
        (doc_id, copy, "extra")
        for doc_id in (None, 1, 2)
        for copy in (1, 2, 3)
        for _ in range(1 + (doc_id == 1))
    ]
    assert (
        collect_sorted_rows(apply_mix(docs, plan), "doc_id", "copy", "_copies")
        == expected
    )


def test_targets_match_reference_when_many_sources_reach_the_cap(spark):
    sizes = {f"site-{i:04}": 1 + i**8 // 10**20 for i in range(1000)}
    docs = create_dataframe(
        spark,
        [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())],
        SOURCE_DOCS_SCHEMA,
    )
    targets = reference_mixture_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sizes)}
    )
    assert dict(
        collect_sorted_rows(
            plan_mix(docs, queries.build_round_robin_weights(docs)), "source", "target"
        )
    ) == pytest.approx(targets)


def test_null_or_non_finite_weight_yields_zero_copies(spark):
    weights = {
        "plain": 1.0,
        "endless": float("inf"),
        "undefined": float("nan"),
        "missing": None,
    }
    docs = create_dataframe(
        spark,
        [(i, "a b", source) for i, source in enumerate(weights)],
        SOURCE_DOCS_SCHEMA,
    )
    plan = plan_mix(
        docs, create_dataframe(spark, weights.items(), WEIGHTS_SCHEMA), share=0.5
    )
    assert collect_sorted_rows(plan, "doc_id", "copies") == [
        (0, 2),
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_empty_input(spark):
    docs = create_dataframe(spark, [], SOURCE_DOCS_SCHEMA)
    assert (
        apply_mix(
            docs, plan_mix(docs, queries.build_round_robin_weights(docs))
        ).collect()
        == []
    )


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    docs = create_dataframe(
        spark,
        [(source,) for source in ("😀", "b", None, "￮", "B", "b")],
        "source string",
    )
    assert dict(collect_sorted_rows(queries.build_round_robin_weights(docs))) == {
        "B": 1,
        "b": 2,
        "￮": 3,
        "😀": 1,
        None: 2,
    }


def test_sample_corpus_mix_meets_reference_targets(spark, medium_data):
    docs = table(medium_data, "documents")
    sizes = (
        docs.text.str.count(r"[^\x20\x09-\x0D]+").groupby(docs.source).sum().to_dict()
    )
    targets = reference_mixture_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    )
    mix = queries.source_mix(spark, medium_data).toPandas()
    by_source = mix.groupby("source")
    assert sorted(mix.doc_id) == sorted(docs.doc_id)
    assert by_source.target.first().to_dict() == pytest.approx(targets)
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert mix.taken.sum() == pytest.approx(mix["size"].sum(), rel=0.01)
