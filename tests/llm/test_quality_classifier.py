"""Tests for the quality classifier against exact kernels, reference fits and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from retally.llm import queries
from retally.llm.quality_classifier import (
    NUM_STATISTICS,
    FourierFeatures,
    classify_quality,
    fit_quality_model,
    fit_isotonic_curve,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_folds,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_sorted_rows


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 4))
    features = FourierFeatures(np.zeros(4), rng.normal(size=(4, 5000)) / 2)(
        pa.array(list(points))
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2**2))
    assert features @ features.T - 1 == pytest.approx(kernel, abs=0.04)


@pytest.mark.parametrize("seed", range(5))
def test_calibration_matches_exact_isotonic_regression(seed):
    rng = np.random.default_rng(seed)
    scores = np.arange(12.0)
    counts = rng.integers(1, 6, 12)
    positives = rng.binomial(counts, scores / 12)

    def positive_rate(first, last):
        return positives[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(min(positive_rate(a, b) for b in range(i, 12)) for a in range(i + 1))
        for i in range(12)
    ]
    order = rng.permutation(12)
    assert np.interp(
        scores, *fit_isotonic_curve(scores[order], counts[order], positives[order])
    ) == pytest.approx(expected)


def test_distributed_fit_matches_ridge_solution_and_learns_circular_boundary(spark):
    points = np.zeros((600, NUM_STATISTICS), np.float32)
    points[:, :2] = np.random.default_rng(1).normal(size=(600, 2))
    labels = (np.linalg.norm(points, axis=1) < 1.2).astype(int)
    examples = create_dataframe(
        spark,
        zip(points.tolist(), labels.tolist()),
        "statistics array<float>, label int",
    )
    model = fit_quality_model(
        examples.repartition(5), frequencies=32, bandwidth=1.0, ridge=0.5
    )

    features = model.features(pa.array(list(points)))
    assert (features.T @ features + 0.5 * np.eye(65)) @ model.weights == pytest.approx(
        features.T @ labels
    )
    scored = examples.select(
        "label", model.score("statistics")["score"].alias("score")
    ).toPandas()
    assert ((scored.score > 0.5) == scored.label).mean() > 0.95


def test_edge_case_row_scores_depend_only_on_text(spark):
    clean_texts = [generate_prose(seed, 40 + 9 * seed) for seed in range(40)]
    texts = [
        *clean_texts,
        *(text.upper().replace(" ", "$$$ ") for text in clean_texts),
        *EDGE_CASE_TEXTS,
        generate_prose(0, 300_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    labels = [
        *((doc_id, int(doc_id < 40)) for doc_id in range(1, 79)),
        (1, 1),
        (79, None),
        (79, 7),
        (None, 0),
        (999, 0),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, rows, DOCS_SCHEMA), "score", "statistics"
    )
    scored = collect_sorted_rows(
        classify_quality(docs, create_dataframe(spark, labels, LABELS_SCHEMA)),
        "doc_id",
        "score",
    )
    scores = dict(scored)
    assert len(scored) == len(rows)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] > 0.7 > scores[79]
    assert [scores[None], scores[81], scores[82]] == pytest.approx(
        [scores[0], scores[80], scores[80]], abs=1e-12
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)]
)
def test_too_few_labels_yield_constant_score(spark, labels, score):
    scored = classify_quality(
        make_documents_df(spark, ["a b", None]),
        create_dataframe(spark, labels, LABELS_SCHEMA),
    )
    assert collect_sorted_rows(scored, "doc_id", "score") == [(0, score), (1, score)]


def test_empty_input(spark):
    assert (
        classify_quality(
            make_documents_df(spark, []),
            create_dataframe(spark, [(1, 1)], LABELS_SCHEMA),
        ).collect()
        == []
    )


def test_held_out_accuracy_and_calibration(spark, medium_data):
    scored = queries.quality_scores(spark, medium_data).toPandas()
    assert sorted(scored.doc_id) == sorted(table(medium_data, "documents").doc_id)
    assert (scored.held_out == (assign_folds(scored.doc_id, 4) == 2)).all()
    assert (scored.predicted == (scored.score >= 0.7)).all()
    test_set = scored[scored.held_out].merge(table(medium_data, "labels"))
    assert (test_set.predicted == test_set.quality).groupby(
        test_set.quality
    ).mean().min() > 0.85
    assert ((test_set.score - test_set.quality) ** 2).mean() < 0.03
