"""Document quality classification by kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, NIPS 2007), so training is
a single aggregation of fixed-size normal equations over all labelled documents. Isotonic regression
then calibrates the ridge scores into probabilities. Texts are read once and never shuffled.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.llm.columns import with_struct_fields
from retally.llm.labels import clean_labels
from retally.llm.tasks import to_matrix, collect_arrays, map_texts
from retally.scratch import materialize

# The fraction of a text in each of these character classes is one statistic.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#*$%&|<>",
    "/\\_=@{}[]",
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in _CHARACTER_CLASSES
    ],
    float,
)
# The character class fractions, plus three length statistics and six word and line ratios.
NUM_STATISTICS = len(_CHARACTER_CLASSES) + 9

# Floor the standard deviation so that a near-constant statistic cannot turn a small difference into
# a huge distance.
_MIN_STDDEV = 0.02
# Ridge scores are clipped and rounded for calibration to bound the table collected to the driver.
_SCORE_RANGE = (-1.0, 2.0)
_SCORE_DECIMALS = 3


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map that approximates a Gaussian kernel, plus a constant bias term."""

    centre: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        angles = (
            to_matrix(statistics, len(self.centre)) - self.centre
        ) @ self.frequencies
        sinusoids = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([sinusoids, np.ones((len(sinusoids), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` over ``features``, and the knots of the calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_chances: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return a struct of the raw ``ridge_score`` and the calibrated ``score``."""

        @F.arrow_udf("ridge_score double, score double")
        def score_batch(batch: pa.Array) -> pa.Array:
            ridge_scores = self.features(batch) @ self.weights
            probabilities = np.interp(
                ridge_scores, self.curve_scores, self.curve_chances
            ).clip(0, 1)
            return pa.StructArray.from_arrays(
                [ridge_scores, probabilities], names=["ridge_score", "score"]
            )

        return score_batch(statistics)


def classify_quality(
    docs: DataFrame, labels: DataFrame, **fit_params: float
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and return ``doc_id``, ``ridge_score`` and ``score``.

    ``score`` is the probability of label 1. ``fit_params`` are passed to :func:`fit_quality_model`.
    Every row is scored, including duplicates and rows with a null id, and identical texts get the
    same score. A null text is scored as an empty string. If there are no usable labels, all scores
    are 0.5.
    """
    statistics_df = materialize(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )
    model = fit_quality_model(
        statistics_df.join(clean_labels(labels), "doc_id"), **fit_params
    )
    return with_struct_fields(statistics_df, model.score("statistics")).drop(
        "statistics"
    )


def text_statistics(text: Column | str) -> Column:
    """Compute length, character and repetition statistics of the full text as an array of floats."""
    return map_texts(_compute_statistics, "array<float>", text)


def fit_quality_model(
    examples: DataFrame,
    frequencies: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all rows of ``statistics`` and ``label``. ``bandwidth`` is in standard deviations."""
    examples = materialize(examples.select("statistics", "label"))
    mean, stddev = _compute_mean_and_stddev(examples)
    directions = np.random.default_rng(seed).standard_normal(
        (NUM_STATISTICS, frequencies)
    )
    feature_map = FourierFeatures(mean, directions / (bandwidth * stddev[:, None]))

    gram, moments = _compute_normal_equations(examples, feature_map)
    # Avoid ``inv``: OpenBLAS's threaded LU can deadlock in a process that has forked, e.g. to start Spark.
    gram_inverse = np.linalg.pinv(
        gram + ridge * np.eye(feature_map.width), hermitian=True
    )
    weights = gram_inverse @ moments
    score_counts_df = _compute_leave_one_out_scores(
        examples, feature_map, weights, gram_inverse
    )
    return QualityModel(
        feature_map, weights, *fit_isotonic_curve(*collect_arrays(score_counts_df))
    )


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA).

    Returns the minimum and maximum score of each pool, and the pool's probability at each of them.
    """
    pools: list[tuple[float, float, float, float]] = []
    for index in np.argsort(scores):
        min_score = scores[index]
        count = float(counts[index])
        positive_count = float(positives[index])
        while pools and pools[-1][3] / pools[-1][2] >= positive_count / count:
            min_score, _, prev_count, prev_positive_count = pools.pop()
            count = count + prev_count
            positive_count = positive_count + prev_positive_count
        pools.append((min_score, scores[index], count, positive_count))
    if not pools:
        return np.zeros(1), np.full(1, 0.5)
    pool_matrix = np.array(pools)
    return pool_matrix[:, :2].ravel(), np.repeat(
        pool_matrix[:, 3] / pool_matrix[:, 2], 2
    )


def _compute_statistics(text: bytes) -> np.ndarray:
    words = text.split()
    if not words:
        return np.zeros(NUM_STATISTICS, np.float32)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_counts = Counter(words)
    num_trigrams = max(len(words) - 2, 0)
    lengths = [len(words), len(text) / len(words), len(words) / len(lines)]
    ratios = [
        *(
            _BYTE_CLASS_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / len(text)
        ),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        sum(count for word, count in word_counts.items() if len(word) <= 3)
        / len(words),
        (num_trigrams - len(set(zip(words, words[1:], words[2:])))) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"!", b"?")) for line in lines) / len(lines),
    ]
    return np.concatenate([np.log(lengths), np.sqrt(ratios)], dtype=np.float32)


def _compute_mean_and_stddev(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    exploded_df = examples.select(F.posexplode("statistics").alias("at", "value"))
    indices, observed_means, observed_stddevs = collect_arrays(
        exploded_df.groupBy("at").agg(F.avg("value"), F.stddev_pop("value"))
    )
    mean, stddev = np.zeros((2, NUM_STATISTICS))
    mean[indices], stddev[indices] = observed_means, observed_stddevs
    return mean, np.maximum(stddev, _MIN_STDDEV)


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y as partial sums per partition, then aggregate them by equation."""
    shape = feature_map.width, feature_map.width + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = np.zeros(shape)
        for batch in batches:
            design_matrix = feature_map(batch["statistics"])
            system[:, :-1] += design_matrix.T @ design_matrix
            system[:, -1] += design_matrix.T @ batch["label"].to_numpy()
        yield pa.record_batch(
            {"equation": np.arange(len(system)), "terms": list(system)}
        )

    partial_sums_df = examples.mapInArrow(
        sum_partition, "equation bigint, terms array<double>"
    )
    summed_terms = vector_to_array(Summarizer.sum(array_to_vector(F.col("terms"))))
    system = np.zeros(shape)
    for equation, terms in zip(
        *collect_arrays(partial_sums_df.groupBy("equation").agg(summed_terms))
    ):
        system[equation] = terms
    return system[:, :-1], system[:, -1]


def _compute_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> DataFrame:
    """Count examples and positive labels, grouped by leave-one-out score.

    That score has a closed form for ridge regression, so calibration needs no held-out labels.
    """

    @F.arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design_matrix = feature_map(statistics)
        leverage = np.einsum("ij,ij->i", design_matrix @ gram_inverse, design_matrix)
        scores = (design_matrix @ weights - leverage * labels.to_numpy()) / (
            1 - leverage
        )
        return pa.array(scores.clip(*_SCORE_RANGE).round(_SCORE_DECIMALS))

    scored_df = examples.select(
        score_leave_one_out("statistics", "label").alias("score"), "label"
    )
    return scored_df.groupBy("score").agg(F.count("*"), F.sum("label"))
