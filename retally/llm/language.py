"""Nearest-centroid language identification on TF-IDF vectors of character n-grams.

Each language has several centroids, fitted with spherical k-means, to cover multiple scripts or
styles. A text is rejected if it is much further from its nearest centroid than that language's
training texts of similar length. The threshold depends on length because short texts are far from
every centroid, even in a known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retally.llm.columns import with_struct_fields
from retally.llm.tasks import to_matrix, collect_arrays, map_texts
from retally.operators.ranking import top_n_per_group

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 15
# A text with n n-grams falls in length bucket floor(log2(n)).
_NUM_LENGTH_BUCKETS = 34
# Rejection thresholds use this quantile of cosine similarity, over a minimum number of distinct texts.
_REJECTION_QUANTILE = 0.1
_MIN_TEXTS_PER_POOL = 30
# Cosine similarities are binned in steps of 0.01 to bound the data collected to the driver.
_NUM_COSINE_BINS = 100
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized ``centroids``, one per column, and the language of each.

    ``max_distances`` holds the maximum accepted cosine distance per language and length bucket.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    max_distances: dict[str, np.ndarray]

    def nearest(self, text: bytes) -> tuple[str, float, int] | None:
        """Return the nearest centroid's language and cosine similarity, and the text's length bucket."""
        features, counts = _count_ngrams(text)
        if not len(features) or not self.languages:
            return None
        cosines = _l2_normalize(counts * self.idf[features]) @ self.centroids.take(
            features, axis=0
        )
        best = cosines.argmax()
        return (
            self.languages[best],
            min(float(cosines[best]), 1.0),
            int(counts.sum()).bit_length() - 1,
        )

    def identify(self, text: bytes) -> tuple[str, float, bool]:
        match = self.nearest(text)
        if match is None:
            return UNDETERMINED, 0.0, True
        language, cosine, bucket = match
        return language, cosine, bool(1 - cosine > self.max_distances[language][bucket])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected`` columns.

    Rejected texts are still assigned their nearest language, with ties broken alphabetically. Null
    texts, texts without letters, and all texts under an empty model are labelled ``und``, scored 0
    and rejected. Predictions depend only on the full text, so duplicate rows get identical results.
    """
    return with_struct_fields(
        docs, map_texts(model.identify, _PREDICTION_SCHEMA, "text")
    )


def fit_language_model(
    docs: DataFrame,
    num_centroids: int = 4,
    sample_size: int = 500,
    min_similarity_ratio: float = 0.6,
    max_languages: int = 250,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and a ``text`` containing at least one letter.

    Document frequencies and rejection thresholds are computed from all such rows. Centroids are
    fitted on at most ``sample_size`` distinct texts per language. A text is accepted if its cosine
    similarity is at least ``min_similarity_ratio`` times the 10th percentile for its language and
    length. The default allows for an even mix of two known languages, which reaches about 0.7.
    Each centroid takes 128 KB in every task, so more than ``max_languages`` labels raise ``ValueError``.
    """
    has_letter = F.col("text").rlike(r"\p{L}")
    examples = docs.filter(F.col("lang").isNotNull() & has_letter).select(
        "lang", "text"
    )
    stats_df = examples.groupBy("lang").agg(
        F.count("*"), F.approx_count_distinct("text")
    )
    language_stats = stats_df.limit(max_languages + 1).collect()
    if len(language_stats) > max_languages:
        raise ValueError(
            f"the documents have more than max_languages={max_languages} languages"
        )
    if not language_stats:
        return LanguageModel(
            np.ones(_NUM_FEATURES), np.zeros((_NUM_FEATURES, 0)), [], {}
        )

    idf = _compute_idf(
        examples, total=sum(row_count for _, row_count, _ in language_stats)
    )
    sample = _sample_per_language(
        examples,
        {language: distinct_count for language, _, distinct_count in language_stats},
        sample_size,
    )
    model = LanguageModel(
        idf, *_fit_centroids(sample, idf, num_centroids), max_distances={}
    )
    histograms = _compute_cosine_histograms(examples, model)
    return replace(
        model,
        max_distances={
            language: 1
            - min_similarity_ratio * _compute_cosine_thresholds(histograms[language])
            for language in histograms
        },
    )


def _count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of the lowercased text and their counts, treating non-letters as separators."""
    padded = f" {text.decode(errors='replace').lower()} "
    codes = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codes.view("<U1"))
    if not is_letter.any():
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    codes = (codes * is_letter)[is_letter | np.append(True, is_letter[:-1])] + 1
    hashes = [codes * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ codes[length:]) * _HASH_MULTIPLIER
        )
    # Drop separator unigrams: they occur in every script and would inflate the similarity of all texts.
    hashes[0] = hashes[0][codes > 1]
    features, counts = np.unique(
        np.concatenate(hashes) >> (32 - _FEATURE_BITS), return_counts=True
    )
    return features.astype(np.int32), counts.astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=-1, keepdims=True))


def _compute_idf(examples: DataFrame, total: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_counts[_count_ngrams(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    binary_texts = examples.select(F.col("text").cast("binary"))
    partial_counts = binary_texts.mapInArrow(
        count_doc_frequencies, "feature bigint, texts bigint"
    )
    features, counts = collect_arrays(partial_counts.groupBy("feature").sum("texts"))
    doc_frequencies = np.bincount(features, counts, _NUM_FEATURES)
    return (1 + np.log((1 + total) / (1 + doc_frequencies))).astype(np.float32)


def _sample_per_language(
    examples: DataFrame, distinct_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Return the n-grams of up to ``sample_size`` distinct texts per language, sampled by text hash."""
    sampling_rates = [
        F.lit(item)
        for language, distinct_count in distinct_counts.items()
        for item in (language, 1.5 * sample_size / distinct_count)
    ]
    hashed = examples.withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5)
    sampled = hashed.filter(
        F.col("lot") <= F.create_map(*sampling_rates)[F.col("lang")]
    ).distinct()
    ngrams = map_texts(
        _count_ngrams, "features array<int>, counts array<float>", "text"
    )
    return top_n_per_group(
        with_struct_fields(sampled, ngrams).drop("text"),
        ["lang"],
        [F.col("lot")],
        sample_size,
    )


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, num_centroids: int
) -> tuple[np.ndarray, list[str]]:
    def cluster_texts(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("position")
        vectors = np.zeros((len(texts), _NUM_FEATURES), np.float32)
        for vector, features, counts in zip(
            vectors, texts["features"].to_numpy(), texts["counts"].to_numpy()
        ):
            vector[features] = _l2_normalize(counts * idf[features])
        sums = _spherical_kmeans(vectors, num_centroids)
        languages = [texts["lang"][0].as_py()] * len(sums)
        return pa.table(
            {"lang": languages, "number": np.arange(len(sums)), "total": list(sums)}
        )

    clusters = sample.groupBy("lang").applyInArrow(
        cluster_texts, "lang string, number bigint, total array<float>"
    )
    cluster_table = clusters.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    sums = to_matrix(cluster_table["total"].combine_chunks(), _NUM_FEATURES)
    languages, language_ids = np.unique(
        cluster_table["lang"].to_numpy(), return_inverse=True
    )
    # Drop clusters that are closer to another language than to their own, as they consist of mislabelled texts.
    language_centroids = _l2_normalize(
        np.stack(
            [
                sums[language_ids == language_id].sum(axis=0)
                for language_id in range(len(languages))
            ]
        )
    )
    cosines = _l2_normalize(sums) @ language_centroids.T
    is_valid = np.isclose(
        cosines[np.arange(len(sums)), language_ids], cosines.max(axis=1)
    )
    return np.ascontiguousarray(_l2_normalize(sums[is_valid]).T), list(
        languages[language_ids[is_valid]]
    )


def _spherical_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return the sum of each cluster's unit vectors. The input is in random order, so its first rows are the seeds."""
    sums = vectors[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (vectors @ _l2_normalize(sums).T).argmax(axis=1)
        sums = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
    return sums


def _compute_cosine_histograms(
    examples: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Count distinct texts by predicted language, length bucket and cosine similarity bin."""
    matches = with_struct_fields(
        examples,
        map_texts(model.nearest, "lang string, cosine double, band int", "text"),
    )
    cosine_bin = F.round(F.col("cosine") * _NUM_COSINE_BINS).cast("int")
    bin_counts = matches.groupBy("lang", "band", cosine_bin).agg(
        F.count_distinct(F.xxhash64("text"))
    )
    histograms = {
        language: np.zeros((_NUM_LENGTH_BUCKETS, _NUM_COSINE_BINS + 1), np.int64)
        for language in model.languages
    }
    for language, bucket, bin_index, text_count in bin_counts.collect():
        if language is not None:
            histograms[language][bucket, bin_index] = text_count
    return histograms


def _compute_cosine_thresholds(histogram: np.ndarray) -> np.ndarray:
    """Return the rejection quantile of one language's cosine similarities for each length bucket."""
    points = [(0, 0.0)]
    for start, end in _pool_length_buckets(histogram.sum(axis=1)):
        median_bucket = start + _find_quantile_bin(
            histogram[start:end].sum(axis=1), 0.5
        )
        # Similarity rises with length, so a pool's quantile falling below the cumulative one indicates noisy data.
        threshold_bin = max(
            _find_quantile_bin(
                histogram[first_bucket:end].sum(axis=0), _REJECTION_QUANTILE
            )
            for first_bucket in (start, 0)
        )
        points.append((median_bucket, threshold_bin / _NUM_COSINE_BINS))
    return np.interp(np.arange(_NUM_LENGTH_BUCKETS), *zip(*points))


def _pool_length_buckets(text_counts: np.ndarray) -> list[tuple[int, int]]:
    """Merge adjacent buckets into ranges with enough texts each, or one range if there are too few overall."""
    edges = [0]
    for bucket in range(1, _NUM_LENGTH_BUCKETS):
        if (
            min(text_counts[edges[-1] : bucket].sum(), text_counts[bucket:].sum())
            >= _MIN_TEXTS_PER_POOL
        ):
            edges.append(bucket)
    return list(pairwise([*edges, _NUM_LENGTH_BUCKETS])) if text_counts.any() else []


def _find_quantile_bin(counts: np.ndarray, quantile: float) -> int:
    """Return the histogram bin of a quantile. The rank is rounded up, so the lowest of several values is never used."""
    return int(
        counts.cumsum().searchsorted(
            np.ceil(quantile * (counts.sum() - 1)), side="right"
        )
    )
