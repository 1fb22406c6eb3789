"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

The data directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each stored as
``<name>.parquet``. The classifier queries hold out and flag one fold of the documents, so that
their accuracy can be measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.llm import measures
from retally.llm.decontamination import find_contamination
from retally.llm.html_text import extract_text
from retally.llm.language import fit_language_model, identify_languages
from retally.llm.line_dedup import remove_repeated_lines
from retally.llm.mixing import plan_mix
from retally.llm.quality_classifier import classify_quality
from retally.llm.quality_rules import REPEATED_PASSAGES, TOO_FEW_WORDS, check_quality
from retally.llm.simhash import find_near_duplicate_groups
from retally.operators.ranking import with_global_position

_REPORTED_MEASURES = {
    "word_chars": measures.word_characters,
    "n_symbols": measures.symbols,
    "n_dup_lines": measures.duplicate_lines,
    "n_repeat_words": measures.repeated_words,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources of ``docs`` in code point order, nulls last."""
    sources_df = with_global_position(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    return sources_df.select(
        "source", ((F.col("position") - 1) % 3 + 1).alias("weight")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 75% of the labels."""
    is_held_out = _is_in_fold(2, of=4)
    labels = _read_training_labels(spark, data_dir, "quality", is_held_out)
    scored_df = classify_quality(read_table(spark, data_dir, "documents"), labels)
    return scored_df.select(
        "doc_id", is_held_out, "score", _predicted_label(0.7), "ridge_score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the declared languages of 80% of the documents."""
    is_held_out = _is_in_fold(0, of=5)
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out, "lang_pred", "score", "rejected"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document passes the prose rules, and whether it fails on length or repetition."""
    checked_df = check_quality(
        read_table(spark, data_dir, "documents"), report=_REPORTED_MEASURES
    )
    n_words = F.col("n_words")
    base_failed = TOO_FEW_WORDS.fails(n_words, n_words) | REPEATED_PASSAGES.fails(
        F.col("n_repeat_words"), n_words
    )
    return checked_df.select(
        "doc_id", n_words, *_REPORTED_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen passages of three or more lines removed."""
    deduplicated_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "text", "n_lines", "n_removed", "removed_spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, build_round_robin_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a digest of the matched item ids."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_count = F.size("item_ids").cast("bigint").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", item_count, digest, "contaminated"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
