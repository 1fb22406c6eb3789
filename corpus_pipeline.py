"""Build a training mix from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
materialized as Parquet in the shared directory, so losing an executor never recomputes an earlier
stage. Every stage processes full texts of any length, passes extra columns through, keeps or drops
duplicate rows together as one document, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.llm.columns import has_word
from retally.llm.decontamination import drop_contaminated
from retally.llm.language import fit_language_model, identify_languages
from retally.llm.line_dedup import remove_repeated_lines
from retally.llm.mixing import apply_mix, plan_mix
from retally.llm.queries import read_table, build_round_robin_weights
from retally.llm.simhash import drop_near_duplicates
from retally.scratch import materialize, table_chain
from retally.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labeled languages or contain no letters.

    This includes null and empty texts. A null ``lang`` only excludes the row from model training.
    """
    packed_df = docs.select("text", F.struct("*").alias("row"))
    return (
        identify_languages(packed_df, fit_language_model(docs))
        .filter(~F.col("rejected"))
        .select("row.*")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, recompute ``n_chars``, and drop documents left with no words.

    The document with the lowest ID keeps the passage. Null and empty texts pass through unchanged.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    unchanged = F.col("n_removed") == 0
    overrides = {
        "text": F.col("text"),
        "n_chars": F.when(unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
    }
    columns = [
        overrides.get(name, F.col("row")[name]).alias(name) for name in docs.columns
    ]
    return deduped_df.filter(unchanged | has_word(F.col("text"))).select(columns)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Null and blank texts form a single cluster. Rows with a null ID are kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain all of a shorter item.

    Null and empty texts are kept. Null and empty items match nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; ``copy`` indexes a document's copies.

    Null is treated as a separate source. Null and empty texts count as zero words and are sampled
    at their source's rate. An existing ``copy`` column is overwritten.
    """
    return apply_mix(docs, plan_mix(docs, build_round_robin_weights(docs)))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    with table_chain() as release_previous_tables:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
            release_previous_tables()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
