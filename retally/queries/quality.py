"""Data quality checks and profiling across all four logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.plans import quality
from retally.queries import datasets
from retally.scratch import make_scratch_path
from retally.sources.logs import check_log_schema


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every record that a job cannot process and return the quarantine table."""
    logs = {
        source: datasets.log(spark, data_dir, source) for source in quality.DECODERS
    }
    quarantine_df = quality.quarantine_rejects(
        logs, make_scratch_path(spark, "quarantine")
    )
    return quarantine_df.select(
        "source", "seq", "reason", F.col("value").alias("raw_value")
    )


def strict_input_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each log's schema and report whether the log would pass strict mode."""
    for source in quality.DECODERS:
        check_log_schema(spark, datasets.get_dataset_path(data_dir, source))
    logs = {
        source: datasets.log(spark, data_dir, source) for source in quality.DECODERS
    }
    return quality.audit_logs(logs)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and types in the two logs with JSON payloads."""
    logs = {
        source: datasets.log(spark, data_dir, source) for source in quality.JSON_FIELDS
    }
    return quality.profile_json_fields(logs)


def record_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event-time lateness of each log's records."""
    logs = {
        source: datasets.log(spark, data_dir, source) for source in quality.DECODERS
    }
    return quality.profile_lateness(logs)
