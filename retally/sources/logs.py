"""Message logs stored as Parquet.

A log has one row per record: ``seq`` is its unique sequence number in arrival order, ``ts`` is the
event time, which may be out of order, and ``key`` and ``value`` are nullable strings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from retally.sources.files import Folder

LOG_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("ts", TimestampType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)

BATCH_BYTES_SETTING = "spark.retally.batchBytes"

# Cap the micro-batch size so that a failure reprocesses one batch rather than the whole backlog.
_BATCH_BYTES_PER_CORE = 128 << 20

# By default, the file source skips files that are much older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


class SchemaError(ValueError):
    """Raised when a log's columns or types do not match the expected schema."""


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from a Parquet file, or recursively from a folder."""
    return (
        spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(path)
    )


def stream_log(
    spark: SparkSession,
    path: str,
    options: Mapping[str, str] | None = None,
    schema: StructType | str = LOG_SCHEMA,
    bounded: bool = True,
) -> DataFrame:
    """Stream a log from its earliest record, passing ``options`` to Spark's file source.

    If ``bounded`` is true and ``options`` set no per-trigger limit, micro-batches are capped at
    ``spark.retally.batchBytes``, which defaults to 128 MiB per core.
    """
    if Folder(spark, path).is_file():
        # The file source only accepts folders and globs, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    options = {
        "recursiveFileLookup": "true",
        "maxFileAge": _MAX_FILE_AGE,
        **(options or {}),
    }
    if bounded and not any(name.lower().endswith("pertrigger") for name in options):
        default_batch_bytes = (
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        options["maxBytesPerTrigger"] = spark.conf.get(
            BATCH_BYTES_SETTING, str(default_batch_bytes)
        )
    return spark.readStream.schema(schema).options(**options).parquet(path)


def check_log_schema(spark: SparkSession, path: str) -> None:
    """Raise :class:`SchemaError` if an expected log column is missing or has the wrong type."""
    actual_types = dict(
        spark.read.option("recursiveFileLookup", True).parquet(path).dtypes
    )
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in LOG_SCHEMA
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")
