"""Materialize intermediate tables on the cluster's shared storage.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive executor
loss, support column pruning, and give the optimizer accurate size statistics. All of them go into
one randomly named folder that this process creates and that is deleted when Spark exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from retally.session import default_settings, is_single_machine
from retally.sources.files import Folder

_RUN_FOLDER = f"retally-{uuid.uuid4().hex}"
_temp_folders: ContextVar[list[Folder] | None] = ContextVar("short_lived", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the path of a folder that is accessible to all executors."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Folder.local_uri(tempfile.gettempdir())


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    run_folder = Folder(spark, get_shared_folder(spark)) / _RUN_FOLDER
    if not run_folder.exists():
        run_folder.create()
        run_folder.remove_on_exit()
    return (run_folder / f"{prefix}-{uuid.uuid4().hex[:12]}").path


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to Parquet and read it back in ``spark``, which defaults to its own session."""
    spark = spark or frame.sparkSession
    path = make_scratch_path(spark, "table")
    _register_for_cleanup([Folder(spark, path)])
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` and delete it on exit. Other tables materialized in the block are kept."""
    spark = frame.sparkSession
    table_folder = Folder(spark, make_scratch_path(spark, "table"))
    try:
        frame.write.parquet(table_folder.path)
        yield spark.read.schema(frame.schema).parquet(table_folder.path)
    finally:
        table_folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def short_lived_tables() -> Iterator[list[Folder]]:
    """Delete the tables materialized in the block on exit. Use this to clean up after a micro-batch."""
    temp_folders: list[Folder] = []
    token = _temp_folders.set(temp_folders)
    try:
        yield temp_folders
    finally:
        _temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


@contextmanager
def table_chain() -> Iterator[Callable[[], None]]:
    """Keep only the last table materialized in the block, for steps that each read just the latest one.

    Yields a function that deletes the earlier tables immediately. Call it between long-running steps.
    """
    with short_lived_tables() as temp_folders:

        def remove_earlier_tables() -> None:
            while len(temp_folders) > 1:
                temp_folders.pop(0).remove()

        yield remove_earlier_tables
        retained_folders = [temp_folders.pop()] if temp_folders else []
    _register_for_cleanup(retained_folders)


def _register_for_cleanup(folders: list[Folder]) -> None:
    temp_folders = _temp_folders.get()
    if temp_folders is not None:
        temp_folders.extend(folders)
