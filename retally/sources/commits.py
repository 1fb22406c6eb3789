"""An append-only Parquet table with one named subfolder per commit.

Rows are written to a hidden staging folder and then renamed into place, so commits are atomic,
and retrying a commit under the same name is a no-op. Like Spark's streaming checkpoints, this
requires atomic renames and a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retally.sources.files import Folder


def format_batch_name(batch_id: int) -> str:
    """Return the commit name for a micro-batch, zero-padded so that names sort in batch order."""
    return f"batch-{batch_id:012d}"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(columns).limit(0)


@contextmanager
def staging_folder(parent: Folder) -> Iterator[Folder]:
    """Yield a unique hidden path under ``parent`` and delete anything left there on exit."""
    staging = parent / f"_staging-{uuid.uuid4().hex}"
    try:
        yield staging
    finally:
        staging.remove()


class AppendOnlyTable:
    """An append-only Parquet table with a fixed schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def names(self) -> list[str]:
        """Return the sorted names of all commits."""
        return self.folder.names()

    def commit(
        self, df: DataFrame, commit_name: str, folders: Sequence[str] = ()
    ) -> None:
        """Append ``df``, partitioned by the ``folders`` columns, unless ``commit_name`` already exists."""
        if (self.folder / commit_name).exists():
            return
        with staging_folder(self.folder) as staging:
            df.write.parquet(staging.path, partitionBy=list(folders) or None)
            staging.move_to(self.folder / commit_name)

    def read(self, commit_names: Sequence[str] | None = None) -> DataFrame:
        """Read the given commits, or all commits by default."""
        if commit_names is None:
            paths = [self.folder.path] if self.folder.exists() else []
        else:
            paths = [(self.folder / name).path for name in commit_names]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths)

    def stream(self, **options: str) -> DataFrame:
        """Stream existing and future commits. A micro-batch reads all new commits made before it starts."""
        self.folder.create()
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.options(**options).parquet(self.folder.path)
