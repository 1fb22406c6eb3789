"""A minimal wrapper around the Hadoop FileSystem API with the operations needed for commits."""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @staticmethod
    def local_uri(path: str) -> str:
        """Return a ``file:`` URI that resolves locally regardless of the default file system."""
        return f"file:{Path(path).resolve()}"

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        self._system.mkdirs(self._handle)

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not exist."""
        self._system.mkdirs(target._handle.getParent())
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Only use on folders that this process created."""
        self._system.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        """Like :meth:`remove`, but deferred until Spark shuts down."""
        self._system.deleteOnExit(self._handle)
