"""A primary-key table with upsert support, stored as plain Parquet."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from retally.operators.changelog import get_latest_records
from retally.sources.commits import AppendOnlyTable

_VERSION_COLUMN = "_version"
_FULL = "full"
_UPSERT = "upsert"
_COMPACTED = "compacted"


class Bucketing(NamedTuple):
    """An integer bucket ``number`` derived from key columns.

    ``name`` is used as the partition column name, so a change of bucketing can be detected.
    """

    name: str
    number: Column


def bucket_by_hash(key_column: str, buckets: int) -> Bucketing:
    """Return a bucketing that hashes ``key_column`` into the given number of ``buckets``."""
    return Bucketing(
        f"{key_column}_hash_of_{buckets}",
        F.pmod(F.xxhash64(key_column), F.lit(buckets)),
    )


class KeyedTable:
    """A merge-on-read table: upserts store only their own rows, and reads return the latest row per key.

    Writes are idempotent by name, so an interrupted or repeated merge is safe to rerun. Rows are
    partitioned into one folder per bucket, and ``bucketing`` must not change for the lifetime of
    the table. A merge reads only the affected buckets, and each bucket is compacted independently
    after ``max_upserts`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        bucketing: Bucketing | None = None,
        max_upserts: int = 24,
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.bucketing = bucketing
        self.max_upserts = max_upserts
        versioned_schema = StructType(
            [*self.schema, StructField(_VERSION_COLUMN, LongType())]
        )
        self._commits = AppendOnlyTable(spark, path, versioned_schema)
        self._made: set[str] = set()
        self._listings: dict[str, set[int]] = {}

    def has(self, write_name: str) -> bool:
        """Return whether a write with this name has been committed."""
        return bool(self._commits_named(write_name))

    def buckets(self) -> list[int]:
        """Return the non-empty buckets in sorted order."""
        return sorted(self._commits_by_bucket())

    def upsert(self, df: DataFrame, write_name: str) -> None:
        """Upsert ``df``, which must have at most one row per key."""
        to_compact = [
            bucket
            for bucket, commits in self._commits_by_bucket().items()
            if len(commits) > self.max_upserts
        ]
        if to_compact and not self.has(write_name):
            self._write(
                self.read(buckets=to_compact), _COMPACTED, f"before-{write_name}"
            )
        self._write(df, _UPSERT, write_name)

    def replace(self, df: DataFrame, write_name: str) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, _FULL, write_name)

    def read(
        self, matching: DataFrame | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to ``buckets`` or to the keys in ``matching``.

        ``matching`` is a materialized table of key columns and must include the bucketing columns.
        The semi join runs before deduplication, so only matching rows are aggregated.
        """
        bucket_commits = self._commits_by_bucket()
        if (
            bucket_commits
            and buckets is None
            and matching is not None
            and self.bucketing is not None
        ):
            buckets = matching.agg(F.collect_set(self.bucketing.number)).first()[0]
        if buckets is not None:
            bucket_commits = {
                bucket: bucket_commits[bucket]
                for bucket in buckets
                if bucket in bucket_commits
            }
        df = self._commits.read(self._folders(bucket_commits))
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if any(len(commits) > 1 for commits in bucket_commits.values()):
            df = get_latest_records(df, self.keys, order=_VERSION_COLUMN)
        return df.select(self.schema.names)

    def written_by(self, write_name: str) -> DataFrame:
        """Return the rows committed by the named write."""
        return self._commits.read(self._commits_named(write_name)).drop(_VERSION_COLUMN)

    def stream_of(self, write_name: str) -> DataFrame:
        """Return the rows of :meth:`written_by` as a stream, for bootstrapping a query's state."""
        (commit,) = self._commits_named(write_name)
        return AppendOnlyTable(
            self._commits.spark, (self._commits.folder / commit).path, self.schema
        ).stream()

    def discard_superseded(self) -> None:
        """Delete the superseded commits created by this instance, always keeping the latest commit.

        Deleted writes are no longer recognized on retry. This is safe for a streaming query, which
        only ever retries its last batch.
        """
        for commit in self._made.difference(
            *self._commits_by_bucket().values(), self._commits.names()[-1:]
        ):
            (self._commits.folder / commit).remove()
            self._made.remove(commit)
            self._listings.pop(commit, None)

    def _write(self, df: DataFrame, commit_type: str, write_name: str) -> None:
        if not re.fullmatch(r"[\w.-]+", write_name):
            raise ValueError(
                f"{write_name!r} may hold only letters, digits, '_', '.' and '-'"
            )
        if self.has(write_name):
            return
        commits = self._commits.names()
        version = int(commits[-1].split("-")[0]) + 1 if commits else 0
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        versioned_df = df.select(
            *columns, F.lit(version).cast("bigint").alias(_VERSION_COLUMN)
        )
        commit = f"{version:012d}-{commit_type}-{write_name}"
        if self.bucketing is None:
            self._commits.commit(versioned_df, commit)
        else:
            # Rebalancing keeps the file count per bucket low while still splitting skewed buckets.
            bucketed_df = versioned_df.withColumn(*self.bucketing).hint(
                "rebalance", F.col(self.bucketing.name)
            )
            self._commits.commit(bucketed_df, commit, folders=[self.bucketing.name])
        self._made.add(commit)

    def _commits_named(self, write_name: str) -> list[str]:
        return [
            commit
            for commit in self._commits.names()
            if commit.split("-", 2)[2] == write_name
        ]

    def _buckets_in(self, commit: str) -> set[int]:
        if self.bucketing is None:
            return {0}
        if commit not in self._listings:
            partitions = [
                folder.partition("=")
                for folder in (self._commits.folder / commit).names()
            ]
            if any(column != self.bucketing.name for column, _, _ in partitions):
                raise ValueError(
                    f"{self._commits.folder.path} is not in buckets by {self.bucketing.name}"
                )
            self._listings[commit] = {int(bucket) for _, _, bucket in partitions}
        return self._listings[commit]

    def _commits_by_bucket(self) -> dict[int, list[str]]:
        """Map each bucket to the commits that may contain its current rows."""
        bucket_commits = defaultdict(list)
        for commit in self._commits.names():
            commit_type = commit.split("-")[1]
            if commit_type == _FULL:
                bucket_commits.clear()
            for bucket in self._buckets_in(commit):
                bucket_commits[bucket] = (
                    [*bucket_commits[bucket], commit]
                    if commit_type == _UPSERT
                    else [commit]
                )
        return dict(bucket_commits)

    def _folders(self, bucket_commits: dict[int, list[str]]) -> list[str]:
        """Return the bucket folders to read, or the commit folder when all of its buckets are needed."""
        buckets_by_commit = defaultdict(set)
        for bucket, commits in bucket_commits.items():
            for commit in commits:
                buckets_by_commit[commit].add(bucket)
        folders = []
        for commit, buckets in buckets_by_commit.items():
            read_all = buckets == self._buckets_in(commit)
            folders += (
                [commit]
                if read_all
                else [f"{commit}/{self.bucketing.name}={bucket}" for bucket in buckets]
            )
        return folders
