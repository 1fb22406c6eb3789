"""Tests for commits, keyed tables, topics, log replay and scratch tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from retally import scratch
from retally.sources import replay
from retally.sources.commits import AppendOnlyTable
from retally.sources.logs import read_log
from retally.sources.tables import Bucketing, KeyedTable, bucket_by_hash
from retally.sources.topics import FolderTopics
from tests.support import create_dataframe, lines, collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value string"


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "log"), "id bigint")
    failing_df = spark.range(10).filter(F.assert_true(F.col("id") < 9).isNull())
    with pytest.raises(PySparkException):
        table.commit(failing_df, "first")
    assert table.read().count() == 0
    table.commit(spark.range(10), "first")
    table.commit(spark.range(10), "first")
    assert table.read().count() == 10


def test_compaction_preserves_rows_and_commit_history(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"], max_upserts=2
    )
    upserts = {
        "day-1": [("a", "1"), ("b", "1")],
        "day-2": [("a", None)],
        "day-3": [("c", "3")],
    }
    for commit_name, rows in [
        *upserts.items(),
        *upserts.items(),
        ("day-4", [("b", "4")]),
    ]:
        table.upsert(create_dataframe(spark, rows, KEY_VALUE_SCHEMA), commit_name)

    assert collect_sorted_rows(table.read()) == [("a", None), ("b", "4"), ("c", "3")]
    assert collect_sorted_rows(
        table.read(matching=create_dataframe(spark, [("b",)], "key string"))
    ) == [("b", "4")]
    assert collect_sorted_rows(table.written_by("day-2")) == [("a", None)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_compacts_only_buckets_at_upsert_limit(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        Bucketing("length", F.length("key")),
        max_upserts=1,
    )
    upserts = {
        "one": [("a", "1"), ("b", "1"), ("cc", "1")],
        "two": [("a", "2")],
        "three": [("cc", "3")],
    }
    for commit_name, rows in upserts.items():
        table.upsert(create_dataframe(spark, rows, KEY_VALUE_SCHEMA), commit_name)
        table.discard_superseded()
    assert collect_sorted_rows(table.written_by("before-three")) == [
        ("a", "2"),
        ("b", "1"),
    ]
    assert collect_sorted_rows(table.read()) == [("a", "2"), ("b", "1"), ("cc", "3")]
    assert [table.has(commit_name) for commit_name in upserts] == [True, False, True]


def test_read_raises_on_bucketing_mismatch(spark, tmp_path):
    KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], bucket_by_hash("key", 2)
    ).upsert(create_dataframe(spark, [("a", "1")], KEY_VALUE_SCHEMA), "one")
    with pytest.raises(ValueError, match="not in buckets by key_hash_of_4"):
        KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], bucket_by_hash("key", 4)
        ).read()


def test_table_instance_discards_only_its_own_superseded_commits(spark, tmp_path):
    def upsert_and_clean_up(table, *commit_names):
        for commit_name in commit_names:
            table.upsert(
                create_dataframe(spark, [(commit_name, "x")], KEY_VALUE_SCHEMA),
                commit_name,
            )
            table.discard_superseded()

    upsert_and_clean_up(
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]), "a"
    )
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_upserts=1)
    upsert_and_clean_up(table, "b", "c")
    assert [table.has(commit_name) for commit_name in "abc"] == [True, False, True]
    assert collect_sorted_rows(table.read(), "key") == [("a",), ("b",), ("c",)]


def test_retried_batch_skips_already_committed_topics(spark, tmp_path):
    sink = FolderTopics(spark, str(tmp_path))
    records_df = create_dataframe(
        spark,
        [("one", "k", "1"), ("two:2", "k", "2")],
        f"topic string, {KEY_VALUE_SCHEMA}",
    )
    sink.publish(records_df.filter("topic = 'one'"), batch_id=0)
    sink.publish(records_df, batch_id=0)
    assert collect_sorted_rows(sink.topic("one").read()) == [("k", "1")]
    assert collect_sorted_rows(sink.topic("two:2").read()) == [("k", "2")]


def test_replay_delivers_records_exactly_once_in_order(spark, tmp_path):
    log_df = create_dataframe(spark, lines(*"abcdefghijkl"))
    deliveries = replay.deliver(
        log_df, replay.build_range_predicates(log_df, "seq", 3), str(tmp_path)
    )
    snapshots = [
        collect_sorted_rows(read_log(spark, str(tmp_path)), "seq") for _ in deliveries
    ]
    assert snapshots == [[(seq,) for seq in range(1, end + 1)] for end in (4, 8, 12)]


def get_input_files(df):
    return [Path(file.removeprefix("file://")) for file in df.inputFiles()]


def test_table_chain_retains_only_last_table_until_outer_scope_exits(spark):
    def write_scratch_table():
        return get_input_files(scratch.materialize(spark.range(3)))[0]

    with scratch.short_lived_tables():
        with scratch.table_chain() as release_earlier:
            files = [write_scratch_table(), write_scratch_table()]
            release_earlier()
            assert [file.exists() for file in files] == [False, True]
            files.append(write_scratch_table())
        assert [file.exists() for file in files] == [False, False, True]
    assert not files[-1].exists()


def test_scratch_tables_use_checkpoint_dir_and_scoped_tables_are_deleted(spark):
    retained_files = get_input_files(scratch.materialize(spark.range(3)))
    with scratch.short_lived_tables():
        scoped_files = get_input_files(scratch.materialize(spark.range(3)))
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in retained_files
    )
    assert all(file.exists() for file in retained_files)
    assert scoped_files and not any(file.exists() for file in scoped_files)


def test_cluster_requires_checkpoint_dir():
    class FakeClusterSession:
        master = "yarn"
        conf = {}

        @property
        def sparkContext(self):
            return self

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(FakeClusterSession())
