"""Tests for archiving and auditing captured messages. Topics and messages are synthetic."""

import pytest

from retally.plans import archive
from retally.sources.files import Folder
from retally.sources.logs import read_log
from tests.support import (
    append_file,
    create_dataframe,
    make_record,
    collect_sorted_rows,
)

SPECIAL_TOPIC_NAMES = [
    "",
    "_hidden",
    ".",
    "a/b",
    "a%2Fb",
    "A b*~=",
    "{é}",
    "__HIVE_DEFAULT_PARTITION__",
]


def make_message(message_id, topic, partition, offset, ts_ms=0, key=None, value=None):
    return message_id, topic, partition, offset, *make_record(0, value, ts_ms, key)[1:]


def append_messages(input_dir, messages):
    append_file(input_dir, messages, archive.MESSAGE_SCHEMA)


def test_incremental_archive_is_idempotent_after_partial_failure(spark, tmp_path):
    input_dir = str(tmp_path / "messages")
    archive_dir = str(tmp_path / "archive")
    append_messages(
        input_dir,
        [
            make_message(7, "t", 1, 0, 5, value="c"),
            make_message(8, "t", 0, 900, 5, value="b"),
        ],
    )
    append_messages(
        input_dir,
        [
            make_message(9, "t", 2, 4, 1, value="a"),
            make_message(1, "u", 0, 0, 1, value=""),
        ],
    )
    archive.archive_topics(spark, input_dir, archive_dir)
    append_messages(
        input_dir,
        [make_message(2, "t", 0, 901, 6, value="c"), make_message(3, "u", 0, 1, 6)],
    )

    original_move_to = Folder.move_to

    def fail_after_first_move(self, target):
        original_move_to(self, target)
        raise OSError("failure made up for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail_after_first_move)
        archive.archive_topics(spark, input_dir, archive_dir)
    for _ in range(2):
        archive.archive_topics(spark, input_dir, archive_dir)
    assert collect_sorted_rows(
        read_log(spark, archive.topic_log_path(archive_dir, "t")), "seq", "value"
    ) == list(enumerate("abcc", 1))
    assert collect_sorted_rows(
        read_log(spark, archive.topic_log_path(archive_dir, "u")), "seq", "value"
    ) == [(1, ""), (2, None)]


def test_special_topic_names_get_separate_logs(spark, tmp_path):
    input_dir = str(tmp_path / "messages")
    archive_dir = str(tmp_path / "archive")
    append_messages(
        input_dir,
        [
            make_message(i, topic, 0, 0, value=topic)
            for i, topic in enumerate(SPECIAL_TOPIC_NAMES)
        ],
    )
    archive.archive_topics(spark, input_dir, archive_dir)
    for topic in SPECIAL_TOPIC_NAMES:
        assert collect_sorted_rows(
            read_log(spark, archive.topic_log_path(archive_dir, topic)), "seq", "value"
        ) == [(1, topic)]


def test_audit_handles_gaps_across_offset_ranges_duplicate_offsets_and_multi_partition_keys(
    spark,
):
    message_specs = [
        *(
            ("t", 0, offset, key)
            for offset, key in [
                (5, ""),
                (5, None),
                (9, "k"),
                (2**33, "k"),
                (2**33 + 1, "K"),
            ]
        ),
        ("t", 1, 7, "k"),
        ("u", 1, 0, ""),
        ("u", 2, 3, None),
    ]
    rows = [
        make_message(i, topic, partition, offset, key=key)
        for i, (topic, partition, offset, key) in enumerate(message_specs)
    ]
    assert collect_sorted_rows(
        archive.audit_partitions(create_dataframe(spark, rows, archive.MESSAGE_SCHEMA))
    ) == [
        ("t", 0, 5, 5, 2**33 + 1, 2**33 - 7, 2**33 - 10, 1, 3, 1),
        ("t", 1, 1, 7, 7, 0, 0, 0, 1, 1),
        ("u", 1, 1, 0, 0, 0, 0, 0, 1, 0),
        ("u", 2, 1, 3, 3, 0, 0, 1, 0, 0),
    ]
