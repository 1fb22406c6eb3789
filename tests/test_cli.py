"""Tests for the command-line interface."""

import pytest

from retally.cli import main
from retally.functions.clock import HOUR_MS
from retally.plans import archive
from retally.plans.outbox import SEND_SCHEMA
from retally.sources.logs import read_log
from retally.sources.topics import FolderTopics
from retally.streaming import topics
from retally.streaming.activity import read_windowed_counts
from tests import awkward
from tests.support import (
    make_action,
    append_file,
    lines,
    make_payment,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("two_partitions")


def test_list_describes_jobs_and_reports(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    assert "rating-stats" in listing
    assert "book_rating_stats" in listing
    assert "valid_actions" not in listing


def test_job(spark, tmp_path):
    append_file(tmp_path / "input", lines('{"book_id":1}', '{"book_id":1}'))
    path_args = [f"--{name}={tmp_path / name}" for name in ("input", "output", "state")]
    assert main(["job", "most-read-books", *path_args, "--drain", "--strict"]) == 0
    output = FolderTopics(spark, str(tmp_path / "output"))
    assert collect_sorted_rows(output.last_records(topics.BOOK_ACTION_COUNTS)) == [
        ("1", "2")
    ]


def test_job_accepts_only_supported_flags(spark, tmp_path):
    append_file(tmp_path / "input", [make_payment(1, "ann", 5)])
    path_args = [f"--{name}={tmp_path / name}" for name in ("input", "output", "state")]
    assert (
        main(["job", "account-balance", *path_args, "--drain", "--initial-count=0"])
        == 0
    )
    output = FolderTopics(spark, str(tmp_path / "output"))
    assert collect_sorted_rows(output.last_records(topics.ACCOUNT_STATUS)) == [
        ("ann", '{"count":1,"balance":5,"time":0}')
    ]
    with pytest.raises(SystemExit, match="account-balance takes no --retention"):
        main(["job", "account-balance", *path_args, "--retention=1"])


def test_retention_expires_old_windows(spark, tmp_path):
    path_args = [f"--{name}={tmp_path / name}" for name in ("input", "output", "state")]
    for seq, hour in enumerate([10, 8]):
        append_file(
            tmp_path / "input", [make_action(seq, "ann", "a", 4, hour * HOUR_MS)]
        )
        assert (
            main(["job", "rating-stats", *path_args, "--drain", "--retention=1.5"]) == 0
        )
    windows = read_windowed_counts(FolderTopics(spark, str(tmp_path / "output")))
    assert collect_sorted_rows(windows, "window_start_ms") == [(10 * HOUR_MS,)]


def test_archive(spark, tmp_path):
    append_file(
        tmp_path / "messages",
        awkward.generate_broker_messages()[:3],
        archive.MESSAGE_SCHEMA,
    )
    assert (
        main(
            ["archive", f"--messages={tmp_path}/messages", f"--archive={tmp_path}/logs"]
        )
        == 0
    )
    log = read_log(
        spark, archive.topic_log_path(f"{tmp_path}/logs", topics.RATING_ACTIONS)
    )
    assert collect_sorted_rows(log, "seq") == [(1,), (2,), (3,)]


def test_report(spark, tmp_path):
    append_file(tmp_path / "colour_lines.parquet", lines("ann,red"))
    assert (
        main(
            [
                "report",
                "colour_counts",
                f"--data={tmp_path}",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [("red", 1)]


def test_publish(spark, tmp_path):
    append_file(tmp_path / "sends", [(1, "ann", 5, 9)] * 2, SEND_SCHEMA)
    command = ["publish", f"--sends={tmp_path}/sends", f"--log={tmp_path}/log"]
    assert main(command) == 0
    assert main([*command, f"--to={tmp_path}/topics", f"--state={tmp_path}/state"]) == 0
    assert collect_sorted_rows(read_log(spark, f"{tmp_path}/log"), "seq", "key") == [
        (1, "ann")
    ]
    assert collect_sorted_rows(
        read_log(spark, f"{tmp_path}/topics/{topics.TRANSACTIONS}"), "seq", "key"
    ) == [(1, "ann")]


def test_check_fails_on_invalid_record(tmp_path, capsys):
    append_file(tmp_path, lines("ann,red", "eve,"))
    assert main(["check", "colour_lines", str(tmp_path)]) == 1
    assert "seq 2: no_colour" in capsys.readouterr().err
