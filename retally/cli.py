"""The command line: run a streaming job, write a report, publish transactions, archive topics or check a log."""

from __future__ import annotations

import argparse
import inspect
import signal
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from retally.functions.clock import HOUR_MS
from retally.plans import archive, outbox, quality
from retally.queries import (
    accounts,
    activity,
    colours,
    discovery,
    messages,
    rating_history,
    rating_streams,
    ratings,
    words,
)
from retally.queries import quality as checks
from retally.session import build_session
from retally.sources.broker import ORDER_BY_OFFSET, ORDER_BY_TIME
from retally.sources.logs import SchemaError
from retally.streaming.accounts import relay_job
from retally.streaming.applications import JOBS
from retally.streaming.locations import Input, open_output

_QUERY_MODULES = (
    words,
    colours,
    accounts,
    ratings,
    rating_history,
    activity,
    rating_streams,
    checks,
    discovery,
    messages,
)
_SORT_ORDERS = {"time": ORDER_BY_TIME, "offset": ORDER_BY_OFFSET}
# Job-specific parameters, mapped to their CLI flags.
_JOB_FLAGS = {
    "strict": "--strict",
    "retention_ms": "--retention",
    "initial_count": "--initial-count",
}


def get_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in report queries, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(arguments)
    except (quality.BadRecordError, SchemaError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="retally", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list)

    job_parser = add_command("job", _job)
    job_parser.add_argument(
        "name", choices=JOBS, metavar="name", help="see the list command"
    )
    job_parser.add_argument(
        "--input", required=True, help="a Parquet log, or kafka://servers/topic"
    )
    job_parser.add_argument(
        "--output", required=True, help="a folder, or kafka://servers"
    )
    job_parser.add_argument(
        "--state", required=True, help="a folder; give the same one to resume"
    )
    job_parser.add_argument(
        "--drain", action="store_true", help="stop at the present end of the input"
    )
    job_parser.add_argument(
        "--interval", default="1 second", help="how often to look for new records"
    )
    job_parser.add_argument(
        "--strict", action="store_const", const=True, help="fail on a bad record"
    )
    job_parser.add_argument(
        "--retention",
        dest="retention_ms",
        type=_hours,
        metavar="HOURS",
        help="release windows after this long",
    )
    job_parser.add_argument(
        "--initial-count",
        type=int,
        help="an account's count before its first transaction",
    )
    job_parser.add_argument(
        "--order",
        choices=_SORT_ORDERS,
        default="time",
        help="what makes a topic's message the later one",
    )
    job_parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="for the file source or the broker's connector, such as maxFilesPerTrigger=1000",
    )

    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "name", choices=get_reports(), metavar="name", help="see the list command"
    )
    report_parser.add_argument(
        "--data", required=True, help="the folder with the datasets"
    )
    report_parser.add_argument(
        "--output", help="a new Parquet folder; without it, show the first rows"
    )

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument(
        "--sends", required=True, help="the pending transactions, as Parquet"
    )
    publish_parser.add_argument(
        "--log", required=True, help="the folder of the transaction log"
    )
    publish_parser.add_argument(
        "--to", help="kafka://servers or a folder, to send the log's new records on to"
    )
    publish_parser.add_argument(
        "--state", help="with --to: a folder that remembers what was sent"
    )

    archive_parser = add_command("archive", _archive)
    archive_parser.add_argument(
        "--messages", required=True, help="messages captured from a broker, as Parquet"
    )
    archive_parser.add_argument(
        "--archive", required=True, help="the folder with a log per topic"
    )

    check_parser = add_command("check", _check)
    check_parser.add_argument("kind", choices=quality.DECODERS)
    check_parser.add_argument("path")
    check_parser.add_argument(
        "--release-to", help="a new folder for a copy, such as one in a job's input"
    )
    return parser


def _option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _hours(text: str) -> int:
    return round(float(text) * HOUR_MS)


def _list(arguments: argparse.Namespace) -> None:
    """List the jobs and reports."""
    for heading, functions in (("Jobs", JOBS), ("Reports", get_reports())):
        print(f"{heading}:")
        for name, function in functions.items():
            print(f"  {name:34}{inspect.getdoc(function).splitlines()[0]}")


def _job(arguments: argparse.Namespace) -> None:
    """Run a streaming job until it is interrupted."""
    job_kwargs = {
        name: value
        for name in _JOB_FLAGS
        if (value := getattr(arguments, name)) is not None
    }
    unsupported_params = (
        job_kwargs.keys() - inspect.signature(JOBS[arguments.name]).parameters.keys()
    )
    if unsupported_params:
        raise SystemExit(
            f"{arguments.name} takes no {_JOB_FLAGS[min(unsupported_params)]}"
        )
    spark = build_session(arguments.master)
    source = Input(
        arguments.input, dict(arguments.option), _SORT_ORDERS[arguments.order]
    )
    output = open_output(spark, arguments.output, dict(arguments.option))
    job = JOBS[arguments.name](spark, source, output, arguments.state, **job_kwargs)
    if arguments.drain:
        job.drain()
        return
    received_signals = []
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(
            stop_signal, lambda signum, frame: received_signals.append(signum)
        )
    job.start(arguments.interval)
    job.wait(until=lambda: bool(received_signals))


def _report(arguments: argparse.Namespace) -> None:
    """Compute a report over a folder of datasets."""
    report_df = get_reports()[arguments.name](
        build_session(arguments.master), arguments.data
    )
    if arguments.output:
        report_df.write.parquet(arguments.output)
    else:
        report_df.show(truncate=40)


def _publish(arguments: argparse.Namespace) -> None:
    """Append pending transactions to a log exactly once."""
    if bool(arguments.to) != bool(arguments.state):
        raise SystemExit("--to and --state go together")
    spark = build_session(arguments.master)
    outbox.publish_transactions(spark, arguments.sends, arguments.log)
    if arguments.to:
        relay_job(spark, arguments.log, arguments.to, arguments.state).drain()


def _archive(arguments: argparse.Namespace) -> None:
    """Append captured messages exactly once to an ordered log per topic."""
    archive.archive_topics(
        build_session(arguments.master), arguments.messages, arguments.archive
    )


def _check(arguments: argparse.Namespace) -> None:
    """Validate a log, failing on a schema mismatch or any bad record."""
    spark = build_session(arguments.master)
    quality.validate_and_publish_log(
        spark, arguments.kind, arguments.path, arguments.release_to
    )
