"""Manage a group of streaming queries that share an output and a state directory, and stop together."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import LongType, StructField, StructType

from retally.plans.quality import raise_on_rejects
from retally.scratch import materialize, short_lived_tables
from retally.session import default_settings, is_single_machine
from retally.sources.files import Folder
from retally.sources.topics import FolderTopics, get_current_query_id
from retally.streaming.locations import Output, open_output

Transform = Callable[[DataFrame], DataFrame]
_ProgressHistory = Sequence[StreamingQueryProgress]

_MAINTENANCE_INTERVAL_SECONDS = 0.5
_INTERMEDIATE_FOLDER = "between-steps"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Keys never expire, so store state on disk in RocksDB and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, Hadoop spawns a process for every file it creates, and the default checkpoint file
# manager spawns several more for a rename that is already atomic. This would dominate a small batch's runtime.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class _Step(NamedTuple):
    writer: DataStreamWriter
    follows: bool


class _IntermediateOutput(NamedTuple):
    writer: str
    batch_id: int
    folder: Folder


class Job:
    """A pipeline of streaming steps, declared from upstream to downstream and then run together.

    Steps exchange rows through intermediate directories under ``state``. A job rebuilt with the
    same ``output`` and ``state`` resumes from its checkpoints. The two are coupled: output is
    committed by batch id, so a new state directory requires a new output directory.
    """

    def __init__(self, spark: SparkSession, output: Output, state: str):
        self.spark = spark
        self.output = open_output(spark, output)
        self.state = Folder(spark, state)
        self.queries: list[StreamingQuery] = []
        self._steps: list[_Step] = []
        self._between_steps = FolderTopics(
            spark, (self.state / _INTERMEDIATE_FOLDER).path
        )
        self._passed_on: dict[str, deque[_IntermediateOutput]] = defaultdict(deque)
        self._following = False

    def add(self, name: str, writer: DataStreamWriter) -> None:
        """Add a step that writes to an arbitrary sink."""
        checkpoint_path = (self.state / "checkpoints" / name).path
        self._steps.append(
            _Step(writer.option("checkpointLocation", checkpoint_path), self._following)
        )

    def each_batch(
        self, name: str, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Add a step that calls an idempotent ``handler`` with each micro-batch and its id."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with short_lived_tables():
                handler(batch, batch_id)

        self.add(
            name, stream.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def publish(self, name: str, records: DataFrame) -> None:
        """Add a step that publishes a stream of records to the job's output."""
        self.each_batch(name, records, self.output.publish)

    def stage(
        self,
        name: str,
        stream: DataFrame,
        keep: Transform = lambda batch: batch,
        publish: Transform | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Add a step that reads a source, and return the stream of rows it stages for downstream steps.

        ``keep`` transforms each batch into the staged rows, and ``publish`` transforms it into
        records for the job's output. The batch is read and decoded once for both. If ``strict``,
        a batch containing an invalid record fails before anything is written.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if publish is None and not strict:
                self.pass_on(name, keep(batch), batch_id)
                return
            batch.persist()
            try:
                if strict:
                    raise_on_rejects(batch)
                self.pass_on(name, keep(batch), batch_id)
                if publish is not None:
                    self.output.publish(publish(batch), batch_id)
            finally:
                batch.unpersist()

        self._following = False
        self.each_batch(name, stream, process_batch)
        return self.follow(name, keep(stream).schema)

    def pass_on(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the intermediate output ``name``, atomically and exactly once per batch."""
        for commit in self._between_steps.publish(
            df.withColumn("topic", F.lit(name)), batch_id
        ):
            self._passed_on[name].append(
                _IntermediateOutput(get_current_query_id(self.spark), batch_id, commit)
            )

    def follow(self, name: str, schema: StructType) -> DataFrame:
        """Return the intermediate output ``name`` as a stream for steps added after this call.

        Each micro-batch of such a step reads all pending rows written before the batch started.
        """
        self._following = True
        schema_with_batch_id = StructType(
            [*schema, StructField("batch_id", LongType())]
        )
        # Files that every step has committed may be deleted while a step is listing the directory.
        stream = self._between_steps.topic(name, schema_with_batch_id).stream(
            ignoreMissingFiles="true"
        )
        return stream.observe(name, F.max("batch_id").alias("batch_id")).drop(
            "batch_id"
        )

    def store(self, batch: DataFrame) -> DataFrame:
        """Materialize a micro-batch once and retain the result until the batch ends.

        The result is bound to the job's session, where adaptive query execution can split skewed joins.
        """
        return materialize(batch, self.spark)

    def start(self, interval: str = "1 second") -> None:
        """Start all steps with the given trigger interval. Call :meth:`wait` next."""
        self._start({"processingTime": interval}, {"processingTime": interval})

    def wait(self, until: Callable[[], bool] = lambda: False) -> None:
        """Run periodic cleanup until a step fails or ``until`` returns true, then stop and raise any failure."""
        try:
            for query in cycle(self.queries):
                if query.awaitTermination(_MAINTENANCE_INTERVAL_SECONDS) or until():
                    break
                self._discard_passed_on()
        finally:
            self.stop()

    def drain(self) -> None:
        """Process all currently available input, then stop."""
        drain_concurrently([self])

    def stop(self) -> None:
        """Stop all steps. An interrupted batch is replayed on the next run."""
        for query in self.queries:
            query.stop()

    def _start(self, source_trigger: dict, downstream_trigger: dict) -> None:
        settings = dict(_STATE_SETTINGS)
        if is_single_machine(self.spark):
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        if self.state.is_local():
            settings.update(_LOCAL_DISK_SETTINGS)
        self.queries = []
        with default_settings(self.spark, settings):
            try:
                for writer, is_downstream in self._steps:
                    trigger = downstream_trigger if is_downstream else source_trigger
                    self.queries.append(writer.trigger(**trigger).start())
            except BaseException:
                self.stop()
                raise

    def _catch_up(self) -> None:
        """Wait for each step, in order, to process all available input."""
        for step, query in zip(self._steps, self.queries):
            if step.follows:
                query.processAllAvailable()
            else:
                while not query.awaitTermination(_MAINTENANCE_INTERVAL_SECONDS):
                    self._discard_passed_on()

    def _discard_passed_on(self) -> None:
        """Delete this run's intermediate outputs once their writer and all readers have committed.

        If they were deleted earlier, a writer replaying its batch would emit duplicate rows.
        """
        if not any(self._passed_on.copy().values()):
            return
        histories = {query.id: query.recentProgress for query in self.queries}
        downstream_histories = [
            history
            for step, history in zip(self._steps, histories.values())
            if step.follows
        ]
        for name, pending in self._passed_on.copy().items():
            last_consumed_id = _get_last_consumed_batch_id(downstream_histories, name)
            while pending and pending[0].batch_id <= min(
                last_consumed_id,
                _get_last_committed_batch_id(histories[pending[0].writer]),
            ):
                pending.popleft().folder.remove()


def drain_concurrently(jobs: Sequence[Job]) -> None:
    """Run ``jobs`` concurrently over all currently available input, then stop them."""
    with ExitStack() as stack:
        for job in jobs:
            stack.callback(job.stop)
            job._start({"availableNow": True}, {"processingTime": "50 milliseconds"})
        for job in jobs:
            job._catch_up()
    for job in jobs:
        job._discard_passed_on()


def _get_last_committed_batch_id(history: _ProgressHistory) -> int:
    """Return the id of the last committed batch, or -1 if there is none.

    Spark reports progress after a batch commits, but an idle report carries the next batch's id.
    """
    return max(
        (
            progress.batchId - ("addBatch" not in progress.durationMs)
            for progress in history
        ),
        default=-1,
    )


def _get_last_consumed_batch_id(
    histories: Sequence[_ProgressHistory], name: str
) -> int:
    """Return the last batch id of the intermediate output ``name`` that all its readers have committed."""

    def is_possible_reader(history: _ProgressHistory) -> bool:
        return not history or any(
            f"/{_INTERMEDIATE_FOLDER}/{name}]" in source.description
            for source in history[-1].sources
        )

    def get_last_read_batch_id(history: _ProgressHistory) -> int:
        observed_ids = (
            progress.observedMetrics[name].batch_id
            for progress in history
            if name in progress.observedMetrics
        )
        return max(
            (batch_id for batch_id in observed_ids if batch_id is not None), default=-1
        )

    return min(
        map(get_last_read_batch_id, filter(is_possible_reader, histories)), default=-1
    )
