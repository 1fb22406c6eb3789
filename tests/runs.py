"""Helpers for running a streaming job incrementally, one input batch at a time."""

from retally.sources.topics import TEXT_RECORD_SCHEMA, FolderTopics
from tests.support import append_file, collect_sorted_rows


class IncrementalJobRunner:
    """Runs a job over an append-only log, rebuilding it from its saved state for every run."""

    def __init__(self, spark, home, job_factory, **options):
        self.spark = spark
        self.build = job_factory
        self.options = options
        self.input = str(home / "input")
        self.state = str(home / "state")
        self.output = FolderTopics(spark, str(home / "output"))

    def job(self, output=None):
        return self.build(
            self.spark, self.input, output or self.output, self.state, **self.options
        )

    def deliver(self, *input_batches):
        for records in input_batches:
            append_file(self.input, records)
            job = self.job()
            job.drain()
        return job

    def last(self, topic, schema=TEXT_RECORD_SCHEMA):
        """Return the latest published value for each key."""
        return dict(collect_sorted_rows(self.output.last_records(topic, schema)))

    def batches(self, topic):
        """Return the key-value pairs published by each batch, in batch order."""
        history = self.output.topic(topic)
        return [collect_sorted_rows(history.read([name])) for name in history.names()]

    def rejects(self, topic):
        return collect_sorted_rows(
            self.output.topic(topic, "seq bigint, value string, reason string").read()
        )


class CrashingTopics(FolderTopics):
    """A topic sink that simulates a crash just before or just after writing a batch."""

    def __init__(self, topics, after_writing):
        super().__init__(topics.spark, topics.root.path)
        self.after_writing = after_writing

    def publish(self, records, batch_id):
        if self.after_writing:
            super().publish(records, batch_id)
        raise RuntimeError("crash made up for the test")
