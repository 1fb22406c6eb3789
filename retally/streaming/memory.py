"""Keyed state that a batch handler can read and write with ordinary DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retally.operators.changelog import get_latest_records
from retally.streaming.job import Job
from retally.streaming.records import union_streams

_WRITE_BATCH_COLUMN = "_written_in"


class KeyedState:
    """One state row per key, written in one batch and read back in later batches containing that key.

    Rows are held in Spark's state store by a streaming aggregation over the step's own output.
    A batch's cost is therefore proportional to its size and, unlike with a Python stateful
    function, a hot key's rows never have to be shuffled to a single task.
    """

    def __init__(self, job: Job, name: str, schema: str, keys: Sequence[str]):
        self.job = job
        self.name = name
        self.keys = list(keys)
        self.schema = StructType.fromDDL(f"{schema}, {_WRITE_BATCH_COLUMN} bigint")

    def beside(self, staged: DataFrame) -> DataFrame:
        """Union the ``staged`` stream with the state rows for the keys in each batch.

        State rows have nulls in columns that exist only in ``staged``. State rows for other keys
        may also be included and should not be written back.
        """
        state_updates = self.job.follow(self.name, self.schema)
        state = get_latest_records(
            union_streams(state_updates, staged.select(self.keys)),
            self.keys,
            order=_WRITE_BATCH_COLUMN,
        )
        return union_streams(
            staged,
            state.filter(F.col(_WRITE_BATCH_COLUMN).isNotNull()).drop(
                _WRITE_BATCH_COLUMN
            ),
        )

    def remember(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of ``df`` into the state. Call at most once per batch."""
        versioned = df.withColumn(_WRITE_BATCH_COLUMN, F.lit(batch_id))
        self.job.pass_on(self.name, versioned.to(self.schema), batch_id)
