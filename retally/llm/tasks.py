"""Helpers for running Arrow UDFs on text columns and converting Arrow data to NumPy."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from retally.llm.columns import null_to_empty

_BLOCK_BYTES = 2 << 20


def map_texts(
    func: Callable[..., object],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Apply ``func(text, *extra_cols)`` to every row, returning a column of SQL type ``return_type``.

    The text is passed as UTF-8 bytes, with null replaced by empty bytes. Rows are transferred in
    Arrow batches, and only one text at a time is converted to a Python object.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(process_batch, spark_type)(
        null_to_empty(text).cast("binary"), *extra_cols
    )


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to Arrow arrays of whole texts, in blocks of about 2 MB to keep intermediates small."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in split_into_blocks(pc.binary_length(texts))]
        )

    return F.arrow_udf(process_batch, return_type)(null_to_empty(text))


def split_into_blocks(row_bytes: pa.Array) -> list[slice]:
    """Return slices that split the rows into contiguous blocks of about 2 MB each."""
    block_ids = np.cumsum(row_bytes.to_numpy()) // _BLOCK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(row_bytes)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of lists, each of length ``width``, to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(-1, width)


def collect_arrays(df: DataFrame) -> list[np.ndarray]:
    """Collect each column to the driver as a NumPy array. The caller must bound the size of ``df``."""
    return [column.to_numpy() for column in df.toArrow().columns]
