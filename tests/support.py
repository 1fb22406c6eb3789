"""Helpers for building small logs and comparing results. All sample records are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retally.sources.logs import LOG_SCHEMA

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def make_record(seq, value, ts_ms=0, key=None):
    return seq, EPOCH + timedelta(milliseconds=ts_ms), key, value


def make_action(seq, user_id, book_id, rating, ts_ms=0):
    return make_record(
        seq,
        json.dumps({"user_id": user_id, "book_id": book_id, "rating": rating}),
        ts_ms,
    )


def make_payment(seq, customer, amount, time=0, ts_ms=0):
    payload = json.dumps({"name": customer, "amount": amount, "time": time})
    return make_record(seq, payload, ts_ms, customer)


def lines(*values):
    return [make_record(seq, value) for seq, value in enumerate(values, 1)]


def build_arrow_table(rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_dataframe(spark, rows, schema=LOG_SCHEMA):
    return spark.createDataFrame(build_arrow_table(rows, schema)).repartition(2)


def append_file(directory, rows, schema=LOG_SCHEMA):
    """Atomically add a Parquet file to a log directory so a running stream never reads a partial file."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(directory.iterdir())):04d}.parquet"
    pq.write_table(build_arrow_table(rows, schema), directory / f".{filename}")
    (directory / f".{filename}").rename(directory / filename)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as tuples, sorted so the order does not depend on execution."""
    selected_df = df.select(*columns) if columns else df
    return in_order(tuple(row) for row in selected_df.collect())


def in_order(rows):
    def non_float_sort_key(row):
        return [(cell is not None, cell) for cell in row if not isinstance(cell, float)]

    return sorted(rows, key=non_float_sort_key)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(files).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def assert_same_rows(actual, expected):
    actual = in_order(actual)
    expected = in_order(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"
    assert len(actual) == len(expected)


def _values_match(cell, wanted):
    if isinstance(cell, float) and isinstance(wanted, float):
        return math.isclose(cell, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return cell == wanted
