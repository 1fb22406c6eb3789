"""Parse the JSON payloads of a log, once per record."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.functions import json_fields

NULL_VALUE = "null_value"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"


def with_payload(log: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``payload``, a struct with the token of each named field, and the error code ``unreadable``.

    ``unreadable`` is null for a valid JSON object, otherwise ``null_value`` or ``malformed``.
    """
    simple_tokens, parsed_tokens = _build_parse_columns(tuple(names))
    # The generator blocks predicate pushdown. Without it, every downstream filter on a field
    # would get its own copy of the parse expression.
    pushdown_barrier = F.explode(F.array("_parsed")).alias("payload")
    parse_error = F.when(F.isnull("value"), NULL_VALUE).when(
        F.isnull("payload"), MALFORMED
    )
    payloads = (
        log.select("*", simple_tokens)
        .select("*", parsed_tokens)
        .select(*log.columns, pushdown_barrier)
    )
    return payloads.withColumn("unreadable", parse_error)


def explode_payload_fields(log: DataFrame, expected_names: Sequence[str]) -> DataFrame:
    """Return one row per record and top-level field, with ``seq`` and the field's ``name`` and ``token``.

    ``expected_names`` is a performance hint and does not affect the result.
    """
    simple_tokens, _ = _build_parse_columns(tuple(expected_names))
    fields = json_fields.extract_all_fields(
        F.col("value"), F.col("_plain"), expected_names
    )
    field_arrays = log.select("seq", "value", simple_tokens).select(
        "seq", fields.alias("_fields")
    )
    exploded = field_arrays.select("seq", F.inline_outer("_fields"))
    return exploded.filter(~json_fields.is_absent(F.col("token")))


@cache
def _build_parse_columns(names: tuple[str, ...]) -> tuple[Column, Column]:
    """Build the parse expressions. Cached because building them takes about a thousand JVM calls."""
    return (
        json_fields.match_simple_tokens(F.col("value"), names).alias("_plain"),
        json_fields.extract_tokens(F.col("value"), F.col("_plain"), names).alias(
            "_parsed"
        ),
    )
