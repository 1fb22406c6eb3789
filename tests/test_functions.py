"""Tests for column expression helpers."""

import struct
from datetime import date

from pyspark.sql import functions as F

from retally.functions import clock, numbers, text
from tests.support import create_dataframe


def apply_column_function(spark, values, value_type, column_fn):
    df = create_dataframe(spark, list(enumerate(values)), f"at int, given {value_type}")
    return [
        result
        for _, result in sorted(df.select("at", column_fn(F.col("given"))).collect())
    ]


def test_tokenization_drops_only_trailing_empty_tokens(spark):
    inputs = [" A  b  ", "", "  ", None, "a\tb, c\n", "ÉCOLE ΟΔΟΣ İ"]
    assert apply_column_function(spark, inputs, "string", text.words) == [
        ["", "a", "", "b"],
        [""],
        None,
        None,
        ["a\tb,", "c\n"],
        ["école", "οδος", "i̇"],
    ]


def test_tokenization_ignores_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert apply_column_function(spark, ["IT IS É"], "string", text.words) == [
            ["it", "is", "é"]
        ]
    finally:
        locale.setDefault(original_locale)


def test_dates_and_windows_use_utc_and_floor_pre_epoch_timestamps(spark):
    def build_time_fields(micros):
        ts = F.timestamp_micros(micros)
        start = clock.window_start_ms(ts, 30_000)
        return F.struct(
            clock.to_utc_date(ts),
            start,
            clock.format_window_label(F.lit("4"), start, 30_000),
        )

    assert apply_column_function(
        spark, [-1, 0, 29_999_999, 30_000_000], "bigint", build_time_fields
    ) == [
        (date(1969, 12, 31), -30_000, "[4:23:59:30/00:00:00]"),
        (date(1970, 1, 1), 0, "[4:00:00:00/00:00:30]"),
        (date(1970, 1, 1), 0, "[4:00:00:00/00:00:30]"),
        (date(1970, 1, 1), 30_000, "[4:00:00:30/00:01:00]"),
    ]


def test_safe_divide_returns_float32_and_zero_when_undefined(spark):
    nan, infinity = float("nan"), float("inf")
    inputs = [
        [10, 3],
        [5, 1],
        [1, 0],
        [0, 0],
        [nan, 1],
        [infinity, 1],
        [1, infinity],
        [None, 1],
    ]

    def format_ratio(pair):
        return numbers.safe_divide(pair[0], pair[1]).cast("string")

    assert (
        apply_column_function(spark, inputs, "array<double>", format_ratio)
        == ["3.3333333", "5.0"] + ["0.0"] * 6
    )


def test_big_endian_encoding_round_trips(spark):
    inputs = [0, 1, 258, -1, 2**63 - 1, -(2**63)]

    def round_trip(number):
        encoded = numbers.to_big_endian(number)
        return F.struct(encoded, numbers.from_big_endian(encoded))

    expected = [(struct.pack(">q", number), number) for number in inputs]
    assert apply_column_function(spark, inputs, "bigint", round_trip) == expected


def test_int32_overflow_wraps_around(spark):
    inputs = [5, 2**31 - 1, 2**31, -(2**31) - 1, 2**63 - 1]
    expected = [5, 2**31 - 1, -(2**31), 2**31 - 1, -1]
    assert (
        apply_column_function(spark, inputs, "bigint", numbers.wrap_to_int32)
        == expected
    )
