"""Numeric conversions to the bit widths and encodings that topic consumers expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as 32-bit floats, returning 0 if the result would be null, infinite or NaN."""
    ratio = F.try_divide(numerator.cast("float"), denominator.cast("float")).cast(
        "float"
    )
    return F.when(F.abs(ratio) < float("inf"), ratio).otherwise(F.lit(0).cast("float"))


def wrap_to_int32(number: Column) -> Column:
    """Wrap ``number`` to the signed 32-bit range, emulating integer overflow."""
    low_bits = F.pmod(number, F.lit(2**32))
    return F.when(low_bits > INT32_MAX, low_bits - 2**32).otherwise(low_bits)


def to_big_endian(number: Column) -> Column:
    """Encode a 64-bit integer as 8 big-endian bytes."""
    return F.unhex(F.lpad(F.hex(number.cast("bigint")), 16, "0"))


def from_big_endian(value: Column) -> Column:
    """Decode big-endian bytes to a 64-bit integer; the inverse of :func:`to_big_endian`."""
    return F.conv(F.hex(value), 16, -10).cast("bigint")
