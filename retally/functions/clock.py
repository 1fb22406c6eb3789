"""UTC dates and epoch-aligned windows, computed arithmetically to be independent of time zone settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_to_multiple(number: Column, step: Column | int) -> Column:
    """Round ``number`` down to the nearest multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))


def window_start_ms(ts: Column, size_ms: int) -> Column:
    """Return the start of the tumbling window containing ``ts``, in epoch milliseconds."""
    return floor_to_multiple(F.unix_millis(ts), size_ms)


def to_utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date((window_start_ms(ts, DAY_MS) / DAY_MS).cast("int"))


def format_time_of_day(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``HH:mm:ss`` in UTC."""
    units = ((DAY_MS, HOUR_MS), (HOUR_MS, MINUTE_MS), (MINUTE_MS, SECOND_MS))
    parts = [
        F.floor(F.pmod(epoch_ms, F.lit(period_ms)) / unit_ms)
        for period_ms, unit_ms in units
    ]
    return F.concat_ws(":", *[F.lpad(part.cast("string"), 2, "0") for part in parts])


def format_window_label(key: Column, start_ms: Column, size_ms: int) -> Column:
    """Format a window as ``[key:HH:mm:ss/HH:mm:ss]``.

    Labels omit the date and repeat daily, so never use them as a grouping key.
    """
    start = format_time_of_day(start_ms)
    end = format_time_of_day(start_ms + size_ms)
    return F.concat(F.lit("["), key, F.lit(":"), start, F.lit("/"), end, F.lit("]"))
