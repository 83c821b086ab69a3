"""Calendar arithmetic on epoch milliseconds.

Dates and hours are computed with integer arithmetic on epoch milliseconds
and a fixed zone offset, so the result does not depend on the session time
zone and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR

# The shop's wall clock is UTC+08:00.
SHOP_OFFSET_HOURS = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP, truncated toward negative infinity."""
    micros = F.unix_micros(_col(ts))
    return floor_div(micros, 1000)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def local_date(ms: Column | str, offset_hours: float = SHOP_OFFSET_HOURS) -> Column:
    """Calendar date ``yyyy-MM-dd`` of epoch ms on a clock at a fixed UTC offset."""
    local = _col(ms) + F.lit(int(offset_hours * MS_PER_HOUR))
    return F.date_from_unix_date(floor_div(local, MS_PER_DAY).cast("int")).cast("string")


def local_hour(ms: Column | str, offset_hours: float = SHOP_OFFSET_HOURS) -> Column:
    """Two-digit hour ``00``-``23`` of epoch ms on a clock at a fixed UTC offset."""
    local = _col(ms) + F.lit(int(offset_hours * MS_PER_HOUR))
    hour = (F.pmod(local, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def window_start(ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ms``."""
    c = _col(ms) - F.lit(offset_ms)
    return floor_div(c, size_ms) * size_ms + F.lit(offset_ms)


def sliding_starts(ms: Column | str, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window ``[s, s + size)`` holding ``ms``.

    Starts are multiples of ``slide_ms``.  When the slide divides the size, a
    row lies in exactly ``size / slide`` windows, the consecutive starts
    ending at the last multiple of the slide not after ``ms``, so the array is
    a plain ``sequence`` (generated code); otherwise the starts are filtered.
    """
    c = _col(ms)
    last = floor_div(c, slide_ms) * slide_ms
    n = -(-size_ms // slide_ms)
    starts = F.sequence(last - F.lit((n - 1) * slide_ms), last, F.lit(slide_ms).cast("bigint"))
    if size_ms % slide_ms == 0:
        return starts
    return F.filter(starts, lambda s: s + F.lit(size_ms) > c)


def local_day_bounds(day: str, offset_hours: float = SHOP_OFFSET_HOURS) -> tuple[Column, Column]:
    """UTC instants ``[start, end)`` of calendar ``day`` on a clock at a fixed UTC offset.

    A filter on a raw timestamp column between these bounds is pushed to the
    Parquet scan, where row groups of other days are skipped by their
    min/max statistics.
    """
    offset_us = int(offset_hours * MS_PER_HOUR * 1000)
    days = F.unix_date(F.lit(day).cast("date"))
    start = F.timestamp_micros(days.cast("bigint") * (MS_PER_DAY * 1000) - offset_us)
    end = F.timestamp_micros((days.cast("bigint") + 1) * (MS_PER_DAY * 1000) - offset_us)
    return start, end
