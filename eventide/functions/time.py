"""Event-time helpers: epoch-aligned windows over microsecond timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


#: Epoch milliseconds beyond this overflow a timestamp's microseconds.
MAX_EPOCH_MS = (2 ** 63 - 1) // 1000

#: The first and last millisecond of the years 1 to 9999.
YEAR_1_MS, YEAR_9999_MS = -62_135_596_800_000, 253_402_300_799_999


def millis_to_timestamp(ms: Column | str) -> Column:
    """The timestamp of epoch milliseconds; null when no timestamp can hold it."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def floor_time(ts: Column, size_us: int, offset_us: int = 0) -> Column:
    """Start of the epoch-aligned window of ``size_us`` holding ``ts``."""
    us = F.unix_micros(ts) - F.lit(offset_us)
    start = us - F.pmod(us, F.lit(size_us))
    return F.timestamp_micros(start + F.lit(offset_us))
