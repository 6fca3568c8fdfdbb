"""Window assigners and windowed aggregation.

Time windows are half-open ``[start, end)`` and aligned to the epoch.  A row
may fall into several windows (sliding windows); ``F.window`` expands it.
Count windows are cut along a per-key arrival order, which is computed with
the bucketed scans so a hot key is not pinned to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import DAY_US
from eventide.operators.scan import Running, range_buckets, running


def tumbling(ts: str | Column, size: str, offset: str | None = None) -> Column:
    """Tumbling window struct ``<start, end>``; ``offset`` shifts the alignment
    (for example ``"-8 hours"`` for days that start at 16:00 UTC)."""
    if offset:
        return F.window(ts, size, size, offset)
    return F.window(ts, size)


def sliding(ts: str | Column, size: str, slide: str) -> Column:
    """Sliding windows of ``size`` starting every ``slide`` (a row lands in size/slide windows)."""
    return F.window(ts, size, slide)


def weekday_weekend(ts: Column) -> Column:
    """Custom assigner: a weekday's calendar day, or the Saturday-to-Monday weekend.

    Returns ``struct<start, end>`` in UTC.
    """
    days = F.floor(F.unix_micros(ts) / F.lit(DAY_US))
    day = F.timestamp_micros(days * F.lit(DAY_US))
    dow = F.pmod(days + 4, 7) + 1  # 1 = Sunday ... 7 = Saturday (1970-01-01 was a Thursday)
    start = (F.when(dow == 7, day)
             .when(dow == 1, F.timestamp_micros(F.unix_micros(day) - F.lit(DAY_US)))
             .otherwise(day))
    length = F.when((dow == 7) | (dow == 1), F.lit(2 * DAY_US)).otherwise(F.lit(DAY_US))
    return F.struct(start.alias("start"),
                    F.timestamp_micros(F.unix_micros(start) + length).alias("end"))


def sessions(df: DataFrame, keys: list[str], ts: str, gap_us: int, seq: str,
             out: str = "session_id") -> DataFrame:
    """Assign event-time sessions: each row opens ``[ts, ts + gap)``; overlapping
    or touching intervals of the same key merge.

    Gaps and islands over the key's rows in time order: a row starts a new
    session when the previous row is more than ``gap`` earlier.  Both passes
    are bucketed scans, so one very active key is spread over many tasks.
    """
    bucket = range_buckets(df, F.unix_micros(ts))
    order = [F.col(ts), F.col(seq)]
    prev = running(df, keys, order, [Running("__prev", "max", F.col(ts), inclusive=False)], bucket)
    starts = prev.withColumn(
        "__start",
        (F.col("__prev").isNull()
         | (F.unix_micros(ts) - F.unix_micros("__prev") > F.lit(gap_us))).cast("long"))
    numbered = running(starts, keys, order, [Running(out, "sum", F.col("__start"))], bucket)
    return numbered.drop("__prev", "__start")


def count_index(df: DataFrame, keys: list[str], seq: str, out: str = "rn",
                rows_per_bucket: int | None = None) -> DataFrame:
    """1-based position of each row within its key along ``seq``."""
    kwargs = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    bucket = range_buckets(df, F.col(seq), **kwargs)
    return running(df, keys, [F.col(seq)], [Running(out, "count", F.lit(1))], bucket)


def tumbling_count_windows(df: DataFrame, keys: list[str], seq: str, size: int,
                           aggs: list[Column], rows_per_bucket: int | None = None) -> DataFrame:
    """Cut each key's rows into consecutive groups of ``size``; an incomplete
    tail never fires.  Returns keys, window_index, first_seq, last_seq, aggs."""
    indexed = count_index(df, keys, seq, "__rn", rows_per_bucket)
    grouped = (indexed.withColumn("window_index", F.floor((F.col("__rn") - 1) / size).cast("long"))
               .groupBy(*keys, "window_index")
               .agg(F.count(F.lit(1)).alias("__n"), F.min(seq).alias("first_seq"),
                    F.max(seq).alias("last_seq"), *aggs))
    return grouped.where(F.col("__n") == size).drop("__n")


def sliding_count_windows(df: DataFrame, keys: list[str], seq: str, size: int, slide: int,
                          aggs: list[Column], rows_per_bucket: int | None = None) -> DataFrame:
    """Every ``slide`` rows of a key, aggregate its last ``size`` rows (early
    windows are short).  Each row joins the firings at positions that are
    multiples of ``slide`` within ``[rn, rn + size - 1]``."""
    indexed = count_index(df, keys, seq, "__rn", rows_per_bucket)
    first_fire = (F.ceil(F.col("__rn") / slide) * slide).cast("long")
    last_member = (F.col("__rn") + size - 1).cast("long")
    fires = F.when(first_fire <= last_member,
                   F.sequence(first_fire, last_member, F.lit(slide).cast("long")))
    members = indexed.withColumn("__fire", F.explode(fires))
    grouped = (members.groupBy(*keys, "__fire")
               .agg(F.max("__rn").alias("__last_rn"), F.max(seq).alias("fire_seq"),
                    F.count(F.lit(1)).cast("int").alias("rows"), *aggs))
    # A firing happens only once the key has reached that position.
    return grouped.where(F.col("__last_rn") == F.col("__fire")).drop("__fire", "__last_rn")


def inactivity_timeouts(df: DataFrame, keys: list[str], ts: str, gap_us: int, buckets=None) -> DataFrame:
    """Timers that fire when a key goes quiet: each event time ``t`` arms a timer
    at ``t + gap`` that fires unless the key has an event in ``(t, t + gap]``;
    timers still pending at the end of input fire too.

    Events with equal times share one timer.  The next event time of each key
    is a running minimum in descending time order (a bucketed scan), so a
    busy key is spread over many tasks.  Returns keys, ``last_ts`` and ``timeout_ts``.
    ``buckets`` (on negated micro-seconds) may be sized from a cheaper input.
    """
    times = df.select(*keys, ts).distinct()
    desc_us = -F.unix_micros(ts)
    bucket = buckets.of(desc_us) if buckets is not None else range_buckets(df, desc_us)
    scanned = running(times, keys, [desc_us.asc()], [Running("__next", "min", F.col(ts), inclusive=False)],
                      bucket)
    fires = F.col("__next").isNull() | (F.unix_micros("__next") > F.unix_micros(ts) + F.lit(gap_us))
    return scanned.where(fires).select(
        *keys, F.col(ts).alias("last_ts"), F.timestamp_micros(F.unix_micros(ts) + F.lit(gap_us)).alias("timeout_ts"))
