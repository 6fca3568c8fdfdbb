"""Event time on replayed streams: watermarks, lateness classes and side outputs.

A batch table replays a stream in its recorded arrival order (an explicit
``seq`` or the topic's arrival key).  The watermark in force when a row
arrives is computed from the rows that arrived before it, with the bucketed
scans of ``eventide.operators.scan``; nothing funnels through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import Running, range_buckets, running


def bounded_watermark(df: DataFrame, ts: str, seq: str, delay_us: int,
                      out: str = "wm", rows_per_bucket: int | None = None, seen_us: int | None = None) -> DataFrame:
    """Bounded out-of-orderness watermark on arrival.

    ``wm`` = (largest non-null ``ts`` among rows with a smaller ``seq``) minus
    ``delay_us``; null for rows that arrive before any timestamp.  Rows with a
    null ``ts`` still arrive but never raise it.  ``wm`` never decreases.
    When ``df`` continues a feed, ``seen_us`` is the largest ``ts`` before it.
    """
    kwargs = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    bucket = range_buckets(df, F.col(seq), **kwargs)
    scanned = running(df, [], [F.col(seq)], [Running("__max_ts", "max", F.col(ts), inclusive=False)],
                      bucket)
    latest = F.unix_micros("__max_ts")
    if seen_us is not None:
        latest = F.greatest(latest, F.lit(seen_us))
    return scanned.withColumn(out, F.timestamp_micros(latest - F.lit(delay_us))).drop("__max_ts")


def behind(ts: Column, wm: Column) -> Column:
    """True when the row's time is at or below the watermark (null if either is null)."""
    return ts <= wm


def global_index(df: DataFrame, seq: str, out: str = "row_index",
                 rows_per_bucket: int | None = None) -> DataFrame:
    """0-based position of each row in ``seq`` order, computed without a global sort."""
    kwargs = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    bucket = range_buckets(df, F.col(seq), **kwargs)
    scanned = running(df, [], [F.col(seq)], [Running("__n", "count", F.lit(1), inclusive=False)], bucket)
    return scanned.withColumnRenamed("__n", out)


def periodic_watermark(df: DataFrame, ts: str, seq: str, every: int, delay_us: int,
                       out: str = "wm", rows_per_bucket: int | None = None) -> DataFrame:
    """Watermark published only every ``every`` rows.

    Row ``i`` (0-based, by ``seq``) sees the watermark published at the start
    of its block ``b = every * floor(i / every)``: the largest ``ts`` of rows
    numbered below ``b``, minus the delay.  The row keeps its own timestamp.
    """
    kwargs = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    bucket = range_buckets(df, F.col(seq), **kwargs)
    scanned = running(df, [], [F.col(seq)],
                      [Running("__i", "count", F.lit(1), inclusive=False),
                       Running("__before", "max", F.col(ts), inclusive=False)], bucket)
    # The value before the first row of each block is the block's watermark.
    block_marks = (scanned.where(F.col("__i") % every == 0)
                   .select((F.col("__i") / every).cast("long").alias("__block"),
                           F.col("__before").alias("__mark")))
    return (scanned.withColumn("__block", (F.col("__i") / every).cast("long"))
            .join(block_marks, "__block", "left")
            .withColumn(out, F.timestamp_micros(F.unix_micros("__mark") - F.lit(delay_us)))
            .drop("__i", "__before", "__block", "__mark"))


def lateness_class(wm: Column, window_end: Column, allowed_us: int = 0) -> Column:
    """'on_time' if the window is open on arrival, 'late' if within the allowed
    lateness, else 'dropped'.  A window is closed once ``wm >= window_end``."""
    return (F.when(wm.isNull() | (wm < window_end), F.lit("on_time"))
            .when(F.unix_micros(wm) < F.unix_micros(window_end) + F.lit(allowed_us), F.lit("late"))
            .otherwise(F.lit("dropped")))


def punctuated_watermark(df: DataFrame, order: list[Column], order_value: Column,
                         marker: Column, marker_value: Column, out: str = "wm",
                         rows_per_bucket: int | None = None) -> DataFrame:
    """Watermark advanced only by marker rows: the largest marker value among
    earlier markers in arrival order (lower values never lower it)."""
    kwargs = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    bucket = range_buckets(df, order_value, **kwargs)
    scanned = running(df, [], order,
                      [Running(out, "max", F.when(marker, marker_value), inclusive=False)], bucket)
    return scanned


def running_max_before(df: DataFrame, keys: list[str], order: list[Column], order_value: Column,
                       value: Column, out: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Per key, the largest ``value`` among earlier rows (ascending-timestamp check)."""
    kwargs = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    bucket = range_buckets(df, order_value, **kwargs)
    return running(df, keys, order, [Running(out, "max", value, inclusive=False)], bucket)


def merged_partition_watermark(valid: DataFrame, partitions: DataFrame, delay_ms: int,
                               rows_per_bucket: int | None = None, sized_from: DataFrame | None = None) -> DataFrame:
    """Per-partition watermarks merged by minimum, as each message arrives.

    ``valid`` holds ``timestamp, partition, offset, event_ms`` (arrival order is
    timestamp, partition, offset); ``partitions`` lists every partition of the
    topic.  A partition's watermark is the largest ``event_ms`` of its earlier
    messages minus ``delay_ms``; the topic watermark is the minimum over all
    partitions, null while any of them has none.

    Buckets of arrival time are processed in parallel.  Each bucket receives
    the per-partition maxima of all earlier buckets (one row per partition)
    and walks its own rows in order; the carried state is one value per
    partition, never the rows themselves.  ``sized_from`` (for example the raw
    topic) sizes the arrival buckets without decoding the messages again.
    """
    import pandas as pd

    n_partitions = partitions.select("partition").distinct().count()  # topic partition count
    kwargs = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    bucket = range_buckets(sized_from if sized_from is not None else valid, F.unix_micros("timestamp"),
                           **kwargs).column
    rows = valid.select(F.unix_micros("timestamp").alias("t"), "partition", "offset", "event_ms",
                        bucket.alias("b"))
    per_bucket = rows.groupBy("b", "partition").agg(F.max("event_ms").alias("m"))
    by_partition = Window.partitionBy("partition").orderBy("b")
    last_bucket = per_bucket.agg(F.max("b")).scalar()
    upto = (per_bucket
            .withColumn("upto", F.max("m").over(by_partition.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("until", F.coalesce(F.lead("b").over(by_partition), last_bucket)))
    # The maximum up to bucket b is the carry of buckets b+1 .. next bucket with that partition.
    carry = upto.where(F.col("b") < F.col("until")).select(
        F.explode(F.sequence(F.col("b") + 1, F.col("until"))).alias("b"), "partition",
        F.col("upto").alias("carry"))

    def walk(frame: pd.DataFrame, carried: pd.DataFrame) -> pd.DataFrame:
        if frame.empty:
            return pd.DataFrame({"partition": pd.Series([], dtype="int32"), "offset": pd.Series([], dtype="int64"),
                                 "event_ms": pd.Series([], dtype="int64"), "wm": pd.array([], dtype="Int64"),
                                 "late": pd.Series([], dtype="bool")})
        frame = frame.sort_values(["t", "partition", "offset"], kind="mergesort")
        state = {} if carried.empty or "partition" not in carried.columns else \
            dict(zip(carried["partition"].tolist(), carried["carry"].tolist()))
        low = min(state.values()) if len(state) == n_partitions else None
        wms, lates = [], []
        for p, e in zip(frame["partition"].tolist(), frame["event_ms"].tolist()):
            wm = None if low is None else low - delay_ms
            wms.append(wm)
            lates.append(wm is not None and e <= wm)
            old = state.get(p)
            if old is None or e > old:
                state[p] = e
                if len(state) == n_partitions and (low is None or old is None or old == low):
                    low = min(state.values())
        return pd.DataFrame({"partition": frame["partition"].astype("int32"), "offset": frame["offset"],
                             "event_ms": frame["event_ms"], "wm": pd.array(wms, dtype="Int64"),
                             "late": lates})

    return (rows.groupBy("b").cogroup(carry.groupBy("b"))
            .applyInPandas(walk, "partition int, offset long, event_ms long, wm long, late boolean"))
