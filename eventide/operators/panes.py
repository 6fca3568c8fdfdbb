"""Triggers and evictors, expressed as operators that return panes.

A pane is one firing of a window: ``(key, window, pane, aggregates)``.  Each
trigger below states when a window fires and what the pane holds, so the
result is a plain DataFrame of firings rather than timer callbacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import Buckets, Running, range_buckets, running
from eventide.operators.windows import count_index


def early_panes(rows: DataFrame, keys: list[str], window_start: str, window_size_us: int,
                ts: str, every_us: int, aggs: dict[str, tuple[str, Column]]) -> DataFrame:
    """Continuous trigger: early results at every ``every_us`` boundary.

    For each key and window with rows, a pane fires at every boundary ``b``
    (a multiple of ``every_us``) with ``first_ts < b <= window_end``; it holds
    the window's rows with ``ts < b``.  ``aggs`` maps an output name to
    ``("count" | "sum", expr)``; the values are cumulative.
    """
    part = [*keys, window_start]
    us = F.unix_micros(ts)
    # Each row counts from the first boundary after it: its "step".
    step = (rows.withColumn("__t", F.timestamp_micros(us - F.pmod(us, F.lit(every_us)) + F.lit(every_us)))
            .groupBy(*part, "__t")
            .agg(*[(F.count(F.lit(1)) if op == "count" else F.sum(expr)).alias(name)
                   for name, (op, expr) in aggs.items()]))
    step_interval = F.expr(f"INTERVAL {every_us} MICROSECONDS")
    bounds = (step.groupBy(*part).agg(F.min("__t").alias("__first"))
              .withColumn("__end", F.timestamp_micros(F.unix_micros(window_start) + F.lit(window_size_us)))
              .select(*part, F.explode(F.sequence("__first", "__end", step_interval)).alias("__t"),
                      *[F.lit(None).cast("long").alias(name) for name in aggs])
              .withColumn("__bound", F.lit(1)))
    # A boundary sums the steps at or before it; steps sort before an equal boundary.
    merged = step.withColumn("__bound", F.lit(0)).unionByName(bounds)
    upto = Window.partitionBy(*part).orderBy("__t", "__bound") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return (merged.select(*part, "__t", "__bound",
                          *[F.coalesce(F.sum(name).over(upto), F.lit(0)).alias(name) for name in aggs])
            .where(F.col("__bound") == 1)
            .select(*part, F.col("__t").alias("pane_end"), *aggs))


def fire_and_purge_on(df: DataFrame, keys: list[str], seq: str, fire: Column,
                      aggs: list[Column], rows_per_bucket: int | None = None) -> DataFrame:
    """Custom trigger on a global window per key: a row matching ``fire``
    fires the pane of rows since the previous purge (itself included), then
    purges.  Rows after a key's last firing row are never emitted."""
    kwargs = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    bucket = range_buckets(df, F.col(seq), **kwargs)
    flagged = df.withColumn("__fire", F.coalesce(fire, F.lit(False)).cast("long"))
    numbered = running(flagged, keys, [F.col(seq)],
                       [Running("pane_index", "sum", F.col("__fire"), inclusive=False)], bucket)
    numbered = numbered.withColumn("pane_index", F.coalesce("pane_index", F.lit(0)).cast("long"))
    panes = (numbered.groupBy(*keys, "pane_index")
             .agg(F.max("__fire").alias("__fired"), F.min(seq).alias("first_seq"),
                  F.max(seq).alias("last_seq"), *aggs))
    return panes.where(F.col("__fired") == 1).drop("__fired")


def triggered_panes(df: DataFrame, keys: list[str], order: list[Column], fire: Column, purge: Column,
                    aggs: list[Running], buckets: Buckets) -> DataFrame:
    """Custom trigger on a global window per key whose rows may fire, purge, both or neither.

    A row first joins its key's window.  Where ``fire`` holds, it is returned
    with ``aggs`` over the window so far; where ``purge`` holds, the window is
    emptied after it.  Purges number the stretches of a key, and the running
    aggregates start anew in each, so tasks share a busy key.
    """
    flags = df.withColumn("__fires", F.coalesce(fire, F.lit(False))).withColumn(
        "__purges", F.coalesce(purge, F.lit(False)).cast("long"))
    stretches = running(flags, keys, order, [Running("__purged", "sum", F.col("__purges"), inclusive=False)], buckets)
    stretches = stretches.withColumn("__stretch", F.coalesce("__purged", F.lit(0)))
    return running(stretches, [*keys, "__stretch"], order, aggs, buckets).where("__fires").drop(
        "__fires", "__purges", "__purged", "__stretch")


def count_trigger_evict_after(df: DataFrame, keys: list[str], seq: str, every: int, keep: int,
                              aggs: list[Column], rows_per_bucket: int | None = None) -> DataFrame:
    """A global window per key with a count trigger of ``every`` rows and a
    count evictor applied after each firing that keeps the newest ``keep``
    rows.  Pane ``k`` (0-based) fires at the key's row ``every * (k + 1)`` and
    holds rows ``max(1, every * k - keep + 1) .. every * (k + 1)``."""
    if keep > every:
        raise ValueError("keep must not exceed the trigger count")
    indexed = count_index(df, keys, seq, "__rn", rows_per_bucket)
    rn = F.col("__rn")
    # Pane k holds rn in [every*k - keep + 1, every*(k+1)]: a row is in pane
    # ceil(rn/every) - 1 and, when among the newest ``keep`` of it, the next one.
    home = (F.ceil(rn / every) - 1).cast("long")
    in_next = (rn > (home + 1) * every - keep)
    panes_of = F.when(in_next, F.array(home, home + 1)).otherwise(F.array(home))
    members = indexed.withColumn("pane_index", F.explode(panes_of))
    grouped = (members.groupBy(*keys, "pane_index")
               .agg(F.max("__rn").alias("__last"), F.count(F.lit(1)).alias("rows"),
                    F.min(seq).alias("first_seq"), F.max(seq).alias("last_seq"), *aggs))
    return grouped.where(F.col("__last") == (F.col("pane_index") + 1) * every).drop("__last")


def keep_newest(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """Count evictor: keep the newest ``n`` rows of each window (by ``order`` descending)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*[c.desc() for c in order]))
    return df.withColumn("__rank", rank).where(F.col("__rank") <= n).drop("__rank")


def keep_recent(df: DataFrame, keys: list[str], ts: str, within_us: int) -> DataFrame:
    """Time evictor: keep rows with ``ts > max(ts) - within`` of their window."""
    latest = F.max(ts).over(Window.partitionBy(*keys))
    return (df.withColumn("__latest", latest)
            .where(F.unix_micros(ts) > F.unix_micros("__latest") - F.lit(within_us))
            .drop("__latest"))


def keep_near_last(df: DataFrame, keys: list[str], order_key: Column, value: str,
                   threshold: float) -> DataFrame:
    """Delta evictor: keep rows whose ``value`` is within ``threshold`` of the
    window's last row (last by ``order_key``)."""
    last = F.max(F.struct(order_key.alias("k"), F.col(value).alias("v"))).over(Window.partitionBy(*keys))
    return (df.withColumn("last_value", last.v)
            .where(F.abs(F.col(value) - F.col("last_value")) < threshold))
