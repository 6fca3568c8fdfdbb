"""Joins of the two-stream operators: window joins, size-checked broadcasts and
as-of lookups of a changing rule stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, range_buckets, running

# Largest row count a side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``small`` to every task when its row count is proven below
    ``max_rows``; otherwise fall back to a shuffled join."""
    rows = small.count()
    side = F.broadcast(small) if rows <= max_rows else small
    return big.join(side, on, how)


def window_join(left: DataFrame, right: DataFrame, keys: list[str], window_col: str = "window_start",
                how: str = "inner") -> DataFrame:
    """Equi-join of rows of the same key that fall into the same window.

    Both sides must carry ``window_col`` (for example a tumbling window start);
    the join emits every pair of the key and window, as a window join does.
    """
    return left.join(right, [*keys, window_col], how)


def asof_rules(events: DataFrame, rules: DataFrame, keys: list[str], event_time_us: Column,
               rule_time_us: Column, rule_payload: list[str], rule_order: list[str],
               out: str = "rule", buckets=None) -> DataFrame:
    """Attach to each event the rule in force at its time.

    For an event and its key, the rule in force is the one with the largest
    time not after the event's (ties broken by ``rule_order``, larger wins).
    Events and rules are merged into one keyed stream ordered by time (rules
    first at equal times) and a running max carries the latest rule forward;
    the scan is bucketed by time, so a busy key is not pinned to one task.
    ``buckets`` (micro-second scale) may be sized from a cheaper input, such as
    the record times of the same messages.
    """
    rule_struct = F.struct(rule_time_us.alias("__t"), *[F.col(c) for c in rule_order],
                           *[F.col(c) for c in rule_payload])
    event_cols = events.columns
    ev = events.select(*event_cols, event_time_us.alias("__time"), F.lit(1).alias("__kind"))
    rl = rules.select(*keys, rule_time_us.alias("__time"), F.lit(0).alias("__kind"), rule_struct.alias("__rule"))
    merged = ev.unionByName(rl, allowMissingColumns=True)
    bucket = buckets.of(F.col("__time")) if buckets is not None else range_buckets(merged, F.col("__time"))
    scanned = running(merged, keys, [F.col("__time"), F.col("__kind")], [Running(out, "max", F.col("__rule"))],
                      bucket)
    return scanned.where(F.col("__kind") == 1).select(*event_cols, out)
