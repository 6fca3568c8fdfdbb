"""Ordered scans (running aggregates) that never put a whole key in one task.

A running aggregate along an arrival order is a prefix scan.  Spark's analytic
window computes it per window partition, so a hot key -- or the whole table
when there is no key -- would land in a single task.  Here rows are cut into
buckets by ranges of the order value:

1. inside each (key, bucket) an analytic window gives the local running value;
2. a per-(key, bucket) summary holds the bucket's total;
3. an exclusive prefix over the (small) summary gives each bucket its carry;
4. the carry is joined back and combined with the local value.

Only associative aggregates are scanned this way: sum, count, max and min
(max/min of a struct give arg-max / arg-min and "last value" scans).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1_000_000
# Session setting that overrides the bucket size (rows per scan bucket).
ROWS_PER_BUCKET_CONF = "spark.eventide.scan.rowsPerBucket"

_KEY = "__scan_key"
_BUCKET = "__scan_bucket"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``op`` of ``expr`` over rows up to the current one.

    ``inclusive=False`` excludes the current row (the value "before arrival").
    """

    name: str
    op: str
    expr: Column
    inclusive: bool = True


_LOCAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


class Buckets:
    """A bucket column together with the number of buckets it can take.

    ``of(value)`` applies the same boundaries to another expression on the
    same scale (for example event times bucketed by the ranges found on the
    record times of the same messages).
    """

    def __init__(self, column: Column, count: int, assign=None):
        self.column = column
        self.count = count
        self._assign = assign

    def of(self, value: Column) -> Column:
        return self._assign(value) if self._assign else F.lit(0).cast("long")


def range_buckets(df: DataFrame, value: Column, rows_per_bucket: int | None = None) -> Buckets:
    """Bucket numbers from ranges of a long ``value`` (non-decreasing in it).

    One small aggregate (min, max, count) sizes equal-width buckets of about
    ``rows_per_bucket`` rows for evenly spread values.  When the values are
    not evenly spread (the largest equal-width bucket holds more than four
    times its share), the boundaries become approximate quantiles instead,
    and each row's bucket is found by a vectorized binary search over them.
    Either way the bucket is a pure function of the row, so recomputed tasks
    agree.  Null values fall into the first bucket (they sort first).
    """
    if rows_per_bucket is None:
        rows_per_bucket = int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF,
                                                       str(DEFAULT_ROWS_PER_BUCKET)))
    stats = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"),
                   F.count(value).alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    buckets = max(1, math.ceil(n / max(1, rows_per_bucket))) if lo is not None else 1
    if buckets == 1:
        return Buckets(F.lit(0).cast("long"), 1)
    width = max(1, (int(hi) - int(lo)) // buckets + 1)

    def linear(v: Column) -> Column:
        return F.coalesce(F.floor((v.cast("double") - F.lit(int(lo))) / F.lit(width)).cast("long"), F.lit(0).cast("long"))

    column = linear(value)
    largest = df.groupBy(column.alias("__b")).count().agg(F.max("count")).first()[0]
    if largest <= 4 * rows_per_bucket:
        return Buckets(column, buckets, linear)
    return quantile_buckets(df, value, buckets)


def quantile_buckets(df: DataFrame, value: Column, buckets: int) -> Buckets:
    """Buckets bounded by approximate quantiles of ``value`` (one boundary per
    bucket, collected to the driver; the count is bounded by the bucket count)."""
    probabilities = [i / buckets for i in range(1, buckets)]
    cuts = df.select(value.cast("double").alias("__v")).approxQuantile("__v", probabilities, 1 / (4 * buckets))
    bounds = np.unique(np.asarray(cuts, dtype="float64"))

    @F.pandas_udf("long")
    def locate(values: pd.Series) -> pd.Series:
        filled = values.astype("float64").fillna(-np.inf).to_numpy()
        return pd.Series(np.searchsorted(bounds, filled, side="right").astype("int64"))

    return Buckets(locate(value), len(bounds) + 1, locate)


def running(df: DataFrame, keys: list[str], order: list[Column], aggs: list[Running],
            bucket: Buckets | Column) -> DataFrame:
    """Add one column per ``Running`` with its running value along ``order``.

    ``bucket`` must be non-decreasing along ``order`` (a range of the order
    value).  ``keys`` may be empty for a scan over the whole input.  When the
    input fits one bucket, the scan is a single analytic window per key.
    """
    if isinstance(bucket, Buckets):
        if bucket.count == 1 and keys:
            within = Window.partitionBy(*keys).orderBy(*order)
            return df.select("*", *[
                _LOCAL[agg.op](agg.expr).over(within.rowsBetween(Window.unboundedPreceding,
                                                                 0 if agg.inclusive else -1)).alias(agg.name)
                for agg in aggs])
        bucket = bucket.column
    data = df.withColumn(_BUCKET, bucket)
    if keys:
        data = data.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))
        part = [_KEY, _BUCKET]
    else:
        part = [_BUCKET]
    # One shuffle by (key, bucket) feeds the local window, the bucket summary
    # and the join with the carry, so the input is read and shuffled once.
    data = data.repartition(*part)

    summary = data.groupBy(*part).agg(*[_LOCAL[agg.op](agg.expr).alias(f"__total_{agg.name}") for agg in aggs])
    within = Window.partitionBy(*part).orderBy(*order)
    local_cols = []
    for agg in aggs:
        frame = within.rowsBetween(Window.unboundedPreceding, 0 if agg.inclusive else -1)
        local_cols.append(_LOCAL[agg.op](agg.expr).over(frame).alias(f"__local_{agg.name}"))
    data = data.select("*", *local_cols)

    before = (Window.partitionBy(*part[:-1]) if keys else Window.partitionBy()) \
        .orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, *[
        _MERGE[agg.op](F.col(f"__total_{agg.name}")).over(before).alias(f"__carry_{agg.name}")
        for agg in aggs])
    if not keys:
        # One row per bucket: the carry table is bounded by the bucket count.
        carry = F.broadcast(carry)

    out = data.join(carry, on=part, how="left")
    results = []
    for agg in aggs:
        local, prior = F.col(f"__local_{agg.name}"), F.col(f"__carry_{agg.name}")
        if agg.op in ("sum", "count"):
            if agg.op == "count":
                value = F.coalesce(local, F.lit(0)) + F.coalesce(prior, F.lit(0))
            else:
                value = F.when(local.isNull() & prior.isNull(), F.lit(None)) \
                    .otherwise(F.coalesce(local, F.lit(0)) + F.coalesce(prior, F.lit(0)))
        elif agg.op == "max":
            value = F.greatest(local, prior)
        else:
            value = F.least(local, prior)
        results.append(value.alias(agg.name))
    return out.select(*df.columns, *results)
