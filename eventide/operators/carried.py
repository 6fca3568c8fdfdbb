"""Order-dependent folds that many tasks share, even for one busy key.

Rows are cut into buckets along their order.  A fold such as ``(a + b) / 2`` is
not associative, yet what a bucket does to the value carried into it can be
summed up in a few numbers:

1. each bucket sums up its rows, per key;
2. per key, the value carried into each bucket follows from these summaries;
3. each bucket folds its rows from the carried values.

One task holds one bucket, whatever the keys in it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.scan import Buckets

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def _runs(rows: pa.Table, key: str, order: list[str]) -> tuple[pa.Table, list[int], list[tuple[int, int]]]:
    """The rows sorted by key and order, with each key and the range of its rows."""
    rows = rows.sort_by([(name, "ascending") for name in (key, *order)])
    keys = rows[key].to_numpy()
    cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return rows, keys[cuts[:-1]].tolist(), list(pairwise(cuts))


def carried_fold(df: DataFrame, key: str, order: list[str], value: str, buckets: Buckets, out: str,
                 summarize: Callable[[list[int]], list[list[int]]],
                 carry_on: Callable[[int, list[list[int]]], int],
                 replay: Callable[[int, list[int]], list[int | None]]) -> DataFrame:
    """Fold ``value`` per ``key`` (a long) along ``order`` and add the result of each row as ``out``.

    ``summarize`` sums up the values of one key in one bucket, beginning with
    its first value; ``carry_on`` takes a carried value past such a summary;
    ``replay`` gives the results of a bucket's values, None for rows to leave
    out.  A key's first value is the value carried into its first bucket.
    """
    rows, columns = df.withColumn("__b", buckets.column), df.columns

    def summaries(bucket: pa.Table) -> pa.Table:
        bucket, keys, runs = _runs(bucket, key, order)
        values = bucket[value].to_pylist()
        return pa.table({key: pa.array(keys, pa.int64()), "__b": pa.array([bucket["__b"][0].as_py()] * len(keys)),
                         "__sum": pa.array([summarize(values[a:b]) for a, b in runs], pa.list_(pa.list_(pa.int64())))})

    def carries(part: pa.Table) -> pa.Table:
        part, _, runs = _runs(part, key, ["__b"])
        sums, carried = part["__sum"].to_pylist(), []
        for a, b in runs:
            carry = sums[a][0][0]
            for own in sums[a:b]:
                carried.append(carry)
                carry = carry_on(carry, own)
        return part.select([key, "__b"]).append_column("__carry", pa.array(carried, pa.int64()))

    def folded(bucket: pa.Table, carried: pa.Table) -> pa.Table:
        bucket, keys, runs = _runs(bucket, key, order)
        values, carry = bucket[value].to_pylist(), dict(zip(carried[key].to_pylist(), carried["__carry"].to_pylist()))
        results = pa.array([result for own, (a, b) in zip(keys, runs) for result in replay(carry[own], values[a:b])],
                           pa.int64())
        return bucket.select(columns).append_column(out, results).filter(results.is_valid())

    summed = rows.groupBy("__b").applyInArrow(summaries, f"{key} long, __b long, __sum array<array<long>>")
    # As many groups of keys as buckets, so that a group is no larger than a bucket.
    part = F.pmod(F.xxhash64(key), F.lit(buckets.count))
    carried = summed.groupBy(part).applyInArrow(carries, f"{key} long, __b long, __carry long")
    return rows.groupBy("__b").cogroup(carried.groupBy("__b")).applyInArrow(
        folded, T.StructType([*df.schema.fields, T.StructField(out, T.LongType())]))


def halved(a: int, b: int) -> int:
    """``(a + b) / 2``, truncated toward zero."""
    total = a + b
    return total // 2 if total >= 0 else -(-total // 2)


def halving_fold(df: DataFrame, key: str, order: list[str], value: str, buckets: Buckets,
                 out: str = "acc") -> DataFrame:
    """Per key ``acc = first value``, then ``acc = (acc + value) / 2``, with every intermediate result.

    A step halves the distance between two carried values.  After at most 65
    rows all possible ones are within one of each other and stay so; a bucket is
    summed up by these rows and what the two that remain become at its end.
    """
    def summarize(values: list[int]) -> list[list[int]]:
        low, high, n = LONG_MIN, LONG_MAX, 0
        while n < len(values) and high - low > 1:
            low, high, n = halved(low, values[n]), halved(high, values[n]), n + 1
        if high - low > 1:
            return [values, []]
        lowest = low
        for v in values[n:]:
            low, high = halved(low, v), halved(high, v)
        return [values[:n], [lowest, low, high]]

    def carry_on(carry: int, summary: list[list[int]]) -> int:
        head, ends = summary
        for v in head:
            carry = halved(carry, v)
        return ends[1 if carry == ends[0] else 2] if ends else carry

    def replay(carry: int, values: list[int]) -> list[int | None]:
        return [carry := halved(carry, v) for v in values]

    return carried_fold(df, key, order, value, buckets, out, summarize, carry_on, replay)


def anchor_ends(values: list[int], threshold: int) -> list[list[int]]:
    """What the rows of a bucket do to any anchor carried into it.

    A carried anchor first fires at a new highest or lowest value.  Returned
    are those values and the anchor at the end after firing there, until the
    values span twice the threshold and every anchor has fired.
    """
    low = high = values[0]
    firsts: list[int] = []
    anchors: list[int] = []  # in force, ascending, all within the threshold of the last value
    since: dict[int, list[int]] = {}  # anchor: the firsts that led to it
    for i, v in enumerate(values):
        left, right = bisect_left(anchors, v - threshold), bisect_left(anchors, v + threshold + 1)
        fired = anchors[:left] + anchors[right:]
        anchors = anchors[left:right] if fired else anchors
        extreme = high - low <= 2 * threshold and (i == 0 or not low <= v <= high)
        if fired or extreme:
            merged = [since.pop(anchor) for anchor in (*fired, v) if anchor in since]
            place = bisect_left(anchors, v)
            if anchors[place:place + 1] != [v]:
                anchors.insert(place, v)
            since[v] = max(merged, key=len, default=[])
            for led in merged:
                if led is not since[v]:
                    since[v].extend(led)
        if extreme:
            firsts.append(v)
            since[v].append(len(firsts) - 1)
        low, high = min(low, v), max(high, v)
    ends = [0] * len(firsts)
    for anchor, led in since.items():
        for k in led:
            ends[k] = anchor
    return [firsts, ends]


def delta_trigger(df: DataFrame, key: str, order: list[str], value: str, buckets: Buckets,
                  threshold: int, out: str = "anchor_price") -> DataFrame:
    """Rows whose value lies more than ``threshold`` from the key's anchor, with that anchor.

    The first row is the first anchor; a row that fires becomes the next one.
    """
    def carry_on(anchor: int, summary: list[list[int]]) -> int:
        return next((end for v, end in zip(*summary) if abs(v - anchor) > threshold), anchor)

    def replay(anchor: int, values: list[int]) -> list[int | None]:
        fired: list[int | None] = []
        for v in values:
            fires = abs(v - anchor) > threshold
            fired.append(anchor if fires else None)
            anchor = v if fires else anchor
        return fired

    return carried_fold(df, key, order, value, buckets, out, lambda values: anchor_ends(values, threshold), carry_on,
                        replay)
