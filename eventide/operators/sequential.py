"""Order-dependent folds that no associative scan can express.

A non-associative reduce (such as ``(a + b) / 2`` with truncation) or a
trigger whose anchor moves on every firing must visit a key's rows one after
another.  Rows are hash-partitioned by key and sorted within each partition;
``mapInPandas`` then streams each partition in Arrow batches, carrying the
current key's state across batch boundaries.  Memory stays bounded by the
batch size no matter how large a key is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_sorted(df: DataFrame, keys: list[str], order: list[Column], step: Callable,
                init: Callable, schema: str, num_partitions: int | None = None,
                finish: Callable | None = None) -> DataFrame:
    """Fold each key's rows in ``order`` with ``step(state, row) -> (state, out)``.

    ``init(row)`` builds the state from a key's first row and returns
    ``(state, out)``; ``out`` is a dict of output columns or None to emit
    nothing.  ``finish(key, state)`` may emit one more dict when a key ends.
    Rows are plain dicts of the input columns.
    """
    # Without a fixed count, adaptive execution sizes the partitions.
    spread = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    ordered = spread.sortWithinPartitions(*keys, *order)
    out_cols = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            rows = []
            key_values = list(zip(*[batch[k].tolist() for k in keys]))
            records = batch.to_dict("records")
            for key, row in zip(key_values, records):
                if key != current:
                    if current is not None and finish is not None:
                        done = finish(current, state)
                        if done is not None:
                            rows.append(done)
                    current = key
                    state, out = init(row)
                else:
                    state, out = step(state, row)
                if out is not None:
                    rows.append(out)
            yield pd.DataFrame(rows, columns=out_cols)
        if current is not None and finish is not None:
            done = finish(current, state)
            if done is not None:
                yield pd.DataFrame([done], columns=out_cols)

    return ordered.mapInPandas(run, schema)
