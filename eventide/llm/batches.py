"""Helpers for the parts of an operator that run in Python on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc


class Remembered(dict):
    """A function's recent results, ``limit`` at most.

    When half as many are held, they become the older half, which is given up
    at the next turn but for the results used in between.  The function never
    returns None.
    """

    def __init__(self, function: Callable, limit: int):
        super().__init__()
        self.function, self.limit, self.older = function, limit, {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.function(key)
        if 2 * len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def sliced(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most`` bytes in ``column``, one row at least."""
    for batch in batches:
        begin = size = 0
        for i, n in enumerate(pc.binary_length(batch[column]).to_pylist()):
            size += n or 0
            if size >= most:
                yield batch.slice(begin, i + 1 - begin)
                begin, size = i + 1, 0
        if begin < batch.num_rows:
            yield batch.slice(begin)
