"""Per-partition writers with chunked flushes and idempotent keys.

``write_partitions`` runs on the executors: each task opens one client,
sends its rows in chunks of ``batch_size`` and closes the client.  Because
every record carries a stable key (document id, hash field, row key), a retried
task or a replayed micro-batch overwrites instead of duplicating.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame


class BatchClient(Protocol):
    def send(self, records: list[dict]) -> None: ...

    def close(self) -> None: ...


def write_partitions(df: DataFrame, client_factory: Callable[[int], BatchClient], batch_size: int = 3000) -> None:
    """Send every row of ``df`` through a client opened once per task.

    ``client_factory(partition_id)`` builds the client on the executor.
    Rows are sent as dicts in chunks of at most ``batch_size``.
    """
    def send_partition(rows: Iterable) -> None:
        from pyspark import TaskContext

        context = TaskContext.get()
        client = client_factory(context.partitionId() if context else 0)
        try:
            chunk = []
            for row in rows:
                chunk.append(row.asDict())
                if len(chunk) >= batch_size:
                    client.send(chunk)
                    chunk = []
            if chunk:
                client.send(chunk)
        finally:
            client.close()

    df.foreachPartition(send_partition)


def write_each_batch(batch_sink: Callable[[DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """Adapt a batch sink for ``writeStream.foreachBatch``; the sink must be
    idempotent by key because a failed micro-batch is replayed."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch_sink(batch)

    return per_batch


def fan_out(*sinks: Callable[[DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """One stream feeding several sinks: each micro-batch is computed once
    (persisted for the duration of the batch) and handed to every sink."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch)
        finally:
            batch.unpersist()

    return per_batch
