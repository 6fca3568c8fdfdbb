"""Relational tables over JDBC: parallel range reads and idempotent inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of a numeric column."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def insert_new(df: DataFrame, url: str, table: str, key: str, properties: dict[str, str] | None = None,
               batch_size: int = 1000) -> int:
    """Append the rows of ``df`` whose ``key`` the table does not hold yet.

    Rows are deduplicated by key first and anti-joined with the keys already
    stored, so replaying the same input inserts nothing twice.  Writes are
    batched (``batchsize``) from the executors.  Returns the inserted count.
    """
    props = dict(properties or {})
    stored = df.sparkSession.read.jdbc(url, table, properties=props).select(key)
    new = df.dropDuplicates([key]).join(stored, key, "left_anti")
    new = new.persist()
    try:
        count = new.count()
        if count:
            new.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=props)
        return count
    finally:
        new.unpersist()
