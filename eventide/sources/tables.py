"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; naming columns prunes the scan to them."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def spread(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Use every core when a scan yields fewer splits than the cluster has slots.

    Parquet splits at row-group boundaries, so a small file written as one row
    group is read by a single task.  Large inputs have many splits and pass
    through unchanged; small ones are spread round-robin so CPU-heavy steps
    (JSON parsing, tokenizing) run in parallel.  Jobs whose first step is a
    shuffle do not need it.

    Where a step makes many rows of each, ``rows_per_task`` bounds what one
    task holds: larger inputs get as many tasks as that takes.
    """
    if df.isStreaming:
        return df
    tasks = df.sparkSession.sparkContext.defaultParallelism
    if rows_per_task:
        tasks = max(tasks, math.ceil(df.count() / rows_per_task))
    if df.rdd.getNumPartitions() < tasks:
        return df.repartition(tasks)
    return df
