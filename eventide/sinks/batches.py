"""Tables that a stream fills batch by batch.

Every micro-batch has a folder of its own, which counts only once its write has
committed.  A batch that failed half-way leaves nothing to see, and one that is
delivered again after a restart changes nothing, so each row is stored exactly
once however often a query stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class BatchTable:
    """The rows under ``folder``, with columns as in ``schema`` (a DDL string) and the number of their ``batch``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema

    def _committed(self) -> dict[int, str]:
        """The folder of each batch whose write has committed."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        pattern = path(f"{self.folder}/batch=*/attempt=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = sorted((status.getPath().getParent().toString() for status in found), reverse=True)
        return {int(folder.rsplit("batch=", 1)[1].split("/")[0]): folder for folder in folders}

    def write(self, rows: DataFrame, batch: int) -> None:
        """Store the rows of a batch, unless an earlier delivery has."""
        if batch not in self._committed():
            rows.write.parquet(f"{self.folder}/batch={batch}/attempt={uuid.uuid4().hex}")

    def read(self, before: int | None = None) -> DataFrame:
        """All committed rows, or those of batches numbered below ``before``."""
        folders = [folder for batch, folder in self._committed().items() if before is None or batch < before]
        if not folders:
            return self.spark.createDataFrame([], f"{self.schema}, batch long")
        return self.spark.read.schema(f"{self.schema}, batch long").option("basePath", self.folder).parquet(
            *folders).drop("attempt")
