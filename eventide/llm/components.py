"""Connected components of a graph kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import discard, stored


def connected(edges: DataFrame) -> DataFrame:
    """The component (``root``, its smallest vertex) of every vertex (``id``) of ``edges`` (``a``, ``b``), as a stored table.

    Every turn each vertex takes the smallest root among its neighbours, then
    the root of that root, so paths shorten by more than half.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct(), "edges")
    roots = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("root").alias("near"))
        lowest = roots.join(near, "id").select("id", F.least("root", "near").alias("near"), "root")
        above = roots.select(F.col("id").alias("near"), F.col("root").alias("above"))
        turned = stored(lowest.join(above, "near", "left").select(
            "id", F.least("near", F.coalesce("above", "near")).alias("root"), F.col("root").alias("before")), "roots")
        discard(roots)
        roots = turned
        if turned.filter("root < before").isEmpty():
            discard(both)
            return turned
