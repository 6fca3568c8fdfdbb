"""Exact dedup: one document stays of each group with the same text.

Texts are equal when they match after every run of white space becomes one
space; they are compared by SHA-256.  A few digests can hold a large share of
all rows, so a frequent-items (Misra-Gries) sketch names the most frequent
digests first.  Their groups are counted with partial sums and broadcast (at
most ``HEAVY`` rows), and their rows never enter the shuffle that groups the
others.

Defined cases: a null text equals an empty one; of equal texts the smallest
``doc_id`` stays, a null id only when no other row has the text; of rows
repeated with the same id exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import stored
from eventide.llm.wording import GAP
from eventide.sources.tables import read_table

#: Digests treated as frequent, and counters in the sketch that finds them.
HEAVY, COUNTERS = 256, 4096


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of white space made one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), GAP, " "), 256)


def _heavy_groups(digests: DataFrame, order: Column) -> DataFrame:
    """Size and first row of the most frequent digests; at most ``HEAVY`` rows."""
    sketch = F.expr(f"approx_top_k(text_sha256, {HEAVY}, {COUNTERS})")
    named = digests.agg(sketch.alias("top")).select(F.explode("top.item").alias("text_sha256"))
    return (digests.join(F.broadcast(named), "text_sha256", "left_semi")
            .groupBy("text_sha256").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size")))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the group it belongs to.

    Returns ``doc_id``, ``keep_id`` (the row that stays), ``group_size``,
    ``kept`` and ``text_sha256``.
    """
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"),
                                 F.monotonically_increasing_id().alias("row")), "digests")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("row").alias("row"))
    heavy = F.broadcast(stored(_heavy_groups(digests, order), "heavy-digests"))
    group = Window.partitionBy("text_sha256")
    rest = (digests.join(heavy, "text_sha256", "left_anti")
            .withColumn("first", F.min(order).over(group))
            .withColumn("group_size", F.count(F.lit(1)).over(group)))
    return digests.join(heavy, "text_sha256").unionByName(rest).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    rows = docs.select(F.struct("*").alias("doc"), text_digest(F.col("text")).alias("text_sha256"))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"))
    heavy = stored(_heavy_groups(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), order),
                   "heavy-digests")
    own = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id").alias("doc_id"))
    # Copies in frequent groups go before the shuffle; what is left of them is the first row and its repeats.
    left = rows.join(F.broadcast(heavy), "text_sha256", "left").filter(F.col("first").isNull() | (own <= F.col("first")))
    nth = F.row_number().over(Window.partitionBy("text_sha256").orderBy(own))
    return left.withColumn("nth", nth).filter("nth = 1").select("doc.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group, group size and verdict of every document."""
    return duplicate_groups(read_table(spark, data_dir, "documents", "doc_id", "text"))
