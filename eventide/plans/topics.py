"""Jobs across the topic dumps: unions of differently typed topics, co-processing
with side outputs, and completeness checks of offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.functions.time import DAY_US, floor_time
from eventide.operators.routing import union_all
from eventide.plans.sqlparts import jint, topic_json
from eventide.sources.tables import read_table
from eventide.sources.topics import with_doc


def _doc(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return with_doc(read_table(spark, data_dir, table))


def topic_union_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and product messages mapped onto one audit record and unioned (duplicates kept)."""
    def audit(df: DataFrame, event_ms) -> DataFrame:
        doc = F.col("doc")
        return df.select("topic", "partition", "offset", J.get_int(doc, "$.id").alias("entity_id"),
                         F.unix_millis("timestamp").alias("record_ms"), event_ms.alias("event_ms"),
                         doc.isNotNull().alias("is_json"))

    users = audit(_doc(spark, data_dir, "user_messages"), J.get_int(F.col("doc"), "$.createDate"))
    products = audit(_doc(spark, data_dir, "product_messages"), F.lit(None).cast("long"))
    return union_all(users, products)


TOPIC_UNION_AUDIT_SQL = f"""
WITH u AS ({topic_json('user_messages')}), p AS ({topic_json('product_messages')})
SELECT topic, partition, "offset", {jint('$.id')} AS entity_id, epoch_ms("timestamp") AS record_ms,
       {jint('$.createDate')} AS event_ms, j IS NOT NULL AS is_json FROM u
UNION ALL
SELECT topic, partition, "offset", {jint('$.id')}, epoch_ms("timestamp"), NULL::BIGINT, j IS NOT NULL FROM p
"""


def co_process(products: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Process both topics together, each side with its own filter.

    Returns ``main`` (rows of either side that pass), ``sideout1`` (rejected
    products) and ``sideout2`` (rejected users), all in one audit shape.
    """
    def shape(df: DataFrame, passes, side: str) -> DataFrame:
        doc = F.col("doc")
        return df.select("topic", "partition", "offset",
                         F.when(F.coalesce(passes, F.lit(False)), F.lit("main")).otherwise(F.lit(side)).alias("output"),
                         J.get_int(doc, "$.id").alias("entity_id"))

    pdoc = F.col("doc")
    product_ok = J.get_int(pdoc, "$.id").isNotNull() & (J.get_int(pdoc, "$.price") >= 0)
    user_ok = J.get_int(pdoc, "$.id").isNotNull() & J.get_int(pdoc, "$.age").between(0, 150)
    both = shape(products, product_ok, "sideout1").unionByName(shape(users, user_ok, "sideout2"))
    return {name: both.where(F.col("output") == name) for name in ("main", "sideout1", "sideout2")} | {"all": both}


def product_user_co_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of both topics with the output it is routed to."""
    return co_process(_doc(spark, data_dir, "product_messages"), _doc(spark, data_dir, "user_messages"))["all"]


PRODUCT_USER_CO_PROCESS_SQL = f"""
WITH u AS ({topic_json('user_messages')}), p AS ({topic_json('product_messages')})
SELECT topic, partition, "offset",
       CASE WHEN {jint('$.id')} IS NOT NULL AND {jint('$.price')} >= 0 THEN 'main' ELSE 'sideout1' END AS output,
       {jint('$.id')} AS entity_id FROM p
UNION ALL
SELECT topic, partition, "offset",
       CASE WHEN {jint('$.id')} IS NOT NULL AND {jint('$.age')} BETWEEN 0 AND 150 THEN 'main' ELSE 'sideout2' END,
       {jint('$.id')} FROM u
"""


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each topic partition.

    A gap starts after a present offset whose successor is absent and ends
    before a present offset whose predecessor is absent.  Both are found with
    anti-joins on ``offset +/- 1`` (shuffled by offset, so a busy partition is
    spread evenly); the k-th start of a partition pairs with its k-th end.
    """
    present = messages.select("topic", "partition", "offset").distinct()
    bounds = present.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    nxt = present.select("topic", "partition", (F.col("offset") - 1).alias("offset"))
    prv = present.select("topic", "partition", (F.col("offset") + 1).alias("offset"))
    starts = (present.join(nxt, ["topic", "partition", "offset"], "left_anti")
              .join(bounds, ["topic", "partition"]).where(F.col("offset") < F.col("hi"))
              .select("topic", "partition", (F.col("offset") + 1).alias("first_missing")))
    ends = (present.join(prv, ["topic", "partition", "offset"], "left_anti")
            .join(bounds, ["topic", "partition"]).where(F.col("offset") > F.col("lo"))
            .select("topic", "partition", (F.col("offset") - 1).alias("last_missing")))
    from pyspark.sql import Window
    k = Window.partitionBy("topic", "partition")
    starts = starts.withColumn("__k", F.row_number().over(k.orderBy("first_missing")))
    ends = ends.withColumn("__k", F.row_number().over(k.orderBy("last_missing")))
    return (starts.join(ends, ["topic", "partition", "__k"])
            .select("topic", "partition", "first_missing", "last_missing",
                    (F.col("last_missing") - F.col("first_missing") + 1).alias("missing")))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges per topic partition across the three topic dumps."""
    cols = ("topic", "partition", "offset")
    topics = [read_table(spark, data_dir, t, *cols)
              for t in ("metric_messages", "product_messages", "user_messages")]
    return offset_gaps(union_all(*topics))


TOPIC_OFFSET_GAPS_SQL = """
WITH a AS (SELECT topic, partition, "offset" FROM metric_messages UNION SELECT topic, partition, "offset"
           FROM product_messages UNION SELECT topic, partition, "offset" FROM user_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nx FROM a)
SELECT topic, partition, "offset" + 1 AS first_missing, nx - 1 AS last_missing, nx - "offset" - 1 AS missing
FROM n WHERE nx > "offset" + 1
"""


def archive_manifest(messages: DataFrame) -> DataFrame:
    """What an archive of topics holds, per topic, partition and UTC day of the record timestamp.

    ``checksum`` adds up the CRC-32 of every value, so it depends on neither
    the order nor the files of the archive.
    """
    return messages.groupBy("topic", "partition", floor_time(F.col("timestamp"), DAY_US).alias("day_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.coalesce(F.sum(F.octet_length("value").cast("long")), F.lit(0)).alias("bytes"),
        F.coalesce(F.sum(F.crc32("value")), F.lit(0)).alias("checksum"))


def topic_archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the metric, product and user topics."""
    columns = ["topic", "partition", "offset", "timestamp", "value"]
    metric, product, user = (read_table(spark, data_dir, f"{name}_messages", *columns)
                             for name in ("metric", "product", "user"))
    return archive_manifest(metric.unionByName(product).unionByName(user))
