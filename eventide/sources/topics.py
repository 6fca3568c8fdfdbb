"""Message-topic dumps in broker row shape, decoded with Spark SQL.

A dump has one row per stored message: ``key``, ``value`` (bytes),
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``,
exactly the columns Spark's Kafka source yields.  The decoders below accept a
batch dump or a live ``readStream.format("kafka")`` DataFrame alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.sources.tables import spread

# Arrival order of a topic: record timestamp, then partition, then offset.
ARRIVAL = ["timestamp", "partition", "offset"]

UINT32_MAX = 4294967295
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def arrival_order() -> list[Column]:
    return [F.col(c).asc() for c in ARRIVAL]


def arrival_key() -> Column:
    """Struct that sorts in arrival order (usable in max/min scans)."""
    return F.struct(F.unix_micros("timestamp").alias("t"), F.col("partition").alias("p"),
                    F.col("offset").alias("o"))


def with_doc(df: DataFrame) -> DataFrame:
    """Add ``doc``: the value parsed as one UTF-8 JSON object, else null."""
    return spread(df).withColumn("doc", J.parse_object_bytes("value"))


def with_fields(df: DataFrame, fields: list[Column]) -> DataFrame:
    """Add the decoded ``fields`` (expressions over ``doc``) as columns.

    The fields are produced by a one-row generator over a struct.  The
    optimizer does not push filters on generated columns below a generator,
    so a later ``where`` on a decoded field cannot inline the JSON parse into
    the filter: every message is parsed exactly once.
    """
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def value_text(df: DataFrame) -> DataFrame:
    """Add ``line``: the value decoded as UTF-8 (invalid bytes become U+FFFD)."""
    return df.withColumn("line", J.utf8_text("value"))


def decode_metrics(df: DataFrame) -> DataFrame:
    """Decode metric messages.

    Adds ``doc``, ``name``, ``event_ms``, ``host_ip``, ``cluster``,
    ``used_percent`` and ``valid``: a valid metric is a JSON object with a
    non-empty string name and an integer timestamp.  Names are used exactly.
    """
    d = with_doc(df)
    doc = F.col("doc")
    name = J.get_string(doc, "$.name")
    event_ms = J.get_int(doc, "$.timestamp")
    return with_fields(d, [
        name.alias("name"),
        event_ms.alias("event_ms"),
        J.get_string(doc, "$.tags.host_ip").alias("host_ip"),
        J.get_string(doc, "$.tags.cluster").alias("cluster"),
        J.get_number(doc, "$.fields.used_percent").alias("used_percent"),
        (doc.isNotNull() & name.isNotNull() & (F.length(name) > 0) & event_ms.isNotNull())
        .alias("valid"),
    ])


def decode_prices(df: DataFrame) -> DataFrame:
    """Decode product messages into ``id``, ``price``, ``status`` and ``valid_price``.

    A valid price message is a JSON object whose id and price are JSON integers.
    """
    d = with_doc(df)
    doc = F.col("doc")
    pid, price = J.get_int(doc, "$.id"), J.get_int(doc, "$.price")
    return with_fields(d, [pid.alias("id"), price.alias("price"), J.get_int(doc, "$.status").alias("status"),
                           (pid.isNotNull() & price.isNotNull()).alias("valid_price")])


def user_reject_reason(doc: Column, text: Column) -> Column:
    """First failing check of a user message, or null when it can be loaded.

    Checks in order: one JSON object; integer id in [0, 4294967295]; string
    username of at most 100 characters; integer age in 32-bit range; and
    createDate integer, null or absent.
    """
    uid = J.get_int(doc, "$.id")
    username = J.get_string(doc, "$.username")
    age = J.get_int(doc, "$.age")
    create_kind = J.kind(doc, "$.createDate")
    return (F.when(doc.isNull(), F.lit("not_json"))
            .when(uid.isNull() | (uid < 0) | (uid > UINT32_MAX), F.lit("bad_id"))
            .when(username.isNull() | (F.char_length(username) > 100), F.lit("bad_username"))
            .when(age.isNull() | (age < INT32_MIN) | (age > INT32_MAX), F.lit("bad_age"))
            .when(create_kind.isNotNull() & (create_kind != J.NULL_KIND)
                  & (create_kind != J.INTEGER_KIND)
                  & ~(J.is_number_kind(create_kind) & J.large_integer(text, F.lit("createDate")).isNotNull()),
                  F.lit("bad_create_date")))


def decode_users(df: DataFrame) -> DataFrame:
    """Decode user messages into typed columns plus ``reason`` (null when loadable)."""
    d = with_doc(df)
    doc = F.col("doc")
    create_ms = J.get_int(doc, "$.createDate")
    return with_fields(d, [
        J.get_int(doc, "$.id").alias("id"),
        J.get_string(doc, "$.username").alias("username"),
        J.get_int(doc, "$.age").try_cast("int").alias("age"),
        F.date_from_unix_date(F.floor(create_ms / 86_400_000).try_cast("int")).alias("create_date"),
        user_reject_reason(doc, F.col("value").cast("string")).alias("reason"),
    ])
