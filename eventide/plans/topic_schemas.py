"""What the messages of a topic really hold, whatever their producers promise."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.routing import union_all
from eventide.sources.tables import read_table, spread

TYPES = {dict: "object", list: "array", str: "string", int: "integer", float: "decimal", bool: "boolean",
         type(None): "null"}


def _no_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Only the types of numbers matter, so numbers of any size pass.
_DECODER = json.JSONDecoder(parse_int=lambda digits: 0, parse_float=lambda digits: 0.0, parse_constant=_no_json)


def paths_and_types(value: bytes | None) -> list[tuple[str, str]]:
    """Every path of a JSON value with the type found there.

    A path is a JSON Pointer: "" is the whole value, "/a/b" the member b of its
    member a.  Objects are entered, arrays are not.  Of a repeated name the last
    member counts.  A null gives the type ``missing``, and whatever isn't one JSON
    value in UTF-8, or nests deeper than the parser can follow, ``invalid``.
    """
    if value is None:
        return [("", "missing")]
    try:
        root = _DECODER.decode(value.decode("utf-8"))
    except (ValueError, RecursionError):
        return [("", "invalid")]
    found, pending = [], [("", root)]
    while pending:
        path, item = pending.pop()
        found.append((path, TYPES[type(item)]))
        if isinstance(item, dict):
            pending.extend((f"{path}/{name.replace('~', '~0').replace('/', '~1')}", member)
                           for name, member in item.items())
    return found


def schema_report(messages: DataFrame) -> DataFrame:
    """Per topic, path and type, how many messages hold it, and the first and last record timestamp of these.

    Each batch of messages is counted where it is read, so only distinct paths
    are shuffled.  A name with half a surrogate pair, which no text can hold, is
    reported with question marks.
    """
    schema = pa.schema([("topic", pa.string()), ("path", pa.string()), ("type", pa.string()),
                        ("messages", pa.int64()), ("first_us", pa.int64()), ("last_us", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str, str], list[int]] = {}
            for topic, value, us in zip(*(column.to_pylist() for column in batch.columns)):
                for path, kind in paths_and_types(value):
                    entry = seen.setdefault((topic, path, kind), [0, us, us])
                    entry[0] += 1
                    entry[1], entry[2] = min(entry[1], us), max(entry[2], us)
            rows = [(topic, path.encode("utf-8", "replace").decode(), kind, *entry)
                    for (topic, path, kind), entry in seen.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    counted = spread(messages.select("topic", "value", F.unix_micros("timestamp").alias("us"))).mapInArrow(
        count, "topic string, path string, type string, messages long, first_us long, last_us long")
    return counted.groupBy("topic", "path", "type").agg(
        F.sum("messages").alias("messages"), F.timestamp_micros(F.min("first_us")).alias("first_seen"),
        F.timestamp_micros(F.max("last_us")).alias("last_seen"))


def topic_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types in the metric, product, user and sale topics."""
    return schema_report(union_all(*[read_table(spark, data_dir, f"{name}_messages", "topic", "value", "timestamp")
                                     for name in ("metric", "product", "user", "sale")]))
