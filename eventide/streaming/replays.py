"""Recorded feeds run as streams from end to end, with their results read back from the tables they fill."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.sqlparts import USERS
from eventide.plans.users import USER_COLUMNS, load_users
from eventide.session import checkpoint_root
from eventide.sinks.batches import BatchTable
from eventide.sources.tables import read_table
from eventide.sources.topics import decode_users
from eventide.streaming.sources import recorded_table
from eventide.streaming.tables import editor_sessions_so_far, keep_editor_sessions


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per editor after the recorded edit feed has run as a stream and ended."""
    edits = recorded_table(spark, data_dir, "edit_events")
    folder = _new_folder(spark, "editor-sessions")
    keep_editor_sessions(edits.select("seq", "user", "ts", "byte_diff"), folder, f"{folder}/progress",
                         until_read=True).awaitTermination()
    return editor_sessions_so_far(spark, folder, ended=True)


def repeated_user_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """What two loads of the whole user topic do to the user table, one after the other.

    Each load is a batch of the written table, and the second meets the rows
    that the first left, so the counts show whether a replay is harmless.
    """
    existing = read_table(spark, data_dir, "app_users", *USER_COLUMNS)
    table = BatchTable(spark, _new_folder(spark, "users"), "id long, username string, age int, create_date date")
    table.write(existing, 0)
    decoded = decode_users(read_table(spark, data_dir, "user_messages"))
    for load in (1, 2):
        table.write(load_users(table.read(before=load), decoded)["inserts"], load)
    messages, rejected = decoded.agg(F.count(F.lit(1)), F.count_if(F.col("reason").isNotNull())).first()
    loads = F.transform(F.array(F.lit(1), F.lit(2)), lambda load: F.struct(
        load.alias("load"), F.get("inserted", load).alias("inserted"),
        F.aggregate(F.slice("inserted", F.lit(1), load + 1), F.lit(0).cast("long"), lambda a, b: a + b).alias("table_rows")))
    counts = table.read().agg(F.array(*[F.count_if(F.col("batch") == load) for load in range(3)]).alias("inserted"))
    return counts.select(F.inline(loads)).select(
        "load", F.lit(messages).cast("long").alias("messages"), "inserted",
        (F.lit(messages - rejected) - F.col("inserted")).cast("long").alias("skipped"),
        F.lit(rejected).cast("long").alias("rejected"), "table_rows")


REPEATED_USER_LOAD_SQL = f"""
WITH {USERS},
n AS (SELECT count(*) AS messages, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
             count(DISTINCT id) FILTER (WHERE reason IS NULL AND id NOT IN (SELECT id FROM app_users)) AS new
      FROM users)
SELECT l.load::INT AS load, messages, if(l.load = 1, new, 0) AS inserted,
       messages - rejected - if(l.load = 1, new, 0) AS skipped, rejected,
       new + (SELECT count(*) FROM app_users) AS table_rows
FROM n, (VALUES (1), (2)) l(load)
"""
