"""Streams that keep tables which later batches correct.

Each function starts a query that stores what its micro-batches found, and has a
counterpart that reads the whole result at any moment, also while the query
runs.  However a feed is cut into batches, and wherever a query stops and goes
on, the result is that of the whole feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.edit_reports import editor_days, first_arrivals, report_days, title_activity
from eventide.plans.edit_time import DELAY_US, hourly_lateness, lateness_totals
from eventide.plans.edit_windows import user_sessions
from eventide.plans.products import cell_writes, cells_left
from eventide.plans.topics import archive_manifest
from eventide.session import checkpoint_root
from eventide.sinks.batches import BatchTable

LEDGER = ("wiki string, window_start timestamp, on_time long, late long, dropped long, bytes long, "
          "dropped_bytes long")
DROPPED = "seq long, wiki string, ts timestamp, wm timestamp, window_end timestamp"
SESSIONS = ("user string, session_start timestamp, session_end timestamp, edits long, bytes long, "
            "live boolean")
TITLES = ("wiki string, day_start timestamp, title string, edits long, bot_edits long, bytes_added long, "
          "bytes_removed long")
EDITOR_DAYS = "wiki string, user string, day_start timestamp"
REPORTS = ("wiki string, day_start timestamp, edits long, bot_edits long, editors long, new_editors long, "
           "bytes_added long, bytes_removed long, top_title string, top_edits long")
CELL_WRITES = ("id long, deletes boolean, qualifier string, "
               "last struct<at: struct<t: long, p: int, o: long>, value: string>")


def _start(rows: DataFrame, per_batch: Callable[[DataFrame, int], None], checkpoint: str | None, name: str,
           until_read: bool) -> StreamingQuery:
    """Run ``per_batch`` on every micro-batch, each computed once; ``until_read`` stops after the data at hand."""
    def once(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            per_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(once).option(
        "checkpointLocation", checkpoint or f"{checkpoint_root(rows.sparkSession)}/{name}")
    return (writer.trigger(availableNow=True) if until_read else writer).start()


def judge_edits_on_arrival(edits: DataFrame, folder: str, checkpoint: str | None = None,
                           until_read: bool = False) -> StreamingQuery:
    """Hourly totals per wiki in which each edit meets the watermark in force when it arrived.

    Spark moves its own watermark between micro-batches only, so there the
    batches decide which edits are late.  Here every batch stores the largest
    event time it held, and the next one starts from the largest of all, row by
    row in ``seq`` order.  Edits too late even for the allowed lateness go to a
    side output.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = BatchTable(spark, f"{folder}/marks", "high_us long")
        seen = marks.read(before=batch_id).agg(F.max("high_us")).scalar()
        rows = hourly_lateness(batch, seen)
        BatchTable(spark, f"{folder}/totals", LEDGER).write(lateness_totals(rows), batch_id)
        BatchTable(spark, f"{folder}/dropped", DROPPED).write(
            rows.where("lateness = 'dropped'").select("seq", "wiki", "ts", "wm", "window_end"), batch_id)
        marks.write(batch.agg(F.max(F.unix_micros("ts")).alias("high_us")), batch_id)

    return _start(edits, per_batch, checkpoint, "judge_edits_on_arrival", until_read)


def judged_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per wiki and hour, the edits on time, late and dropped so far, and their bytes."""
    stored = BatchTable(spark, f"{folder}/totals", LEDGER).read()
    return stored.groupBy("wiki", "window_start").agg(
        *[F.sum(name).alias(name) for name in ("on_time", "late", "dropped", "bytes", "dropped_bytes")])


def dropped_edits(spark: SparkSession, folder: str) -> DataFrame:
    """The side output: edits that came too late for their window."""
    return BatchTable(spark, f"{folder}/dropped", DROPPED).read().drop("batch")


def _current_sessions(log: DataFrame) -> DataFrame:
    """The last entry of each session, without those that became part of another."""
    last = F.max(F.struct("batch", "session_end", "edits", "bytes", "live")).alias("last")
    return log.groupBy("user", "session_start").agg(last).where("last.live").select(
        "user", "session_start", "last.session_end", "last.edits", "last.bytes")


def keep_editor_sessions(edits: DataFrame, folder: str, checkpoint: str | None = None,
                         until_read: bool = False) -> StreamingQuery:
    """Sessions per editor that an edit may open, extend or join however late it arrives.

    A batch first forms its own sessions and then merges them with the stored
    sessions of the same editors.  It stores only sessions that changed; one
    that became part of an earlier session is marked as gone.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = BatchTable(spark, f"{folder}/sessions", SESSIONS)
        new = user_sessions(batch.where("ts is not null and user is not null"))
        known = _current_sessions(log.read(before=batch_id).join(new.select("user").distinct(), "user", "left_semi"))
        both = known.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
        order = Window.partitionBy("user").orderBy("session_start", "session_end")
        before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.coalesce(F.col("session_start") > before, F.lit(True)).cast("int")
        numbered = both.withColumn("opens", opens).withColumn("nth", F.sum("opens").over(order))
        merged = numbered.groupBy("user", "nth").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("edits").alias("edits"), F.sum("bytes").alias("bytes"), F.bool_or("new").alias("changed"),
            F.collect_set(F.when(~F.col("new"), F.col("session_start"))).alias("parts")).where("changed")
        gone = merged.select("user", "session_start", F.explode("parts").alias("part")).where(
            "part > session_start").select("user", F.col("part").alias("session_start"))
        log.write(merged.select("user", "session_start", "session_end", "edits", "bytes", F.lit(True).alias("live"))
                  .unionByName(gone.withColumn("live", F.lit(False)), allowMissingColumns=True), batch_id)
        BatchTable(spark, f"{folder}/marks", "high_us long").write(
            batch.agg(F.max(F.unix_micros("ts")).alias("high_us")), batch_id)

    return _start(edits, per_batch, checkpoint, "keep_editor_sessions", until_read)


def editor_sessions_so_far(spark: SparkSession, folder: str, ended: bool = False) -> DataFrame:
    """The sessions as the edits so far make them; with ``ended`` set, the feed is over and all are final.

    While the feed goes on, a session shows once the watermark has passed its
    end, and a later correction replaces it.
    """
    current = _current_sessions(BatchTable(spark, f"{folder}/sessions", SESSIONS).read())
    if ended:
        return current
    marks = BatchTable(spark, f"{folder}/marks", "high_us long").read().agg(F.max("high_us").alias("high_us"))
    return current.join(F.broadcast(marks), F.unix_micros("session_end") <= F.col("high_us") - DELAY_US).drop("high_us")


def publish_daily_reports(edits: DataFrame, folder: str, checkpoint: str | None = None,
                          until_read: bool = False) -> StreamingQuery:
    """Daily activity per wiki, in which late edits replace the days they change and no others.

    The feed comes in ``seq`` order, so an edit that an earlier batch held is a
    redelivery.  A batch changes the days of its edits; where it gives an editor
    an earlier first day, the former first day loses a new editor.  Counts per
    title and editor days are kept, so no edit is read twice.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ids = BatchTable(spark, f"{folder}/ids", "edit_id long")
        titles = BatchTable(spark, f"{folder}/titles", TITLES)
        editors = BatchTable(spark, f"{folder}/editors", EDITOR_DAYS)
        new = first_arrivals(batch).join(ids.read(before=batch_id), "edit_id", "left_anti")
        titles.write(title_activity(new), batch_id)
        editors.write(editor_days(new), batch_id)
        ids.write(new.select("edit_id"), batch_id)

        is_new = F.col("batch") == batch_id
        first_days = editors.read(before=batch_id + 1).groupBy("wiki", "user").agg(
            F.min("day_start").alias("first_day"), F.min(F.when(~is_new, F.col("day_start"))).alias("former"))
        changed = titles.read(before=batch_id + 1).where(is_new).select("wiki", "day_start").unionByName(
            first_days.where("former > first_day").select("wiki", F.col("former").alias("day_start"))).distinct()
        counts = ("edits", "bot_edits", "bytes_added", "bytes_removed")
        day_titles = titles.read(before=batch_id + 1).join(changed, ["wiki", "day_start"], "left_semi").groupBy(
            "wiki", "day_start", "title").agg(*[F.sum(name).alias(name) for name in counts])
        day_editors = editors.read(before=batch_id + 1).join(changed, ["wiki", "day_start"], "left_semi").select(
            "wiki", "user", "day_start").distinct().join(first_days, ["wiki", "user"])
        BatchTable(spark, f"{folder}/reports", REPORTS).write(report_days(day_titles, day_editors), batch_id)

    return _start(edits, per_batch, checkpoint, "publish_daily_reports", until_read)


def published_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The latest report of every wiki and day."""
    stored = BatchTable(spark, f"{folder}/reports", REPORTS).read()
    latest = stored.groupBy("wiki", "day_start").agg(F.max_by(F.struct(*stored.columns), "batch").alias("report"))
    return latest.select("report.*").drop("batch")


def keep_product_cells(messages: DataFrame, folder: str, rejects_sink: Callable[[DataFrame], None],
                       checkpoint: str | None = None, until_read: bool = False) -> StreamingQuery:
    """A wide-column table of products, written in batches; messages that name no product go to ``rejects_sink``."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        writes, rejects = cell_writes(batch)
        BatchTable(batch.sparkSession, folder, CELL_WRITES).write(writes, batch_id)
        rejects_sink(rejects.select("topic", "partition", "offset", "value"))

    return _start(messages, per_batch, checkpoint, "keep_product_cells", until_read)


def stored_product_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The current cells of the table."""
    return cells_left(BatchTable(spark, folder, CELL_WRITES).read())


def archive_topics(messages: DataFrame, path: str, checkpoint: str | None = None,
                   until_read: bool = False) -> StreamingQuery:
    """Archive every message with its value unchanged, in folders by topic and UTC day of the record timestamp.

    The file sink lists the files of each committed batch, so the archive holds
    every message once after any stop.
    """
    rows = messages.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType",
                           F.date_format("timestamp", "yyyy-MM-dd").alias("day"))
    writer = rows.writeStream.format("parquet").partitionBy("topic", "day").option("path", path).option(
        "checkpointLocation", checkpoint or f"{checkpoint_root(messages.sparkSession)}/archive_topics")
    return (writer.trigger(availableNow=True) if until_read else writer).start()


def stored_manifest(spark: SparkSession, path: str) -> DataFrame:
    """What the archive under ``path`` holds, per topic, partition and day."""
    return archive_manifest(spark.read.parquet(path))
