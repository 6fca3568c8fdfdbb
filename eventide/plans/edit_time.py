"""Event-time jobs on the edit feed: watermarks, late data and side outputs.

The feed is replayed in arrival order (``seq``).  The watermark in force when
an edit arrives is the largest event time seen before it minus a 10-minute
delay; hourly windows close once the watermark reaches their end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import MINUTE_US
from eventide.operators.eventtime import behind, bounded_watermark, lateness_class, periodic_watermark
from eventide.plans.sqlparts import EDIT_WM, HOUR, MINUTE, bucket
from eventide.sources.tables import read_table

DELAY_US = 10 * MINUTE_US
ALLOWED_US = 30 * MINUTE_US


def _bytes(col: str = "byte_diff"):
    return F.coalesce(F.col(col).cast("long"), F.lit(0))


def edit_watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edit with the bounded-out-of-orderness watermark in force on arrival
    and whether the edit is at or behind it."""
    edits = read_table(spark, data_dir, "edit_events", "seq", "ts")
    marked = bounded_watermark(edits, "ts", "seq", DELAY_US)
    return marked.select("seq", "ts", "wm", behind(F.col("ts"), F.col("wm")).alias("behind"))


EDIT_WATERMARK_TRACE_SQL = f"""
WITH e AS ({EDIT_WM})
SELECT seq, ts, wm, ts <= wm AS behind FROM e
"""


def _hourly_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_lateness(read_table(spark, data_dir, "edit_events", "seq", "ts", "wiki", "byte_diff"))


def hourly_lateness(edits: DataFrame, seen_us: int | None = None) -> DataFrame:
    """Edits with their hourly window and how late they arrived for it.

    ``seen_us`` is the largest event time that arrived before these edits.
    """
    marked = bounded_watermark(edits, "ts", "seq", DELAY_US, seen_us=seen_us).where(F.col("ts").isNotNull())
    window = F.window("ts", "1 hour")
    return (marked.withColumn("window_start", window.start)
            .withColumn("window_end", window.end)
            .withColumn("lateness", lateness_class(F.col("wm"), F.col("window_end"), ALLOWED_US))
            .withColumn("closed_on_arrival",
                        F.col("wm").isNotNull() & (F.col("wm") >= F.col("window_end"))))


def watermarked_hourly_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals per wiki under a 10-minute watermark; rows whose window had
    already closed when they arrived are dropped."""
    rows = _hourly_classified(spark, data_dir).where(~F.col("closed_on_arrival"))
    return (rows.groupBy("wiki", "window_start")
            .agg(F.count(F.lit(1)).alias("edits"), F.sum(_bytes()).alias("bytes")))


WATERMARKED_HOURLY_EDITS_SQL = f"""
WITH e AS ({EDIT_WM}), w AS (
  SELECT wiki, {bucket('ts', HOUR)} AS window_start, byte_diff, wm FROM e WHERE ts IS NOT NULL)
SELECT wiki, window_start, count(*) AS edits, sum(coalesce(byte_diff, 0))::BIGINT AS bytes
FROM w WHERE wm IS NULL OR wm < window_start + INTERVAL 1 HOUR
GROUP BY wiki, window_start
"""


def allowed_lateness_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals per wiki with 30 minutes of allowed lateness.

    Pane 0 holds the on-time rows; each accepted late row re-fires the window
    as one more pane (1, 2, ... in arrival order) with cumulative totals.
    One analytic window per (wiki, hour) orders on-time rows before late ones
    (on-time rows always arrive first), so every pane is a running total.
    """
    rows = (_hourly_classified(spark, data_dir).where(F.col("lateness") != "dropped")
            .withColumn("__late", (F.col("lateness") == "late").cast("int")))
    window = Window.partitionBy("wiki", "window_start")
    upto = window.orderBy("__late", "seq").rowsBetween(Window.unboundedPreceding, 0)
    panes = rows.select(
        "wiki", "window_start", "__late",
        F.count(F.lit(1)).over(upto).alias("edits"),
        F.sum(_bytes()).over(upto).alias("bytes"),
        F.sum(F.col("__late")).over(upto).cast("long").alias("pane_index"),
        F.sum(1 - F.col("__late")).over(window).alias("__on_time"))
    # Late rows fire their own pane; the last on-time row carries pane 0's totals.
    fired = (F.col("__late") == 1) | ((F.col("pane_index") == 0) & (F.col("edits") == F.col("__on_time")))
    return panes.where(fired).select("wiki", "window_start", "pane_index", "edits", "bytes")


ALLOWED_LATENESS_PANES_SQL = f"""
WITH e AS ({EDIT_WM}), c AS (
  SELECT seq, wiki, {bucket('ts', HOUR)} AS ws, coalesce(byte_diff, 0) AS b, wm FROM e WHERE ts IS NOT NULL
), k AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < ws + INTERVAL 1 HOUR THEN 0
                 WHEN wm < ws + INTERVAL 90 MINUTE THEN 1 ELSE 2 END AS cls FROM c
), p0 AS (
  SELECT wiki, ws, count(*) AS n, sum(b) AS b FROM k WHERE cls = 0 GROUP BY wiki, ws
), late AS (
  SELECT wiki, ws, row_number() OVER (PARTITION BY wiki, ws ORDER BY seq) AS pane_index,
         sum(b) OVER (PARTITION BY wiki, ws ORDER BY seq ROWS UNBOUNDED PRECEDING) AS lb
  FROM k WHERE cls = 1
)
SELECT wiki, ws AS window_start, 0::BIGINT AS pane_index, n AS edits, b::BIGINT AS bytes FROM p0
UNION ALL
SELECT l.wiki, l.ws, l.pane_index::BIGINT, coalesce(p0.n, 0) + l.pane_index,
       (coalesce(p0.b, 0) + l.lb)::BIGINT
FROM late l LEFT JOIN p0 ON l.wiki = p0.wiki AND l.ws = p0.ws
"""


def split_late_edits(edits: DataFrame) -> dict[str, DataFrame]:
    """Route edits by lateness on hourly windows with 30 minutes allowed.

    ``main`` holds the edits the windows accept (on time or accepted late);
    the named side output ``late`` holds the edits too late even for the
    allowed lateness, with their watermark and window end.
    """
    marked = bounded_watermark(edits, "ts", "seq", DELAY_US).where(F.col("ts").isNotNull())
    window = F.window("ts", "1 hour")
    rows = (marked.withColumn("window_end", window.end)
            .withColumn("lateness", lateness_class(F.col("wm"), F.col("window_end"), ALLOWED_US)))
    return {"main": rows.where(F.col("lateness") != "dropped"),
            "late": rows.where(F.col("lateness") == "dropped")
            .select("seq", "wiki", "ts", "wm", "window_end")}


def late_edits_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of edits too late even for 30 minutes of allowed lateness."""
    edits = read_table(spark, data_dir, "edit_events", "seq", "ts", "wiki", "byte_diff")
    return split_late_edits(edits)["late"]


LATE_EDITS_SIDE_OUTPUT_SQL = f"""
WITH e AS ({EDIT_WM}), w AS (
  SELECT seq, wiki, ts, wm, {bucket('ts', HOUR)} + INTERVAL 1 HOUR AS window_end FROM e
  WHERE ts IS NOT NULL AND wm IS NOT NULL)
SELECT seq, wiki, ts, wm, window_end FROM w WHERE wm >= window_end + INTERVAL 30 MINUTE
"""


def periodic_watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits with a watermark published only every 1000 rows; rows keep their own time."""
    edits = read_table(spark, data_dir, "edit_events", "seq", "ts")
    marked = periodic_watermark(edits, "ts", "seq", 1000, DELAY_US)
    return marked.select("seq", "wm", behind(F.col("ts"), F.col("wm")).alias("behind"))


PERIODIC_WATERMARK_TRACE_SQL = """
WITH n AS (
  SELECT seq, ts, row_number() OVER (ORDER BY seq) - 1 AS i,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM edit_events
), b AS (SELECT i // 1000 AS blk, before - INTERVAL 10 MINUTE AS mark FROM n WHERE i % 1000 = 0)
SELECT seq, mark AS wm, ts <= mark AS behind FROM n JOIN b ON n.i // 1000 = b.blk
"""


def window_lateness_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki and hour, how many edits were on time, late or dropped, and their bytes."""
    return lateness_totals(_hourly_classified(spark, data_dir))


def lateness_totals(rows: DataFrame) -> DataFrame:
    """Totals per wiki and window of edits whose ``lateness`` is known."""
    dropped = F.col("lateness") == "dropped"
    return rows.groupBy("wiki", "window_start").agg(
        *[F.count_if(F.col("lateness") == kind).alias(kind) for kind in ("on_time", "late", "dropped")],
        F.sum(F.when(dropped, 0).otherwise(_bytes())).alias("bytes"),
        F.sum(F.when(dropped, _bytes()).otherwise(0)).alias("dropped_bytes"))


WINDOW_LATENESS_LEDGER_SQL = f"""
WITH e AS ({EDIT_WM}),
w AS (SELECT wiki, {bucket('ts', HOUR)} AS window_start, coalesce(byte_diff, 0) AS b, wm FROM e WHERE ts IS NOT NULL),
k AS (SELECT *, wm IS NULL OR wm < window_start + INTERVAL 1 HOUR AS open,
             wm IS NOT NULL AND wm >= window_start + INTERVAL 90 MINUTE AS gone FROM w)
SELECT wiki, window_start, count(*) FILTER (WHERE open) AS on_time,
       count(*) FILTER (WHERE NOT open AND NOT gone) AS late, count(*) FILTER (WHERE gone) AS dropped,
       coalesce(sum(b) FILTER (WHERE NOT gone), 0)::BIGINT AS bytes,
       coalesce(sum(b) FILTER (WHERE gone), 0)::BIGINT AS dropped_bytes
FROM k GROUP BY 1, 2
"""
