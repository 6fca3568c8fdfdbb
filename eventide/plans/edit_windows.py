"""Windowed aggregations over the edit feed.

Event-time tumbling, sliding, offset, session and custom windows, plus window
functions that see every row of a window (fold, median, evictors) and
approximate distinct counts.  Editors are compared exactly; a null
``byte_diff`` counts as 0 in 64-bit sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import DAY_US, HOUR_US, MINUTE_US, floor_time
from eventide.operators.approx import distinct_estimate
from eventide.operators.panes import early_panes, keep_newest, keep_recent
from eventide.operators.windows import sessions, tumbling, weekday_weekend
from eventide.plans.sqlparts import DAY, HOUR, MINUTE, SECOND, bucket
from eventide.sources.tables import read_table


def _bytes():
    return F.coalesce(F.col("byte_diff").cast("long"), F.lit(0))


def _edits(spark: SparkSession, data_dir: str, *cols: str, need_user: bool = False) -> DataFrame:
    df = read_table(spark, data_dir, "edit_events", *cols).where(F.col("ts").isNotNull())
    return df.where(F.col("user").isNotNull()) if need_user else df


def edit_bytes_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte change per editor in 1-second tumbling event-time windows."""
    edits = _edits(spark, data_dir, "user", "ts", "byte_diff", need_user=True)
    return edits_per_window(edits, ["user"], "1 second")


def edits_per_window(edits: DataFrame, keys: list[str], size: str, offset: str | None = None) -> DataFrame:
    """Edits and bytes per key and tumbling window (works on streams too)."""
    w = tumbling("ts", size, offset)
    return (edits.groupBy(*keys, w.alias("w"))
            .agg(F.count(F.lit(1)).alias("edits"), F.sum(_bytes()).alias("bytes"))
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "edits", "bytes"))


EDIT_BYTES_PER_SECOND_SQL = f"""
SELECT "user", {bucket('ts', SECOND)} AS window_start,
       {bucket('ts', SECOND)} + INTERVAL 1 SECOND AS window_end,
       count(*) AS edits, sum(coalesce(byte_diff, 0))::BIGINT AS bytes
FROM edit_events WHERE ts IS NOT NULL AND "user" IS NOT NULL GROUP BY 1, 2, 3
"""


def editor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-editor totals of edits and bytes, with first and last edit time."""
    edits = read_table(spark, data_dir, "edit_events", "user", "ts", "byte_diff") \
        .where(F.col("user").isNotNull())
    return edits.groupBy("user").agg(F.count(F.lit(1)).alias("edits"), F.sum(_bytes()).alias("bytes"),
                                     F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


EDITOR_TOTALS_SQL = """
SELECT "user", count(*) AS edits, sum(coalesce(byte_diff, 0))::BIGINT AS bytes,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM edit_events WHERE "user" IS NOT NULL GROUP BY 1
"""


def edit_hours_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly edit counts per wiki over the generated sequence of hours from its
    first to its last edit, with zero for hours without edits."""
    edits = _edits(spark, data_dir, "wiki", "ts", "byte_diff").withColumn("hour_start", floor_time(F.col("ts"), HOUR_US))
    counts = edits.groupBy("wiki", "hour_start").agg(F.count(F.lit(1)).alias("edits"),
                                                     F.sum(_bytes()).alias("bytes"))
    hours = (counts.groupBy("wiki").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
             .select("wiki", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")))
    return (hours.join(counts, ["wiki", "hour_start"], "left")
            .select("wiki", "hour_start", F.coalesce("edits", F.lit(0)).alias("edits"),
                    F.coalesce("bytes", F.lit(0)).alias("bytes")))


EDIT_HOURS_GAP_FILL_SQL = f"""
WITH r AS (SELECT wiki, {bucket('ts', HOUR)} AS h, coalesce(byte_diff, 0) AS b FROM edit_events WHERE ts IS NOT NULL),
c AS (SELECT wiki, h, count(*) AS n, sum(b) AS b FROM r GROUP BY 1, 2),
s AS (SELECT wiki, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM c GROUP BY 1)
SELECT s.wiki, s.h AS hour_start, coalesce(c.n, 0) AS edits, coalesce(c.b, 0)::BIGINT AS bytes
FROM s LEFT JOIN c ON s.wiki = c.wiki AND s.h = c.h
"""


def edit_titles_window_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per editor and minute, the edited titles folded into one string in arrival order."""
    edits = _edits(spark, data_dir, "seq", "user", "ts", "title", need_user=True)
    w = tumbling("ts", "1 minute")
    ordered = F.array_sort(F.collect_list(F.struct("seq", "title")))
    return (edits.groupBy("user", w.start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("edits"), ordered.alias("__items"))
            .select("user", "window_start", "edits",
                    F.array_join(F.transform("__items", lambda x: x.title), " | ").alias("titles")))


EDIT_TITLES_WINDOW_FOLD_SQL = f"""
SELECT "user", {bucket('ts', MINUTE)} AS window_start, count(*) AS edits,
       string_agg(title, ' | ' ORDER BY seq) AS titles
FROM edit_events WHERE ts IS NOT NULL AND "user" IS NOT NULL GROUP BY 1, 2
"""


def editor_window_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per editor and hour: count, window bounds, median byte change and seq range."""
    edits = _edits(spark, data_dir, "seq", "user", "ts", "byte_diff", need_user=True)
    w = tumbling("ts", "1 hour")
    return (edits.groupBy("user", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.median(F.col("byte_diff").cast("double")).alias("median_diff"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .select("user", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "edits", "median_diff", "first_seq", "last_seq"))


EDITOR_WINDOW_MEDIAN_SQL = f"""
SELECT "user", {bucket('ts', HOUR)} AS window_start, {bucket('ts', HOUR)} + INTERVAL 1 HOUR AS window_end,
       count(*) AS edits, quantile_cont(byte_diff::DOUBLE, 0.5) AS median_diff,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM edit_events WHERE ts IS NOT NULL AND "user" IS NOT NULL GROUP BY 1, 2, 3
"""


def hourly_active_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct editors and edits in each event-time hour."""
    edits = _edits(spark, data_dir, "user", "ts", need_user=True)
    return (edits.groupBy(tumbling("ts", "1 hour").start.alias("window_start"))
            .agg(F.count_distinct("user").alias("editors"), F.count(F.lit(1)).alias("edits")))


HOURLY_ACTIVE_EDITORS_SQL = f"""
SELECT {bucket('ts', HOUR)} AS window_start, count(DISTINCT "user") AS editors, count(*) AS edits
FROM edit_events WHERE ts IS NOT NULL AND "user" IS NOT NULL GROUP BY 1
"""


def hourly_active_editors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct editors per hour with the exact edit count.

    A HyperLogLog sketch per hour (``lgConfigK = 14``: about 0.8% relative
    standard error, and exact coupon lists while a window is small) is built
    per task and merged, so no per-editor shuffle happens.
    """
    edits = _edits(spark, data_dir, "user", "ts", need_user=True)
    return (edits.groupBy(tumbling("ts", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("edits"), distinct_estimate("user").alias("editors_est")))


def early_daily_edit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per wiki with early results at every hour boundary before the day closes."""
    edits = _edits(spark, data_dir, "wiki", "ts", "byte_diff") \
        .withColumn("window_start", tumbling("ts", "1 day").start)
    return early_panes(edits, ["wiki"], "window_start", DAY_US, "ts", HOUR_US,
                       {"edits": ("count", F.lit(1)), "bytes": ("sum", _bytes())})


EARLY_DAILY_EDIT_TOTALS_SQL = f"""
WITH r AS (SELECT wiki, {bucket('ts', DAY)} AS ws, ts, coalesce(byte_diff, 0) AS b FROM edit_events WHERE ts IS NOT NULL),
g AS (SELECT wiki, ws, min(ts) AS f FROM r GROUP BY 1, 2),
p AS (SELECT wiki, ws, unnest(generate_series({bucket('f', HOUR)} + INTERVAL 1 HOUR, ws + to_microseconds({DAY}),
                                              INTERVAL 1 HOUR)) AS pane_end FROM g)
SELECT p.wiki, p.ws AS window_start, p.pane_end, count(r.ts) AS edits, coalesce(sum(r.b), 0)::BIGINT AS bytes
FROM p LEFT JOIN r ON r.wiki = p.wiki AND r.ws = p.ws AND r.ts < p.pane_end GROUP BY 1, 2, 3
"""


def edit_bytes_daily_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per wiki for a UTC+8 business day: windows shifted by -8 hours."""
    edits = _edits(spark, data_dir, "wiki", "ts", "byte_diff")
    return edits_per_window(edits, ["wiki"], "1 day", "-8 hours")


EDIT_BYTES_DAILY_OFFSET_SQL = f"""
SELECT wiki, {bucket('ts', DAY, -8 * HOUR)} AS window_start,
       {bucket('ts', DAY, -8 * HOUR)} + to_microseconds({DAY}) AS window_end,
       count(*) AS edits, sum(coalesce(byte_diff, 0))::BIGINT AS bytes
FROM edit_events WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time sessions per editor that close after 30 minutes without an edit."""
    return user_sessions(_edits(spark, data_dir, "seq", "user", "ts", "byte_diff", need_user=True))


def user_sessions(edits: DataFrame) -> DataFrame:
    """The sessions that ``edits`` with a user and a time form on their own."""
    gap = 30 * MINUTE_US
    numbered = sessions(edits, ["user"], "ts", gap, "seq")
    return (numbered.groupBy("user", "session_id")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("__last"),
                 F.count(F.lit(1)).alias("edits"), F.sum(_bytes()).alias("bytes"))
            .select("user", "session_start",
                    F.timestamp_micros(F.unix_micros("__last") + F.lit(gap)).alias("session_end"),
                    "edits", "bytes"))


EDITOR_SESSIONS_SQL = """
WITH r AS (SELECT "user", ts, coalesce(byte_diff, 0) AS b,
                  lag(ts) OVER (PARTITION BY "user" ORDER BY ts, seq) AS prev
           FROM edit_events WHERE ts IS NOT NULL AND "user" IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY "user" ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT "user", min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS edits, sum(b)::BIGINT AS bytes
FROM s GROUP BY "user", sid
"""


def edits_per_minute_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits, bytes and distinct editors per minute across all editors (no key)."""
    edits = _edits(spark, data_dir, "user", "ts", "byte_diff")
    return (edits.groupBy(tumbling("ts", "1 minute").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("edits"), F.sum(_bytes()).alias("bytes"),
                 F.count_distinct("user").alias("editors")))


EDITS_PER_MINUTE_ALL_SQL = f"""
SELECT {bucket('ts', MINUTE)} AS window_start, count(*) AS edits,
       sum(coalesce(byte_diff, 0))::BIGINT AS bytes, count(DISTINCT "user") AS editors
FROM edit_events WHERE ts IS NOT NULL GROUP BY 1
"""


def weekday_weekend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits per wiki in custom windows: each UTC weekday, and each Saturday-Monday weekend."""
    edits = _edits(spark, data_dir, "wiki", "ts", "byte_diff")
    w = weekday_weekend(F.col("ts"))
    return (edits.groupBy("wiki", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("edits"), F.sum(_bytes()).alias("bytes"))
            .select("wiki", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "edits", "bytes"))


WEEKDAY_WEEKEND_WINDOWS_SQL = f"""
WITH r AS (SELECT wiki, {bucket('ts', DAY)} AS d, (epoch_us(ts) // {DAY} + 3) % 7 + 1 AS dow, coalesce(byte_diff, 0) AS b
           FROM edit_events WHERE ts IS NOT NULL),
w AS (SELECT wiki, b, CASE WHEN dow = 7 THEN d - to_microseconds({DAY}) ELSE d END AS ws,
             CASE WHEN dow >= 6 THEN 2 ELSE 1 END AS len FROM r)
SELECT wiki, ws AS window_start, ws + to_microseconds(len * {DAY}) AS window_end, count(*) AS edits, sum(b)::BIGINT AS bytes
FROM w GROUP BY 1, 2, 3
"""


def hourly_edit_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three editors by byte change in every event-time hour."""
    edits = _edits(spark, data_dir, "user", "ts", "byte_diff", need_user=True)
    per_user = (edits.groupBy(tumbling("ts", "1 hour").start.alias("window_start"), "user")
                .agg(F.sum(_bytes()).alias("bytes"), F.count(F.lit(1)).alias("edits")))
    rank = F.row_number().over(Window.partitionBy("window_start")
                               .orderBy(F.col("bytes").desc(), F.col("user").asc()))
    return (per_user.withColumn("rank", rank).where(F.col("rank") <= 3)
            .select("window_start", "rank", "user", "bytes", "edits"))


HOURLY_EDIT_LEADERBOARD_SQL = f"""
WITH u AS (SELECT {bucket('ts', HOUR)} AS window_start, "user", sum(coalesce(byte_diff, 0))::BIGINT AS bytes,
                  count(*) AS edits
           FROM edit_events WHERE ts IS NOT NULL AND "user" IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY bytes DESC, "user" ASC)::INTEGER AS rank FROM u)
SELECT window_start, rank, "user", bytes, edits FROM r WHERE rank <= 3
"""


def last_n_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count evictor: per editor and hour, sum only the newest three edits."""
    edits = _edits(spark, data_dir, "seq", "user", "ts", "byte_diff", need_user=True) \
        .withColumn("window_start", tumbling("ts", "1 hour").start)
    kept = keep_newest(edits, ["user", "window_start"], [F.col("seq")], 3)
    return (kept.groupBy("user", "window_start")
            .agg(F.count(F.lit(1)).alias("kept"), F.sum(_bytes()).alias("bytes"),
                 F.min("seq").alias("first_kept_seq")))


LAST_N_PER_WINDOW_SQL = f"""
WITH r AS (SELECT "user", {bucket('ts', HOUR)} AS window_start, seq, coalesce(byte_diff, 0) AS b
           FROM edit_events WHERE ts IS NOT NULL AND "user" IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY "user", window_start ORDER BY seq DESC) AS rk FROM r)
SELECT "user", window_start, count(*) AS kept, sum(b)::BIGINT AS bytes, min(seq) AS first_kept_seq
FROM k WHERE rk <= 3 GROUP BY 1, 2
"""


def recent_rows_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time evictor: per editor and hour, keep edits within 10 minutes of the latest one."""
    edits = _edits(spark, data_dir, "user", "ts", "byte_diff", need_user=True) \
        .withColumn("window_start", tumbling("ts", "1 hour").start)
    kept = keep_recent(edits, ["user", "window_start"], "ts", 10 * MINUTE_US)
    return kept.groupBy("user", "window_start").agg(F.count(F.lit(1)).alias("kept"),
                                                    F.sum(_bytes()).alias("bytes"))


RECENT_ROWS_PER_WINDOW_SQL = f"""
WITH r AS (SELECT "user", {bucket('ts', HOUR)} AS window_start, ts, coalesce(byte_diff, 0) AS b
           FROM edit_events WHERE ts IS NOT NULL AND "user" IS NOT NULL),
m AS (SELECT *, max(ts) OVER (PARTITION BY "user", window_start) AS mx FROM r)
SELECT "user", window_start, count(*) AS kept, sum(b)::BIGINT AS bytes
FROM m WHERE ts > mx - INTERVAL 10 MINUTE GROUP BY 1, 2
"""


def bot_edit_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki and event-time hour: edits, edits by bots, and the bots' share."""
    edits = _edits(spark, data_dir, "wiki", "ts", "is_bot")
    return (edits.groupBy("wiki", tumbling("ts", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("edits"), F.count(F.when(F.col("is_bot"), 1)).alias("bot_edits"))
            .withColumn("bot_share", F.col("bot_edits") / F.col("edits")))


BOT_EDIT_SHARE_HOURLY_SQL = f"""
SELECT wiki, {bucket('ts', HOUR)} AS window_start, count(*) AS edits, count(*) FILTER (WHERE is_bot) AS bot_edits,
       count(*) FILTER (WHERE is_bot) / count(*) AS bot_share
FROM edit_events WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def editor_revert_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per editor and UTC day, edits and the share whose comment marks a revert ("rv")."""
    edits = read_table(spark, data_dir, "edit_events", "ts", "user", "comment").where(
        F.col("ts").isNotNull() & F.col("user").isNotNull())
    totals = edits.groupBy("user", floor_time(F.col("ts"), DAY_US).alias("day_start")).agg(
        F.count(F.lit(1)).alias("edits"), F.count_if(F.col("comment").startswith("rv")).alias("reverts"))
    return totals.withColumn("revert_share", F.col("reverts") / F.col("edits"))


EDITOR_REVERT_RATE_DAILY_SQL = """
SELECT "user", date_trunc('day', ts) AS day_start, count(*) AS edits,
       count(*) FILTER (WHERE comment LIKE 'rv%') AS reverts,
       count(*) FILTER (WHERE comment LIKE 'rv%') / count(*) AS revert_share
FROM edit_events WHERE ts IS NOT NULL AND "user" IS NOT NULL GROUP BY 1, 2
"""
