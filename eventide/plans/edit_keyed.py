"""Keyed, arrival-ordered jobs on the edit feed.

Rolling aggregates, count windows, custom triggers, timers, top-n and
deduplication.  Arrival order is ``seq``.  Per-key running values use the
bucketed scans, so the busiest editor (a bot with a large share of all edits)
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import HOUR_US
from eventide.operators.eventtime import global_index
from eventide.operators.panes import count_trigger_evict_after as evicting_count_trigger
from eventide.operators.panes import fire_and_purge_on
from eventide.operators.routing import select_tags, tag
from eventide.operators.scan import Running, range_buckets, running
from eventide.operators.windows import inactivity_timeouts as timers
from eventide.operators.windows import sliding_count_windows, tumbling_count_windows
from eventide.sources.tables import read_table


def _bytes():
    return F.coalesce(F.col("byte_diff").cast("long"), F.lit(0))


def _with_user(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "edit_events", *cols).where(F.col("user").isNotNull())


def rolling_largest_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every edit, the editor's largest edit so far (earliest wins ties)."""
    edits = _with_user(spark, data_dir, "seq", "user", "byte_diff")
    best = F.when(F.col("byte_diff").isNotNull(),
                  F.struct(F.col("byte_diff").alias("d"), (-F.col("seq")).alias("neg_seq")))
    scanned = running(edits, ["user"], [F.col("seq")], [Running("__best", "max", best)],
                      range_buckets(edits, F.col("seq")))
    return scanned.select("seq", "user", (-F.col("__best.neg_seq")).alias("max_seq"),
                          F.col("__best.d").alias("max_byte_diff"))


ROLLING_LARGEST_EDIT_SQL = """
WITH r AS (SELECT seq, "user", byte_diff FROM edit_events WHERE "user" IS NOT NULL),
b AS (SELECT seq, "user",
             max(CASE WHEN byte_diff IS NOT NULL THEN {'d': byte_diff, 'n': -seq} END)
               OVER (PARTITION BY "user" ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best
      FROM r)
SELECT seq, "user", -(best.n) AS max_seq, best.d AS max_byte_diff FROM b
"""


def inactivity_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A timeout whenever an hour of event time passes with no further edit by the editor.

    Each edit time ``t`` arms a timer at ``t + 1 hour`` that fires unless the
    editor has an edit in ``(t, t + 1 hour]``; pending timers fire at the end.
    """
    edits = _with_user(spark, data_dir, "user", "ts").where(F.col("ts").isNotNull())
    return timers(edits, ["user"], "ts", HOUR_US).withColumnRenamed("last_ts", "last_edit_ts")


INACTIVITY_TIMEOUTS_SQL = """
WITH t AS (SELECT DISTINCT "user", ts FROM edit_events WHERE "user" IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, lead(ts) OVER (PARTITION BY "user" ORDER BY ts) AS nxt FROM t)
SELECT "user", ts AS last_edit_ts, ts + INTERVAL 1 HOUR AS timeout_ts FROM n
WHERE nxt IS NULL OR nxt > ts + INTERVAL 1 HOUR
"""


def first_n_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 edits of the feed in arrival order (a distributed top-k)."""
    edits = read_table(spark, data_dir, "edit_events", "seq", "edit_id", "ts", "user", "byte_diff")
    return edits.orderBy("seq").limit(100)


FIRST_N_EDITS_SQL = """
SELECT seq, edit_id, ts, "user", byte_diff FROM edit_events ORDER BY seq LIMIT 100
"""


def first_edits_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each editor's first three edits in arrival order."""
    edits = _with_user(spark, data_dir, "user", "seq", "ts", "byte_diff")
    rank = F.row_number().over(Window.partitionBy("user").orderBy("seq"))
    return (edits.withColumn("rank", rank).where(F.col("rank") <= 3)
            .select("user", "rank", "seq", "ts", "byte_diff"))


FIRST_EDITS_PER_USER_SQL = """
WITH r AS (SELECT "user", row_number() OVER (PARTITION BY "user" ORDER BY seq)::INTEGER AS rank, seq, ts, byte_diff
           FROM edit_events WHERE "user" IS NOT NULL)
SELECT * FROM r WHERE rank <= 3
"""


def top_edits_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each editor's five largest edits by byte change (ties: earlier seq first)."""
    edits = _with_user(spark, data_dir, "user", "seq", "byte_diff").where(F.col("byte_diff").isNotNull())
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.col("byte_diff").desc(), F.col("seq")))
    return edits.withColumn("rank", rank).where(F.col("rank") <= 5).select("user", "rank", "seq", "byte_diff")


TOP_EDITS_PER_USER_SQL = """
WITH r AS (SELECT "user", row_number() OVER (PARTITION BY "user" ORDER BY byte_diff DESC, seq)::INTEGER AS rank,
                  seq, byte_diff
           FROM edit_events WHERE "user" IS NOT NULL AND byte_diff IS NOT NULL)
SELECT * FROM r WHERE rank <= 5
"""


def edit_split_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag edits with named sub-streams and select the large or removal ones."""
    edits = read_table(spark, data_dir, "edit_events", "seq", "user", "byte_diff", "is_bot", "is_minor")
    diff = F.col("byte_diff").cast("long")
    tagged = edits.withColumn("tags", tag([
        ("bot", F.col("is_bot")),
        ("large", F.abs(diff) >= 1000),
        ("removal", diff < 0),
        ("minor", F.col("is_minor")),
    ]))
    return select_tags(tagged, "tags", ["large", "removal"]).select("seq", "user", "byte_diff", "tags")


EDIT_SPLIT_SELECT_SQL = """
WITH t AS (SELECT seq, "user", byte_diff,
  list_filter([CASE WHEN is_bot THEN 'bot' END, CASE WHEN abs(byte_diff::BIGINT) >= 1000 THEN 'large' END,
               CASE WHEN byte_diff < 0 THEN 'removal' END, CASE WHEN is_minor THEN 'minor' END],
              lambda x: x IS NOT NULL) AS tags FROM edit_events)
SELECT * FROM t WHERE list_contains(tags, 'large') OR list_contains(tags, 'removal')
"""


def edit_dedup_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove redelivered edits, keeping the first arrival (smallest seq) of each edit id."""
    edits = read_table(spark, data_dir, "edit_events")
    rest = [c for c in edits.columns if c not in ("edit_id", "seq")]
    first = F.min(F.struct("seq", *rest)).alias("__first")
    return edits.groupBy("edit_id").agg(first).select(
        "edit_id", "__first.seq", *[F.col(f"__first.{c}").alias(c) for c in rest])


EDIT_DEDUP_REDELIVERY_SQL = """
SELECT edit_id, seq, ts, "user", title, wiki, byte_diff, is_bot, is_minor, comment
FROM edit_events QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY seq) = 1
"""


def revert_fire_purge_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per editor, fire and purge the accumulated edits whenever a comment marks a revert ("rv")."""
    edits = _with_user(spark, data_dir, "seq", "user", "byte_diff", "comment")
    panes = fire_and_purge_on(edits, ["user"], "seq", F.col("comment").startswith("rv"),
                              [F.count(F.lit(1)).alias("edits"), F.sum(_bytes()).alias("bytes")])
    return panes.select("user", "pane_index", "first_seq", "last_seq", "edits", "bytes")


REVERT_FIRE_PURGE_TRIGGER_SQL = """
WITH r AS (SELECT "user", seq, coalesce(byte_diff, 0) AS b,
                  CASE WHEN starts_with(comment, 'rv') THEN 1 ELSE 0 END AS rv
           FROM edit_events WHERE "user" IS NOT NULL),
p AS (SELECT *, coalesce(sum(rv) OVER (PARTITION BY "user" ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS pane_index
      FROM r)
SELECT "user", pane_index, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS edits, sum(b)::BIGINT AS bytes
FROM p GROUP BY 1, 2 HAVING max(rv) = 1
"""


def count_trigger_evict_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trigger with an evictor applied after each firing.

    Each editor has one global window.  It fires after every 5 new edits; after
    each firing a count evictor keeps only the newest 2 edits, so every later
    pane holds the 2 carried edits plus the 5 new ones.  One row per pane:
    user, pane_index, rows, first_seq, last_seq, bytes.
    """
    edits = _with_user(spark, data_dir, "seq", "user", "byte_diff")
    panes = evicting_count_trigger(edits, ["user"], "seq", every=5, keep=2,
                                   aggs=[F.sum(_bytes()).alias("bytes")])
    return panes.select("user", "pane_index", "rows", "first_seq", "last_seq", "bytes")


def edit_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte change per editor over tumbling count windows of 3 edits."""
    edits = _with_user(spark, data_dir, "seq", "user", "byte_diff")
    out = tumbling_count_windows(edits, ["user"], "seq", 3, [F.sum(_bytes()).alias("bytes")])
    return out.select("user", "window_index", "first_seq", "last_seq", "bytes")


EDIT_COUNT_WINDOWS_SQL = """
WITH r AS (SELECT "user", seq, coalesce(byte_diff, 0) AS b,
                  (row_number() OVER (PARTITION BY "user" ORDER BY seq) - 1) // 3 AS window_index
           FROM edit_events WHERE "user" IS NOT NULL)
SELECT "user", window_index::BIGINT AS window_index, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(b)::BIGINT AS bytes
FROM r GROUP BY 1, 2 HAVING count(*) = 3
"""


def edit_sliding_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 3 edits of an editor, the byte change of that editor's last 4 edits."""
    edits = _with_user(spark, data_dir, "seq", "user", "byte_diff")
    out = sliding_count_windows(edits, ["user"], "seq", 4, 3, [F.sum(_bytes()).alias("bytes")])
    return out.select("user", "fire_seq", "rows", "bytes")


EDIT_SLIDING_COUNT_WINDOWS_SQL = """
WITH r AS (SELECT "user", seq, row_number() OVER (PARTITION BY "user" ORDER BY seq) AS rn,
                  count(*) OVER (PARTITION BY "user" ORDER BY seq ROWS 3 PRECEDING)::INTEGER AS rows,
                  sum(coalesce(byte_diff, 0)) OVER (PARTITION BY "user" ORDER BY seq ROWS 3 PRECEDING) AS b
           FROM edit_events WHERE "user" IS NOT NULL)
SELECT "user", seq AS fire_seq, rows, b::BIGINT AS bytes FROM r WHERE rn % 3 = 0
"""


def global_window_count_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One never-cleared window per editor firing every 100 edits with cumulative totals."""
    edits = _with_user(spark, data_dir, "seq", "user", "byte_diff")
    scanned = running(edits, ["user"], [F.col("seq")],
                      [Running("edits", "count", F.lit(1)), Running("bytes", "sum", _bytes())],
                      range_buckets(edits, F.col("seq")))
    return (scanned.where(F.col("edits") % 100 == 0)
            .select("user", (F.col("edits") / 100).cast("long").alias("fire_index"),
                    F.col("seq").alias("last_seq"), "edits", "bytes"))


GLOBAL_WINDOW_COUNT_TRIGGER_SQL = """
WITH r AS (SELECT "user", seq, row_number() OVER (PARTITION BY "user" ORDER BY seq) AS rn,
                  sum(coalesce(byte_diff, 0)) OVER (PARTITION BY "user" ORDER BY seq ROWS UNBOUNDED PRECEDING) AS b
           FROM edit_events WHERE "user" IS NOT NULL)
SELECT "user", (rn // 100)::BIGINT AS fire_index, seq AS last_seq, rn::BIGINT AS edits, b::BIGINT AS bytes
FROM r WHERE rn % 100 = 0
"""


def count_window_all_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte change over consecutive blocks of 1000 edits of the whole feed (no key)."""
    edits = read_table(spark, data_dir, "edit_events", "seq", "byte_diff")
    indexed = global_index(edits, "seq", "__i")
    blocks = (indexed.groupBy((F.col("__i") / 1000).cast("long").alias("window_index"))
              .agg(F.count(F.lit(1)).alias("__n"), F.min("seq").alias("first_seq"),
                   F.max("seq").alias("last_seq"), F.sum(_bytes()).alias("bytes")))
    return blocks.where(F.col("__n") == 1000).drop("__n")


COUNT_WINDOW_ALL_EDITS_SQL = """
WITH r AS (SELECT seq, coalesce(byte_diff, 0) AS b, (row_number() OVER (ORDER BY seq) - 1) // 1000 AS w
           FROM edit_events)
SELECT w::BIGINT AS window_index, min(seq) AS first_seq, max(seq) AS last_seq, sum(b)::BIGINT AS bytes
FROM r GROUP BY w HAVING count(*) = 1000
"""


def heavy_editors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editors holding at least 1% of all edits, with their counts.

    Counts are exact: a map-side partial count per task, one shuffle of
    (editor, partial count) pairs, and the total as a scalar subquery over
    the same scan.  That satisfies any estimate bound at the cost of one pass.
    """
    edits = _with_user(spark, data_dir, "user")
    counts = edits.groupBy("user").agg(F.count(F.lit(1)).alias("edits_est"))
    total = edits.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("edits_est") >= total * 0.01)
