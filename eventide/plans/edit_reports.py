"""Reports on the edit feed, free of redelivered edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import DAY_US, floor_time
from eventide.operators.scan import range_buckets
from eventide.sources.tables import read_table


def first_arrivals(edits: DataFrame) -> DataFrame:
    """Of each ``edit_id`` the row with the smallest ``seq``.

    Few edits arrive twice, so rows are dealt out by ``edit_id`` as they are:
    combining them before would sort every input split as a whole.
    """
    rest = [c for c in edits.columns if c not in ("edit_id", "seq")]
    return edits.repartition("edit_id").groupBy("edit_id").agg(F.min(F.struct("seq", *rest)).alias("first")).select("edit_id", "first.*")


def title_activity(edits: DataFrame) -> DataFrame:
    """Counts per wiki, UTC day and title; those of separate feeds add up."""
    change = F.col("byte_diff").cast("long")
    return edits.where("ts is not null").groupBy("wiki", floor_time(F.col("ts"), DAY_US).alias("day_start"), "title").agg(
        F.count(F.lit(1)).alias("edits"), F.count_if("is_bot").alias("bot_edits"),
        F.sum(F.greatest(change, F.lit(0))).alias("bytes_added"),
        F.sum(F.greatest(-change, F.lit(0))).alias("bytes_removed"))


def editor_days(edits: DataFrame) -> DataFrame:
    """The UTC days on which each editor edits in a wiki."""
    return edits.where("ts is not null and user is not null").select(
        "wiki", "user", floor_time(F.col("ts"), DAY_US).alias("day_start")).distinct()


def report_days(titles: DataFrame, editors: DataFrame) -> DataFrame:
    """The report from counts per title and from editor days, which tell each editor's ``first_day`` in the wiki.

    The totals, one row per wiki and day, tell the most edits of any title;
    only titles that reach them are then compared by name.
    """
    most = F.when(F.col("title").isNotNull(), F.col("edits")).otherwise(0).alias("most")
    present = editors.select("wiki", "day_start", F.lit(1).alias("editors"),
                             (F.col("day_start") == F.col("first_day")).cast("int").alias("new_editors"))
    parts = titles.withColumn("most", most).drop("title").unionByName(present, allowMissingColumns=True)
    counts = ("edits", "bot_edits", "editors", "new_editors", "bytes_added", "bytes_removed")
    days = parts.groupBy("wiki", "day_start").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts], F.max("most").alias("most")).alias("d")
    named = titles.select("wiki", "day_start", "title", most).alias("t")
    same = (F.col("t.wiki").eqNullSafe(F.col("d.wiki")) & (F.col("t.day_start") == F.col("d.day_start"))
            & (F.col("t.most") == F.col("d.most")))
    return named.join(F.broadcast(days), same).groupBy("d.wiki", "d.day_start", *counts, "d.most").agg(
        F.min("title").alias("top_title")).select(
        "wiki", "day_start", *counts, "top_title", F.nullif("most", F.lit(0)).alias("top_edits"))


def daily_report(edits: DataFrame) -> DataFrame:
    """Activity per wiki and UTC day of ``ts``: edits, bots, editors, bytes and the most edited title.

    An editor is new on the first day with an edit in that wiki.  Edits are
    first counted per title and per editor, so no busy wiki meets in one task.
    """
    rows = first_arrivals(edits)
    first_day = F.min("day_start").over(Window.partitionBy("wiki", "user"))
    return report_days(title_activity(rows), editor_days(rows).withColumn("first_day", first_day))


def wiki_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report of every wiki in the edit feed."""
    return daily_report(read_table(spark, data_dir, "edit_events", "edit_id", "seq", "ts", "user", "title", "wiki",
                                   "byte_diff", "is_bot"))


_FIRST = "SELECT * FROM edit_events QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY seq) = 1"

WIKI_DAILY_REPORT_SQL = f"""
WITH f AS ({_FIRST}),
e AS (SELECT *, date_trunc('day', ts) AS day_start FROM f WHERE ts IS NOT NULL),
n AS (SELECT *, min(day_start) OVER (PARTITION BY wiki, "user") AS since FROM e),
t AS (SELECT wiki, day_start, title, count(*) AS c FROM e WHERE title IS NOT NULL GROUP BY 1, 2, 3
      QUALIFY row_number() OVER (PARTITION BY wiki, day_start ORDER BY c DESC, title) = 1),
g AS (SELECT wiki, day_start, count(*) AS edits, count(*) FILTER (WHERE is_bot) AS bot_edits,
             count(DISTINCT "user") AS editors, count(DISTINCT "user") FILTER (WHERE since = day_start) AS new_editors,
             coalesce(sum(byte_diff) FILTER (WHERE byte_diff > 0), 0)::BIGINT AS bytes_added,
             coalesce(-sum(byte_diff) FILTER (WHERE byte_diff < 0), 0)::BIGINT AS bytes_removed
      FROM n GROUP BY 1, 2)
SELECT g.*, t.title AS top_title, t.c AS top_edits
FROM g LEFT JOIN t ON g.wiki IS NOT DISTINCT FROM t.wiki AND g.day_start = t.day_start
"""


def undone_edits(edits: DataFrame) -> DataFrame:
    """Every revert (its comment starts with "rv") with the edit it undid.

    That is the page's nearest earlier edit by someone else: the one before the
    run of edits by the same user that the revert belongs to.  It is looked for
    among the page's edits of the same range of ``seq``, so a busy page is
    shared among tasks; ``undone_before`` has it for runs that began earlier.
    """
    buckets = range_buckets(edits, F.col("seq"))
    known = first_arrivals(edits.withColumn("reverts", F.coalesce(F.col("comment").startswith("rv"), F.lit(False)))
                           .drop("comment")).where("user is not null")
    rows = known.select(F.struct("wiki", "title").alias("page"), buckets.column.alias("bucket"), "seq",
                        F.struct("seq", "user", "byte_diff").alias("edit"), "reverts")
    part = ["page", "bucket"] if buckets.count > 1 else ["page"]
    within = Window.partitionBy(*part).orderBy("seq")
    turn = rows.withColumn("before", F.lag("edit").over(within)).withColumn(
        "turn", F.when(F.col("before.user") != F.col("edit.user"), F.col("before")))
    found = turn.withColumn("undone", F.max("turn").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    reverts = found.where("reverts")
    if buckets.count > 1:
        reverts = reverts.join(undone_before(found), part, "left").withColumn(
            "undone", F.coalesce("undone", "earlier"))
    return reverts.select("seq", "page.wiki", "page.title", "edit.user", F.col("undone.seq").alias("undone_seq"),
                          F.col("undone.user").alias("undone_user"), F.col("undone.byte_diff").alias("undone_bytes"))


def undone_before(found: DataFrame) -> DataFrame:
    """For each page and bucket, the latest edit of earlier buckets by another user than the bucket's first.

    Edits without an ``undone`` in their bucket are all by that first user.
    The edit is the last one of the bucket before or, if that is by the same
    user, what that one would undo; if there is none, the bucket before has
    only edits by this user and shares its answer.
    """
    ends = found.groupBy("page", "bucket").agg(
        F.min("edit").alias("first"), F.max(F.struct("edit", "undone")).alias("last"),
        F.max("reverts").alias("reverts"))
    along = Window.partitionBy("page").orderBy("bucket")
    other = F.when(F.col("prior.edit.user") != F.col("first.user"), F.col("prior.edit")).otherwise(F.col("prior.undone"))
    carried = ends.withColumn("prior", F.lag("last").over(along)).withColumn("other", other).withColumn(
        "earlier", F.max("other").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return carried.where("reverts and earlier is not null").select("page", "bucket", "earlier")


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverts of the edit feed and the edits they undid."""
    return undone_edits(read_table(spark, data_dir, "edit_events", "edit_id", "seq", "wiki", "title", "user",
                                   "byte_diff", "comment"))


REVERTED_EDITS_SQL = f"""
WITH f AS ({_FIRST}),
p AS (SELECT r.seq, max(e.seq) AS undone FROM f r JOIN f e
      ON r.wiki IS NOT DISTINCT FROM e.wiki AND r.title IS NOT DISTINCT FROM e.title AND e.seq < r.seq
         AND e."user" <> r."user"
      WHERE r.comment LIKE 'rv%' GROUP BY 1)
SELECT r.seq, r.wiki, r.title, r."user", e.seq AS undone_seq, e."user" AS undone_user, e.byte_diff AS undone_bytes
FROM f r LEFT JOIN p ON r.seq = p.seq LEFT JOIN f e ON e.seq = p.undone
WHERE r.comment LIKE 'rv%' AND r."user" IS NOT NULL
"""
