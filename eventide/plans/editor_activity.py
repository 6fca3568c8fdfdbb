"""How many editors are at work, and how many come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import DAY_US, floor_time
from eventide.operators.scan import Running, range_buckets, running
from eventide.plans.edit_windows import EDITOR_SESSIONS_SQL, user_sessions
from eventide.sources.tables import read_table

# 1970-01-05, the first Monday after the epoch.
FIRST_MONDAY_US = 4 * DAY_US


def retention(edits: DataFrame) -> DataFrame:
    """Per cohort of editors with the same first week, how many are active in each week.

    Weeks start on Monday at 00:00 UTC.  An editor counts once a week however
    much they edit, so the busiest editor costs no more than their weeks.
    """
    weeks = edits.where("ts is not null and user is not null").select(
        "user", floor_time(F.col("ts"), 7 * DAY_US, FIRST_MONDAY_US).alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user")))
    active = cohorts.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    # All of a cohort are active in its first week.
    users = F.first("active_users").over(Window.partitionBy("cohort_week").orderBy("week"))
    return active.withColumn("cohort_users", users).select(
        "cohort_week", "week", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention of the editors in the edit feed."""
    return retention(read_table(spark, data_dir, "edit_events", "user", "ts"))


EDITOR_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT "user", date_trunc('week', ts)::TIMESTAMPTZ AS week FROM edit_events
           WHERE ts IS NOT NULL AND "user" IS NOT NULL),
c AS (SELECT "user", min(week) AS cohort_week FROM w GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_week, week, cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM w JOIN c USING ("user") JOIN n USING (cohort_week) GROUP BY 1, 2, 3
"""


def peak_open(sessions: DataFrame) -> DataFrame:
    """Per UTC day, the most sessions open at one moment, the first such moment and all sessions of the day.

    A session opens at ``session_start`` and is no longer open at
    ``session_end``.  Openings and closings are first added up per moment; the
    number open is their running sum, which tasks share by ranges of time.
    """
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    days = F.sequence(F.floor(start / DAY_US), F.floor((end - 1) / DAY_US))
    # Each day begins with a moment of its own, which carries over what is open already.
    marks = F.concat(
        F.array(F.struct(start.alias("us"), F.lit(1).alias("change"), F.lit(0).alias("sessions")),
                F.struct(end.alias("us"), F.lit(-1).alias("change"), F.lit(0).alias("sessions"))),
        F.transform(days, lambda day: F.struct((day * DAY_US).alias("us"), F.lit(0).alias("change"),
                                               F.lit(1).alias("sessions"))))
    moments = sessions.select(F.inline(marks)).groupBy("us").agg(
        F.sum("change").alias("change"), F.sum("sessions").alias("sessions"))
    open_now = running(moments, [], [F.col("us")], [Running("open", "sum", F.col("change"))],
                       range_buckets(moments, F.col("us")))
    peaks = open_now.groupBy(F.floor(F.col("us") / DAY_US).alias("day")).agg(
        F.max(F.struct("open", (-F.col("us")).alias("before"))).alias("peak"), F.sum("sessions").alias("sessions"))
    # A day on whose first moment the last session ends has none of its own.
    return peaks.where("sessions > 0").select(
        F.timestamp_micros(F.col("day") * DAY_US).alias("day_start"), F.col("peak.open").alias("peak_editors"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_from"), "sessions")


def peak_editor_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily peak of editors at work, each from an edit until 30 minutes after their last."""
    edits = read_table(spark, data_dir, "edit_events", "seq", "user", "ts", "byte_diff")
    return peak_open(user_sessions(edits.where("ts is not null and user is not null")))


PEAK_EDITOR_CONCURRENCY_SQL = f"""
WITH s AS ({EDITOR_SESSIONS_SQL}),
d AS (SELECT *, unnest(range(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) AS day_start FROM s),
m AS (SELECT DISTINCT day_start, greatest(day_start, session_start) AS moment FROM d),
o AS (SELECT day_start, moment, count(*) AS open FROM m JOIN s ON session_start <= moment AND moment < session_end
      GROUP BY 1, 2),
n AS (SELECT day_start, count(*) AS sessions FROM d GROUP BY 1)
SELECT day_start, open AS peak_editors, moment AS peak_from, sessions
FROM o JOIN n USING (day_start) QUALIFY row_number() OVER (PARTITION BY day_start ORDER BY open DESC, moment) = 1
"""
