"""Edit reports and sliding counts: odd rows, busy pages cut into ranges, and how much one task holds."""

import contextlib
import datetime
import random

from pyspark.sql import functions as F

from eventide.operators.scan import ROWS_PER_BUCKET_CONF
from eventide.plans import words
from eventide.plans.edit_reports import daily_report, first_arrivals, undone_edits
from eventide.sources.tables import spread

EDITS = "seq long, edit_id long, wiki string, title string, user string, byte_diff int, comment string"


@contextlib.contextmanager
def setting(spark, **values):
    values = {name.replace("__", "."): value for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def random_edits(count):
    """Edits made up for the test: long runs by one user, unknown users and pages, some delivered twice."""
    rng = random.Random(11)
    user, rows = "a", []
    for seq in range(count):
        user = rng.choice(["a", "b", None]) if rng.random() < 0.05 else user
        page = rng.choice([("w", "busy")] * 6 + [("w", None), ("v", "calm")])
        rows.append((seq, rng.randrange(count) if rng.random() < 0.1 else count + seq, *page, user,
                     rng.choice([None, 5, -3]), rng.choice(["rv", "rv spam", "Rv", "fix", None])))
    return rows


def plan_lines(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_reverts_find_their_edit_across_ranges(spark):
    data, first, expected = random_edits(900), {}, []
    for row in data:
        first.setdefault(row[1], row)
    known = [row for row in sorted(first.values()) if row[4] is not None]
    for i, (seq, _, wiki, title, user, _, comment) in enumerate(known):
        if (comment or "").startswith("rv"):
            undone = next((e for e in reversed(known[:i]) if e[2:4] == (wiki, title) and e[4] != user), None)
            expected.append((seq, wiki, title, user, *((undone[0], undone[4], undone[5]) if undone else (None,) * 3)))
    edits = spark.createDataFrame(data, EDITS)
    for rows_per_bucket in (7, 100, 1000):
        with setting(spark, **{ROWS_PER_BUCKET_CONF: str(rows_per_bucket)}):
            assert sorted(map(tuple, undone_edits(edits).collect())) == expected


def test_reverts_shuffle_the_edits_twice(spark):
    """By edit and by page; the other two exchanges hold a row per page and range."""
    edits = spark.createDataFrame(random_edits(300), EDITS)
    with setting(spark, spark__sql__adaptive__enabled="false", **{ROWS_PER_BUCKET_CONF: "50"}):
        lines = plan_lines(undone_edits(edits))
    assert sum("- Exchange " in line or ": Exchange " in line for line in lines) <= 4


def test_first_arrivals_do_not_sort_whole_splits(spark):
    with setting(spark, spark__sql__adaptive__enabled="false"):
        lines = plan_lines(first_arrivals(spark.createDataFrame(random_edits(50), EDITS)))
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert not any("Sort" in line for line in lines[exchange:])


def test_daily_report_sorts_no_totals(spark):
    """Totals are summed in a hash table; only the most edited titles are sorted, by name."""
    def at(day):
        return datetime.datetime(2024, 5, day, 12, tzinfo=datetime.timezone.utc)

    edits = spark.createDataFrame([
        (1, 1, at(1), "w", "B", "a", 5, True), (2, 2, at(1), "w", "A", "a", -2, False),
        (3, 3, at(1), "w", None, "b", None, False), (4, 4, at(1), "w", None, None, 1, None),
        (5, 5, at(2), "w", None, "a", 1, False), (6, 5, at(3), "w", "A", "a", 1, False),
        (7, 6, at(2), None, "C", "a", 1, False), (8, 7, at(2), None, "C", "a", 1, False),
    ], "seq long, edit_id long, ts timestamp, wiki string, title string, user string, byte_diff int, is_bot boolean")
    report = daily_report(edits)
    found = {(r.wiki, r.day_start.day): tuple(r)[2:] for r in report.collect()}
    assert found == {("w", 1): (4, 1, 2, 2, 6, 2, "A", 1), ("w", 2): (1, 0, 1, 0, 1, 0, None, None),
                     (None, 2): (2, 0, 1, 1, 2, 0, "C", 2)}
    with setting(spark, spark__sql__adaptive__enabled="false"):
        lines = plan_lines(daily_report(edits))
    assert not any("SortAggregate" in line and "sum(" in line for line in lines)


def test_sliding_counts_bound_the_lines_of_a_task(spark, monkeypatch):
    slots = spark.sparkContext.defaultParallelism
    lines = spark.range(0, 40 * slots, 1, slots).select(
        F.timestamp_seconds("id").alias("ts"), F.lit("b a").alias("value"))
    assert spread(lines).rdd.getNumPartitions() == slots
    assert spread(lines, 10).rdd.getNumPartitions() == 4 * slots
    monkeypatch.setattr(words, "LINES_PER_TASK", 10)
    counted = words.sliding_word_counts(lines)
    assert any(f"RoundRobinPartitioning({4 * slots})" in line for line in plan_lines(counted))
    assert counted.agg(F.sum("count")).first()[0] == 5 * 2 * 40 * slots
