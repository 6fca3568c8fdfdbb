"""Jobs whose odd cases the tables hold too few of: triggers, peaks, medians and schemas."""

import datetime
import random

from pyspark.sql import functions as F

from eventide.operators.panes import triggered_panes
from eventide.operators.scan import Running, range_buckets
from eventide.plans.editor_activity import peak_open
from eventide.plans.metric_baselines import unusual_readings
from eventide.plans.topic_schemas import schema_report


def test_rows_fire_and_purge_independently(spark):
    """One busy key, cut into many buckets, with all four results of a trigger."""
    rng = random.Random(5)
    data = [(seq, "busy" if rng.random() < 0.9 else "quiet", rng.choice(["", "", "fire", "purge", "fire purge"]))
            for seq in range(2000)]
    df = spark.createDataFrame(data, "seq long, key string, action string")
    panes = triggered_panes(df, ["key"], [F.col("seq")], F.col("action").contains("fire"),
                            F.col("action").contains("purge"),
                            [Running("rows", "count", F.lit(1)), Running("first", "min", F.col("seq"))],
                            range_buckets(df, F.col("seq"), 50))
    expected, windows = [], {"busy": [], "quiet": []}
    for seq, key, action in data:
        windows[key].append(seq)
        if "fire" in action:
            expected.append((seq, key, action, len(windows[key]), windows[key][0]))
        if "purge" in action:
            windows[key].clear()
    assert sorted(map(tuple, panes.collect())) == expected


def test_peaks_across_midnight(spark):
    def at(day, hour, minute=0):
        return datetime.datetime(2024, 5, day, hour, minute, tzinfo=datetime.timezone.utc)

    sessions = spark.createDataFrame([
        (at(1, 10), at(1, 11)), (at(1, 11), at(1, 12)),  # one ends as the other starts
        (at(1, 23), at(2, 0)),  # does not reach the next day
        (at(3, 22), at(5, 1)), (at(4, 5), at(4, 6)), (at(4, 7), at(4, 8))],
        "session_start timestamp, session_end timestamp")
    rows = peak_open(sessions).orderBy("day_start").select(
        F.day("day_start"), "peak_editors", F.date_format("peak_from", "dd HH:mm"), "sessions").collect()
    assert [tuple(row) for row in rows] == [
        (1, 1, "01 10:00", 3), (3, 1, "03 22:00", 1), (4, 2, "04 05:00", 3), (5, 1, "05 00:00", 1)]


def test_readings_are_compared_with_the_day_before(spark):
    day = 86_400_000
    rng = random.Random(3)
    data = [(0, i, rng.choice("ab"), "m", rng.randrange(-2 * day, 3 * day, day // 50), float(rng.randrange(0, 100, 7)))
            for i in range(600)]
    df = spark.createDataFrame(data, "partition int, offset long, host_ip string, name string, event_ms long, "
                                     "used_percent double")
    expected = []
    for row in data:
        before = sorted(r[5] for r in data if r[2] == row[2] and 1 <= row[4] - r[4] <= day)
        if before and abs(row[5] - before[(len(before) - 1) // 2]) > 30:
            expected.append((*row, before[(len(before) - 1) // 2], len(before)))
    assert sorted(map(tuple, unusual_readings(df, 30).collect())) == sorted(expected) != []


def test_types_found_in_messages(spark):
    """Messages made up for the test, some of them deliberately broken."""
    values = [b'{"a": 1, "b": {"c/d~": [1, {"x": 2}]}}', b'{"a": 1.0, "a": -0}', b'{"a": 1e3}', b' "text" ', b"NaN",
              b'{"a": 1} {', b"\xff", b"", None, b'{"a": 123456789012345678901234567890, "": null}', b"[true]",
              b'{"b": true, "\\ud800": false}', b"[" * 1_000_000]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None, i) for i, v in enumerate(values)],
                               "value binary, second long").select(
        F.lit("t").alias("topic"), "value", F.timestamp_seconds("second").alias("timestamp"))
    rows = schema_report(df).select("path", "type", "messages", F.unix_seconds("first_seen"),
                                    F.unix_seconds("last_seen")).collect()
    assert sorted(map(tuple, rows)) == sorted([
        ("", "object", 5, 0, 11), ("", "string", 1, 3, 3), ("", "invalid", 5, 4, 12), ("", "missing", 1, 8, 8),
        ("", "array", 1, 10, 10), ("/a", "integer", 3, 0, 9), ("/a", "decimal", 1, 2, 2), ("/b", "object", 1, 0, 0),
        ("/b/c~1d~0", "array", 1, 0, 0), ("/", "null", 1, 9, 9), ("/b", "boolean", 1, 11, 11),
        ("/?", "boolean", 1, 11, 11)])
    assert schema_report(df.limit(0)).count() == 0
