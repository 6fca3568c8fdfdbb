"""Tables kept by streams equal the batch jobs, however the feed is cut and wherever the query stops."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import edit_reports, edit_time, edit_windows, products, topics
from eventide.sinks.batches import BatchTable
from eventide.sources.topics import decode_users
from eventide.streaming import tables
from eventide.streaming.sources import watched_folder

ARRIVAL = [("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")]


def replay(spark, data, cuts, folder, start):
    """Run ``start`` on the slices of ``data`` as files, one per micro-batch, with a stop in the middle."""
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    bounds = [0, *cuts, data.num_rows]
    parts = list(zip(bounds, bounds[1:]))
    for half in (parts[:len(parts) // 2], parts[len(parts) // 2:]):
        for begin, end in half:
            path = os.path.join(incoming, f"{begin:09d}.parquet")
            pq.write_table(data.slice(begin, end - begin), path)
            os.utime(path, (1_700_000_000 + begin, 1_700_000_000 + begin))
        schema = spark.read.parquet(incoming).schema
        start(watched_folder(spark, incoming, schema, max_files_per_trigger=1)).awaitTermination()


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def read(data_root, table):
    return pq.read_table(os.path.join(data_root, "sf0.001", f"{table}.parquet"))


@pytest.mark.parametrize("cuts", [[700], [1, 2, 900, 1500, 1501]])
def test_edits_are_judged_on_arrival(spark, data_root, scratch_dir, cuts):
    data_dir, out = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "out")
    replay(spark, read(data_root, "edit_events").sort_by("seq"), cuts, scratch_dir, lambda edits: tables.judge_edits_on_arrival(
        edits, out, os.path.join(scratch_dir, "progress"), until_read=True))
    assert rows(tables.judged_totals(spark, out)) == rows(edit_time.window_lateness_ledger(spark, data_dir))
    assert rows(tables.dropped_edits(spark, out)) == rows(edit_time.late_edits_side_output(spark, data_dir))


def test_late_edits_correct_sessions(spark, data_root, scratch_dir):
    data, out = read(data_root, "edit_events"), os.path.join(scratch_dir, "out")
    order = pc.sort_indices(pa.array([seq * 7919 % 10_007 for seq in data["seq"].to_pylist()]))
    replay(spark, data.take(order), [400, 800, 1600], scratch_dir, lambda edits: tables.keep_editor_sessions(
        edits, out, os.path.join(scratch_dir, "progress"), until_read=True))
    whole = edit_windows.editor_sessions(spark, os.path.join(data_root, "sf0.001"))
    assert rows(tables.editor_sessions_so_far(spark, out, ended=True)) == rows(whole)
    mark = max(ts for ts in data["ts"].to_pylist() if ts is not None)
    passed = whole.where(F.unix_micros("session_end") <= F.unix_micros(F.lit(mark)) - edit_time.DELAY_US)
    assert rows(tables.editor_sessions_so_far(spark, out)) == rows(passed)


def test_daily_reports_equal_those_of_the_whole_feed(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    replay(spark, read(data_root, "edit_events").sort_by("seq"), [600, 1500], scratch_dir,
           lambda edits: tables.publish_daily_reports(edits, out, os.path.join(scratch_dir, "progress"), until_read=True))
    assert rows(tables.published_reports(spark, out)) == rows(
        edit_reports.wiki_daily_report(spark, os.path.join(data_root, "sf0.001")))


def test_a_late_edit_replaces_only_the_days_it_changes(spark, scratch_dir):
    """Edits made up for the test: in the second batch, ann turns out to have edited before day 3."""
    days = [3, 4, 5, 2, 5]
    day_us = 86_400_000_000
    data = pa.table({"edit_id": [1, 2, 3, 4, 3], "seq": [1, 2, 3, 4, 5], "wiki": ["w"] * 5,
                     "ts": pa.array([day * day_us for day in days], pa.timestamp("us", "UTC")),
                     "user": ["ann", "bob", "ann", "ann", "ann"], "title": ["t"] * 5, "byte_diff": [1, 2, 3, -4, 3],
                     "is_bot": [False] * 5})
    out = os.path.join(scratch_dir, "out")
    replay(spark, data, [3], scratch_dir, lambda edits: tables.publish_daily_reports(
        edits, out, os.path.join(scratch_dir, "progress"), until_read=True))
    day = F.unix_date(F.col("day_start").cast("date"))
    stored = BatchTable(spark, f"{out}/reports", tables.REPORTS).read()
    assert rows(stored.select("batch", day, "edits", "new_editors")) == [
        (0, 3, 1, 1), (0, 4, 1, 1), (0, 5, 1, 0), (1, 2, 1, 1), (1, 3, 1, 0)]
    assert rows(tables.published_reports(spark, out).select(day, "new_editors", "bytes_removed")) == [
        (2, 1, 4), (3, 0, 0), (4, 1, 0), (5, 0, 0)]


def test_product_cells_are_written_once(spark, data_root, scratch_dir):
    out, rejects = os.path.join(scratch_dir, "out"), []
    data = read(data_root, "product_messages").sort_by(ARRIVAL)
    replay(spark, data, [50, 120], scratch_dir, lambda messages: tables.keep_product_cells(
        messages, out, lambda df: rejects.append(df.count()), os.path.join(scratch_dir, "progress"), until_read=True))
    data_dir = os.path.join(data_root, "sf0.001")
    assert rows(tables.stored_product_cells(spark, out)) == rows(products.products_to_cells(spark, data_dir))
    messages = spark.read.parquet(os.path.join(data_dir, "product_messages.parquet"))
    assert sum(rejects) == products.cell_writes(messages)[1].count() > 0


def test_archive_keeps_every_message(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    data = pa.concat_tables([read(data_root, name) for name in ("metric_messages", "product_messages", "user_messages")])
    replay(spark, data, [100, 101, 700], scratch_dir, lambda messages: tables.archive_topics(
        messages, out, os.path.join(scratch_dir, "progress"), until_read=True))
    assert rows(tables.stored_manifest(spark, out)) == rows(
        topics.topic_archive_manifest(spark, os.path.join(data_root, "sf0.001")))


def test_an_older_price_never_replaces_a_newer_one(spark, scratch_dir):
    """Messages made up for the test; the second batch brings an older price of product 1."""
    from eventide.streaming.jobs import prices_to_hash

    times = pa.array([3_000_000, 1_000_000, 1_000_000, 4_000_000], pa.timestamp("us", "UTC"))
    data = pa.table({"topic": ["product"] * 4, "partition": pa.array([0, 0, 1, 1], pa.int32()), "offset": [5, 1, 1, 2],
                     "timestamp": times, "value": [b'{"id": 1, "price": 30}', b'{"id": 2, "price": 7}',
                                                   b'{"id": 1, "price": 10}', b'{"id": 2, "price": 8}']})
    folder = os.path.join(scratch_dir, "hash")
    os.makedirs(folder)

    def client(partition):
        class Files:
            # One file per write; the name orders them.
            def send(self, records):
                import time

                for record in records:
                    with open(os.path.join(folder, f"{time.time_ns()}-{record['field']}"), "w") as file:
                        file.write(record["value"])

            def close(self):
                pass

        return Files()

    def start(messages):
        query = prices_to_hash(messages, client, lambda df: None, checkpoint=os.path.join(scratch_dir, "progress"))
        query.processAllAvailable()
        query.stop()
        return query

    replay(spark, data, [2], scratch_dir, start)
    last = {}
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name)) as file:
            last[name.split("-")[1]] = file.read()
    assert last == {"1": "30", "2": "8"}


def test_batches_count_once_and_only_when_committed(spark, scratch_dir):
    table = BatchTable(spark, os.path.join(scratch_dir, "t"), "id long")
    assert table.read().collect() == []
    table.write(spark.range(3), 0)
    table.write(spark.range(3), 0)  # delivered again after a restart
    with pytest.raises(Exception, match="(?i)division|divide"):
        table.write(spark.range(4).select(F.expr("1 div (id - 3)").alias("id")), 1)
    assert rows(table.read()) == [(0, 0), (1, 0), (2, 0)]
    table.write(spark.range(1), 1)
    assert rows(table.read()) == [(0, 0), (0, 1), (1, 0), (2, 0)]
    assert table.read(before=1).count() == 3


def test_integers_beyond_64_bits(spark):
    """Messages made up for the test."""
    values = ['{"id": 1, "username": "a", "age": 1, "createDate": 9223372036854775808}',
              '{"id": 2, "username": "a", "age": 1, "createDate": 1.0}',
              '{"id": 3, "username": "a", "age": 1, "createDate": -123456789012345678901234567890123456789012}']
    messages = spark.createDataFrame([("t", 0, i, value) for i, value in enumerate(values)],
                                     "topic string, partition int, offset long, value string").select(
        "topic", "partition", "offset", F.encode("value", "UTF-8").alias("value"),
        F.timestamp_millis(F.col("offset")).alias("timestamp"))
    reasons = [r["reason"] for r in decode_users(messages).orderBy("offset").collect()]
    assert reasons == [None, "bad_create_date", None]
    cells = products.cells_left(products.cell_writes(messages)[0]).where("qualifier = 'createDate'")
    assert {r["row_key"]: r["value"] for r in cells.collect()} == {
        "1": "9223372036854775808", "3": "-123456789012345678901234567890123456789012"}
