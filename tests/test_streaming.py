"""Streaming forms agree with the batch jobs when a table is replayed as a
stream of several files, including a stop and restart from the checkpoint."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from eventide.plans import metrics, products, words
from eventide.streaming import jobs
from eventide.streaming.sources import table_stream, watched_folder


def _split(data_dir, table, order, parts, target):
    """Write ``table`` as ``parts`` files in arrival order under ``target``."""
    data = pq.read_table(os.path.join(data_dir, f"{table}.parquet")).sort_by(order)
    size = -(-data.num_rows // parts)
    for i in range(parts):
        path = os.path.join(target, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        # File streams take new files oldest first: give each file its own time.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return data.schema


def _drain(query):
    query.processAllAvailable()
    query.stop()


@pytest.fixture()
def replay_dir():
    return tempfile.mkdtemp(prefix="eventide-replay-")


def test_rolling_word_count_stream_equals_batch(spark, data_root, replay_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    _split(data_dir, "text_lines", [("seq", "ascending")], 4, replay_dir)
    stream = table_stream(spark, replay_dir, "text_lines")
    query = (jobs.rolling_word_count(stream).writeStream.format("memory").queryName("rolling_words")
             .outputMode("append").option("checkpointLocation", os.path.join(replay_dir, "_cp")).start())
    _drain(query)
    got = {tuple(r) for r in spark.sql("SELECT seq, pos, word, count FROM rolling_words").collect()}
    expected = {tuple(r) for r in words.rolling_word_count(spark, data_dir).collect()}
    assert got == expected


def test_metrics_folder_survives_restart(spark, data_root, replay_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    incoming = os.path.join(replay_dir, "incoming")
    os.makedirs(incoming)
    staged = os.path.join(replay_dir, "staged")
    os.makedirs(staged)
    schema = _split(data_dir, "metric_messages", [("timestamp", "ascending"), ("partition", "ascending"),
                                                   ("offset", "ascending")], 4, staged)
    out, checkpoint = os.path.join(replay_dir, "table"), os.path.join(replay_dir, "cp")
    files = sorted(os.listdir(staged))
    spark_schema = spark.read.parquet(os.path.join(staged, files[0])).schema
    assert schema is not None
    for batch in (files[:2], files[2:]):
        for name in batch:
            os.link(os.path.join(staged, name), os.path.join(incoming, name))
        stream = watched_folder(spark, incoming, spark_schema, max_files_per_trigger=1)
        query = jobs.metrics_to_folder(stream, out, checkpoint, trigger_once=True)
        query.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    expected = sorted(tuple(r) for r in metrics.metrics_to_parquet_stream(spark, data_dir).collect())
    assert got == expected


def test_product_state_stream_equals_batch(spark, data_root, replay_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    _split(data_dir, "product_messages", [("timestamp", "ascending"), ("partition", "ascending"),
                                          ("offset", "ascending")], 3, replay_dir)
    stream = table_stream(spark, replay_dir, "product_messages")
    query = (jobs.product_state(stream).writeStream.format("memory").queryName("product_state")
             .outputMode("update").option("checkpointLocation", os.path.join(replay_dir, "_cp")).start())
    _drain(query)
    rows = spark.sql("SELECT * FROM product_state").collect()
    latest = {}
    for r in rows:
        if r["id"] not in latest or r["messages"] > latest[r["id"]]["messages"]:
            latest[r["id"]] = r
    got = {tuple(r) for r in latest.values()}
    expected = {tuple(r) for r in products.product_state_table(spark, data_dir).collect()}
    assert got == expected


def test_prices_to_hash_stream_last_write_wins(spark, data_root, replay_dir):
    import glob

    data_dir = os.path.join(data_root, "sf0.001")
    _split(data_dir, "product_messages", [("timestamp", "ascending"), ("partition", "ascending"),
                                          ("offset", "ascending")], 3, replay_dir)
    store = os.path.join(replay_dir, "hash")
    os.makedirs(store)
    rejects = []

    def client_factory(partition):
        class FileHash:
            # A stand-in for a key-value client: each write appends "field value" lines.
            def __init__(self):
                self.lines = []

            def send(self, records):
                self.lines.extend(f"{r['field']} {r['value']}" for r in records)

            def close(self):
                import uuid
                with open(os.path.join(store, f"{uuid.uuid4().hex}.txt"), "w") as fh:
                    fh.write("\n".join(self.lines))

        return FileHash()

    stream = table_stream(spark, replay_dir, "product_messages")
    query = jobs.prices_to_hash(stream, client_factory, lambda df: rejects.append(df.count()))
    _drain(query)
    final = {}
    for path in sorted(glob.glob(os.path.join(store, "*.txt")), key=os.path.getmtime):
        for line in open(path).read().splitlines():
            field, value = line.split(" ")
            final[field] = value
    expected = {r["field"]: r["value"] for r in products.prices_to_hash(spark, data_dir).collect()}
    assert final == expected
    total = spark.read.parquet(os.path.join(data_dir, "product_messages.parquet")).count()
    valid = products.decode_prices(spark.read.parquet(os.path.join(data_dir, "product_messages.parquet"))) \
        .where("valid_price").count()
    assert sum(rejects) == total - valid


def test_inactivity_timers_on_stream(spark, replay_dir):
    import datetime

    import pyarrow as pa

    from eventide.streaming.sources import watched_folder

    base = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)

    def at(minutes):
        return base + datetime.timedelta(minutes=minutes)

    # Made-up edits in time order; the last file's edit only advances event time.
    files = [[("a", at(0)), ("a", at(30)), ("b", at(0))], [("a", at(150)), ("a", at(160))], [("z", at(600))]]
    schema = pa.schema([("user", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))])
    folder = os.path.join(replay_dir, "edits")
    os.makedirs(folder)
    spark_schema = "user string, ts timestamp"
    from pyspark.sql.types import _parse_datatype_string

    query = None
    for i, rows in enumerate(files):
        table = pa.table({"user": [r[0] for r in rows], "ts": [r[1] for r in rows]}, schema=schema)
        pq.write_table(table, os.path.join(folder, f"edits-{i}.parquet"))
        stream = watched_folder(spark, folder, _parse_datatype_string(spark_schema), max_files_per_trigger=1)
        if query is None:
            query = (jobs.inactivity_timeouts(stream, delay="0 seconds").writeStream.format("memory")
                     .queryName("timeouts").outputMode("append")
                     .option("checkpointLocation", os.path.join(replay_dir, "_cp")).start())
        query.processAllAvailable()
    # One more trigger lets the timers fire against the final watermark.
    pq.write_table(pa.table({"user": ["z"], "ts": [at(601)]}, schema=schema), os.path.join(folder, "edits-9.parquet"))
    query.processAllAvailable()
    query.stop()
    got = {(r["user"], r["last_edit_ts"]) for r in spark.sql("SELECT * FROM timeouts").collect()}
    naive = {(u, t.replace(tzinfo=None)) for u, t in [("a", at(30)), ("b", at(0)), ("a", at(160))]}
    assert got == naive


def test_rule_alerts_stream_equals_batch(spark, data_root, replay_dir):
    from eventide.plans import metric_joins

    data_dir = os.path.join(data_root, "sf0.001")
    rules_dir, metrics_dir = os.path.join(replay_dir, "rules"), os.path.join(replay_dir, "metrics")
    os.makedirs(rules_dir)
    os.makedirs(metrics_dir)
    _split(data_dir, "metric_rules", [("rule_id", "ascending")], 1, rules_dir)
    _split(data_dir, "metric_messages", [("timestamp", "ascending"), ("partition", "ascending"),
                                         ("offset", "ascending")], 3, metrics_dir)
    rules = table_stream(spark, rules_dir, "metric_rules")
    messages = table_stream(spark, metrics_dir, "metric_messages")
    query = (jobs.rule_governed_alerts(messages, rules).writeStream.format("memory").queryName("alerts")
             .outputMode("append").option("checkpointLocation", os.path.join(replay_dir, "_cp")).start())
    _drain(query)
    got = {tuple(r) for r in spark.sql("SELECT * FROM alerts").collect()}
    expected = {tuple(r) for r in metric_joins.rule_governed_alerts(spark, data_dir).collect()}
    assert got == expected


def test_cpu_mem_join_on_streams_equals_batch(spark, data_root, replay_dir):
    from eventide.plans import metric_joins

    data_dir = os.path.join(data_root, "sf0.001")
    _split(data_dir, "metric_messages", [("timestamp", "ascending"), ("partition", "ascending"),
                                         ("offset", "ascending")], 3, replay_dir)
    stream = table_stream(spark, replay_dir, "metric_messages")
    # A watermark delay longer than any lateness in the data keeps every pair.
    query = (jobs.cpu_mem_join(stream, delay="7 hours").writeStream.format("memory").queryName("cpu_mem")
             .outputMode("append").option("checkpointLocation", os.path.join(replay_dir, "_cp")).start())
    _drain(query)
    got = sorted(tuple(r) for r in spark.sql("SELECT * FROM cpu_mem").collect())
    expected = sorted(tuple(r) for r in metric_joins.cpu_mem_window_join(spark, data_dir).collect())
    assert got == expected


def test_catalog_upsert_stream_equals_batch(spark, data_root, replay_dir):
    data_dir = os.path.join(data_root, "odd")
    _split(data_dir, "product_messages", [("timestamp", "ascending"), ("partition", "ascending"),
                                          ("offset", "ascending")], 3, replay_dir)
    out = tempfile.mkdtemp(prefix="eventide-catalog-")
    table, checkpoint = os.path.join(out, "catalog"), os.path.join(out, "_cp")
    _drain(jobs.catalog_upsert(table_stream(spark, replay_dir, "product_messages"), table, checkpoint))
    got = sorted(map(tuple, jobs.read_catalog(spark, table).collect()))
    expected = sorted(map(tuple, products.product_catalog_upsert(spark, data_dir).collect()))
    assert got == expected


def test_sliding_word_count_stream_complete_equals_batch(spark, data_root, replay_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    _split(data_dir, "text_lines", [("seq", "ascending")], 3, replay_dir)
    stream = table_stream(spark, replay_dir, "text_lines")
    query = (jobs.sliding_word_count(stream, delay="1 day").writeStream.format("memory").queryName("sliding_words")
             .outputMode("complete").option("checkpointLocation", os.path.join(replay_dir, "_cp")).start())
    _drain(query)
    got = {tuple(r) for r in spark.sql("SELECT * FROM sliding_words").collect()}
    expected = {tuple(r) for r in words.sliding_word_count(spark, data_dir).collect()}
    assert got == expected


def test_user_topic_load_is_idempotent_across_replays(spark, data_root, replay_dir):
    from eventide.plans import users
    from eventide.sources.tables import read_table

    data_dir = os.path.join(data_root, "sf0.001")
    url = "jdbc:derby:memory:eventide_stream_users;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    read_table(spark, data_dir, "app_users", *users.USER_COLUMNS) \
        .write.option("createTableColumnTypes", "username VARCHAR(400)").jdbc(url, "app_user", "overwrite", properties=props)
    _split(data_dir, "user_messages", [("timestamp", "ascending"), ("partition", "ascending"),
                                       ("offset", "ascending")], 2, replay_dir)
    quarantined = []
    for run in range(2):  # the second run replays the whole topic from a fresh checkpoint
        stream = table_stream(spark, replay_dir, "user_messages")
        _drain(jobs.users_to_table(stream, url, "app_user", props, lambda df: quarantined.append(df.count()),
                                   os.path.join(replay_dir, f"_cp{run}")))
    final = spark.read.jdbc(url, "app_user", properties=props)
    expected = users.users_topic_to_table(spark, data_dir)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, expected.collect()))
    assert sum(quarantined) > 0


def test_dedup_stream_keeps_first_arrival(spark, data_root, replay_dir):
    from eventide.plans import edit_keyed

    data_dir = os.path.join(data_root, "odd")
    _split(data_dir, "edit_events", [("seq", "ascending")], 4, replay_dir)
    stream = table_stream(spark, replay_dir, "edit_events")
    folder = os.path.join(replay_dir, "_deduped")
    _drain(jobs.dedup_edits(stream, folder, os.path.join(replay_dir, "_cp")))
    got = sorted(tuple(r) for r in spark.read.parquet(folder).drop("batch").collect())
    expected = spark.read.parquet(os.path.join(data_dir, "edit_events.parquet"))
    expected_rows = edit_keyed.edit_dedup_redelivery(spark, data_dir).select(*expected.columns).collect()
    assert got == sorted(tuple(r) for r in expected_rows)


def test_dedup_stream_keeps_late_first_delivery(spark, scratch_dir):
    source, folder = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    schema = "seq long, edit_id long, ts timestamp"
    batches = [["(1, 10, timestamp'2026-03-20 00:00:00')"],
               ["(2, 11, timestamp'2026-03-11 00:00:00')", "(3, 10, timestamp'2026-03-20 00:00:00')"],
               ["(5, 11, timestamp'2026-03-11 00:00:00')", "(4, 12, null)"]]
    for rows in batches:
        spark.sql(f"SELECT CAST(col1 AS long) seq, CAST(col2 AS long) edit_id, col3 ts FROM VALUES {', '.join(rows)}") \
            .coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        _drain(jobs.dedup_edits(stream, folder, os.path.join(scratch_dir, "cp")))
    kept = spark.read.parquet(folder).select("seq", "edit_id").collect()
    assert sorted(map(tuple, kept)) == [(1, 10), (2, 11), (4, 12)]
