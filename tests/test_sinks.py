"""Sinks: JDBC range reads and idempotent inserts (embedded in-memory Derby),
chunked per-partition writers and record shapes."""

import json
import os

from pyspark.sql import functions as F

from eventide.plans import metrics, users
from eventide.sinks.jdbc import insert_new, read_ranges
from eventide.sinks.records import cells_from_columns, hash_entries, print_lines, topic_records
from eventide.sinks.writers import fan_out, write_partitions
from eventide.sources.tables import read_table
from eventide.sources.topics import decode_users

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_user_table_roundtrip_and_idempotent_load(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    url = "jdbc:derby:memory:eventide_users;create=true"
    table = read_table(spark, data_dir, "app_users", *users.USER_COLUMNS)
    table.write.option("createTableColumnTypes", "username VARCHAR(400)") \
        .jdbc(url, "app_user", mode="overwrite", properties=DERBY)
    stored = read_ranges(spark, url, "app_user", "id", 0, 4294967295, 4, DERBY)
    assert stored.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, table.collect()))

    decoded = decode_users(read_table(spark, data_dir, "user_messages"))
    inserts = users.load_users(stored, decoded)["inserts"]
    expected_new = inserts.count()
    first = insert_new(inserts, url, "app_user", "id", DERBY)
    again = insert_new(inserts, url, "app_user", "id", DERBY)
    assert first == expected_new > 0 and again == 0
    final = read_ranges(spark, url, "app_user", "id", 0, 4294967295, 4, DERBY)
    expected = users.users_topic_to_table(spark, data_dir)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, expected.collect()))


def test_search_documents_written_in_chunks(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = metrics.metrics_to_search_index(spark, data_dir)
    out = scratch_dir

    def client_factory(partition):
        class FileClient:
            # A stand-in for a bulk-indexing client: each bulk request becomes one file.
            def __init__(self):
                self.n = 0

            def send(self, records):
                assert len(records) <= 50
                with open(os.path.join(out, f"bulk-{partition}-{self.n}.json"), "w") as fh:
                    json.dump(records, fh)
                self.n += 1

            def close(self):
                pass

        return FileClient()

    write_partitions(docs, client_factory, batch_size=50)
    write_partitions(docs, client_factory, batch_size=50)  # a replay overwrites the same files and ids
    sent = {}
    for name in os.listdir(out):
        for record in json.load(open(os.path.join(out, name))):
            sent[record["doc_id"]] = record
    assert len(sent) == docs.count()
    assert all(r["index"] == r["doc_type"] for r in sent.values())


def test_record_shapes(spark):
    df = spark.createDataFrame([(1, 100, 1), (2, -5, 2), (1, 250, 3)], "id long, price long, seq long")
    entries = hash_entries(df, "redis-sink", F.col("id").cast("string"), F.col("price").cast("string"), F.col("seq"))
    assert {tuple(r) for r in entries.collect()} == {("redis-sink", "1", "250"), ("redis-sink", "2", "-5")}
    cells = cells_from_columns(df, F.col("id").cast("string"), "info", ["price"])
    assert {tuple(r) for r in cells.collect()} == {("1", "info", "price", "100"), ("2", "info", "price", "-5"),
                                                  ("1", "info", "price", "250")}
    records = topic_records(df.select("id", F.lit(None).cast("string").alias("name")), ["id", "name"])
    assert {bytes(r["value"]) for r in records.collect()} == {b'{"id":1}', b'{"id":2}'}
    assert print_lines(df, "%d : %d", "id", "price").first()[0] == "1 : 100"


def test_fan_out_feeds_every_sink(spark):
    df = spark.range(10)
    seen = []
    fan_out(lambda b: seen.append(b.count()), lambda b: seen.append(b.count()))(df, 0)
    assert seen == [10, 10]


def test_write_each_batch_adapts_a_batch_sink(spark):
    from eventide.sinks.writers import write_each_batch

    seen = []
    write_each_batch(lambda df: seen.append(df.count()))(spark.range(4), 7)
    assert seen == [4]
