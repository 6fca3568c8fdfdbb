"""Streaming jobs.  Each builder takes streaming input DataFrames and returns a
streaming DataFrame or a started query; the batch jobs in ``eventide.plans``
compute the same results on recorded tables."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from eventide.functions.time import millis_to_timestamp
from eventide.functions.text import word_tokens
from eventide.plans.edit_windows import edits_per_window
from eventide.plans.metric_joins import cpu_mem_pairs, current_rules, enrich_with_rules
from eventide.plans.metrics import metric_table_rows
from eventide.plans.words import sliding_word_counts
from eventide.sources.topics import decode_metrics


def edit_bytes_per_second(edits: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Per-editor byte change per 1-second window; a window is emitted once the
    watermark (``delay`` behind the largest event time) passes its end."""
    rows = edits.where(F.col("ts").isNotNull() & F.col("user").isNotNull()).withWatermark("ts", delay)
    return edits_per_window(rows, ["user"], "1 second")


def hourly_edits_closed(edits: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Hourly edit totals per wiki, each window emitted once when it closes
    (append mode); rows of already closed windows are dropped."""
    rows = edits.where(F.col("ts").isNotNull()).withWatermark("ts", delay)
    return (rows.groupBy("wiki", F.window("ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.sum(F.coalesce(F.col("byte_diff").cast("long"), F.lit(0))).alias("bytes"))
            .select("wiki", F.col("w.start").alias("window_start"), "edits", "bytes"))


def sliding_word_count(lines: DataFrame, delay: str = "30 minutes") -> DataFrame:
    """Words per 5-second window sliding by 1 second over a line stream."""
    return sliding_word_counts(lines.withWatermark("ts", delay))


def rolling_word_count(lines: DataFrame) -> DataFrame:
    """Running count of every word occurrence, emitted per occurrence.

    Keyed state per word holds its count; inside each micro-batch a word's
    occurrences are ordered by ``(seq, pos)`` so counts follow arrival order.
    """
    tokens = lines.select("seq", F.posexplode(word_tokens(F.col("value"))).alias("pos", "word"))

    def count_word(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        frame = pd.concat(list(batches)).sort_values(["seq", "pos"], kind="mergesort")
        counts = seen + pd.Series(range(1, len(frame) + 1), index=frame.index, dtype="int64")
        state.update((int(counts.iloc[-1]),))
        yield pd.DataFrame({"seq": frame["seq"].astype("int64"), "pos": frame["pos"].astype("int32"),
                            "word": key[0], "count": counts})

    return tokens.groupBy("word").applyInPandasWithState(
        count_word, "seq long, pos int, word string, count long", "count long", "append",
        GroupStateTimeout.NoTimeout)


def _checkpoint(messages: DataFrame, checkpoint: str | None, name: str) -> str:
    """The query's checkpoint folder: as given, else below the cluster's shared
    ``spark.checkpoint.dir``."""
    if checkpoint:
        return checkpoint
    from eventide.session import checkpoint_root

    return f"{checkpoint_root(messages.sparkSession)}/{name}"


def metrics_to_folder(messages: DataFrame, path: str, checkpoint: str | None = None,
                      trigger_once: bool = False) -> StreamingQuery:
    """Continuously decode metric messages into Parquet files under ``path``.

    The file sink commits each micro-batch atomically and records it in the
    checkpoint, so after any stop and restart the folder holds every valid
    message exactly once.
    """
    rows = metric_table_rows(decode_metrics(messages))
    writer = (rows.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", _checkpoint(messages, checkpoint, "metrics_to_folder"))
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def cpu_mem_join(messages: DataFrame, delay: str = "2 minutes") -> DataFrame:
    """Stream-stream window join of cpu and mem readings per host and minute."""
    valid = decode_metrics(messages).where("valid").where(F.col("host_ip").isNotNull()) \
        .withColumn("event_time", millis_to_timestamp("event_ms")).withWatermark("event_time", delay)
    return cpu_mem_pairs(valid, "event_time")


def enrich_with_current_rules(messages: DataFrame, load_rules, sink,
                              checkpoint: str | None = None) -> StreamingQuery:
    """Enrich each micro-batch of metrics with the rule set as it is *now*.

    ``load_rules()`` returns the rule stream's table; it is read again for
    every micro-batch, so rule changes apply from the next batch on.
    ``sink(df, batch_id)`` writes the enriched batch.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        valid = decode_metrics(batch).where("valid")
        sink(enrich_with_rules(valid, current_rules(load_rules())), batch_id)

    return (messages.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", _checkpoint(messages, checkpoint, "enrich_with_current_rules")).start())


def product_state(messages: DataFrame) -> DataFrame:
    """Keyed state per product id kept by the stream: message count, largest
    price and the last message (update mode: one row per changed id)."""
    from eventide.sources.topics import decode_prices

    valid = decode_prices(messages).where("valid_price").select("id", "timestamp", "partition", "offset", "price")

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(batches)).sort_values(["timestamp", "partition", "offset"], kind="mergesort")
        messages_seen, max_price, last = state.get if state.exists else (0, None, None)
        messages_seen += len(frame)
        batch_max = int(frame["price"].max())
        max_price = batch_max if max_price is None else max(max_price, batch_max)
        tail = frame.iloc[-1]
        state.update((messages_seen, max_price, int(tail["price"])))
        yield pd.DataFrame({"id": [key[0]], "messages": [messages_seen], "max_price": [max_price],
                            "last_price": [int(tail["price"])], "last_partition": [int(tail["partition"])],
                            "last_offset": [int(tail["offset"])]})

    return valid.groupBy("id").applyInPandasWithState(
        update, "id long, messages long, max_price long, last_price long, last_partition int, last_offset long",
        "messages long, max_price long, last_price long", "update", GroupStateTimeout.NoTimeout)


def prices_to_hash(messages: DataFrame, client_factory, rejects_sink, print_sink=None,
                   checkpoint: str | None = None) -> StreamingQuery:
    """Keep the latest price per product id in the hash ``redis-sink``.

    Each micro-batch: accepted messages (integer id and price) are reduced to
    the last one per id in arrival order and written as hash entries through
    ``client_factory`` (one client per task, chunked).  The arrival key of each
    written price is kept beside the checkpoint, so a message that a later
    batch delivers out of order never replaces a newer price.  Rejected messages go
    to ``rejects_sink(df)``; ``print_sink(df)`` receives every accepted pair.
    """
    from eventide.plans.products import latest_prices
    from eventide.sinks.batches import BatchTable
    from eventide.sinks.writers import write_partitions
    from eventide.sources.topics import arrival_key, decode_prices

    progress = _checkpoint(messages, checkpoint, "prices_to_hash")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_prices(batch).persist()
        try:
            written = BatchTable(batch.sparkSession, f"{progress}-written", "id long, at struct<t: long, p: int, o: long>")
            known = written.read(before=batch_id).groupBy("id").agg(F.max("at").alias("known"))
            newer = decoded.where("valid_price").join(known, "id", "left").where(
                F.col("known").isNull() | (arrival_key() > F.col("known")))
            write_partitions(latest_prices(newer), client_factory)
            written.write(newer.groupBy("id").agg(F.max(arrival_key()).alias("at")), batch_id)
            if print_sink is not None:
                print_sink(decoded.where("valid_price").select(F.concat_ws(" : ", "id", "price").alias("line")))
            rejects_sink(decoded.where(~F.col("valid_price")).select("topic", "partition", "offset", "value"))
        finally:
            decoded.unpersist()

    return (messages.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", progress).start())


def metrics_to_search_index(messages: DataFrame, client_factory, rejects_sink,
                            checkpoint: str | None = None, bulk_actions: int = 3000) -> StreamingQuery:
    """Index every valid metric under an index named after it, in bulk requests
    of at most ``bulk_actions``; document ids come from partition and offset,
    so a replayed batch overwrites the same documents."""
    from eventide.plans.metrics import search_documents, split_valid_metrics
    from eventide.sinks.writers import write_partitions

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_metrics(batch)
        write_partitions(search_documents(decoded.where("valid")), client_factory, batch_size=bulk_actions)
        rejected = split_valid_metrics(decoded.where("NOT valid"))["rejects"]
        rejects_sink(rejected.select("topic", "partition", "offset", "reason"))

    return (messages.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", _checkpoint(messages, checkpoint, "metrics_to_search_index")).start())


def users_to_table(messages: DataFrame, url: str, table: str, properties: dict[str, str],
                   quarantine_sink, checkpoint: str | None = None) -> StreamingQuery:
    """Insert new users decoded from the user topic into a relational table.

    Each micro-batch keeps the first loadable message per id and inserts only
    ids the table does not hold, so a replayed batch or a replayed topic
    inserts nothing twice; failing messages go to ``quarantine_sink`` with
    their reason.
    """
    from eventide.plans.users import USER_COLUMNS, first_valid_per_id
    from eventide.sinks.jdbc import insert_new
    from eventide.sources.topics import decode_users

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_users(batch)
        insert_new(first_valid_per_id(decoded).select(*USER_COLUMNS), url, table, "id", properties)
        quarantine_sink(decoded.where(F.col("reason").isNotNull())
                        .select("topic", "partition", "offset", "reason"))

    return (messages.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", _checkpoint(messages, checkpoint, "users_to_table")).start())


def dedup_edits(edits: DataFrame, folder: str, checkpoint: str | None = None) -> StreamingQuery:
    """Write each edit of a redelivering stream once, by its first arrival, to a table in ``folder``.

    A micro-batch keeps the smallest ``seq`` per edit id and drops ids that
    earlier batches wrote, however long ago, so a late first delivery is never
    lost.  Each batch has a partition of its own, which a repeated batch
    overwrites; the folder therefore belongs to one checkpoint.
    """
    table = StructType([*edits.schema.fields, StructField("batch", LongType())])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        whole = F.struct(*batch.columns)
        first = batch.groupBy("edit_id").agg(F.min_by(whole, "seq").alias("edit")).select("edit.*")
        if batch_id:
            written = batch.sparkSession.read.schema(table).parquet(folder)
            first = first.join(written.filter(F.col("batch") < batch_id).select("edit_id"), "edit_id", "left_anti")
        first.select(*batch.columns).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return (edits.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", _checkpoint(edits, checkpoint, "dedup_edits")).start())


def inactivity_timeouts(edits: DataFrame, gap_ms: int = 3_600_000, delay: str = "10 minutes") -> DataFrame:
    """Per editor, a timeout whenever ``gap_ms`` of event time passes without an edit.

    Keyed state holds the editor's latest edit time and an event-time timer at
    that time plus the gap.  New edits in a micro-batch are taken in time
    order: a gap longer than ``gap_ms`` between consecutive edit times emits a
    timeout for the earlier one; when the watermark passes the timer, the
    timeout of the latest edit is emitted and the state is cleared.  Edits
    older than the stored latest time do not re-arm the timer.
    """
    rows = (edits.where(F.col("ts").isNotNull() & F.col("user").isNotNull())
            .select("user", "ts", F.unix_millis("ts").alias("ms")).withWatermark("ts", delay))

    def on_edits(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user = key[0]
        if state.hasTimedOut:
            (last,) = state.get
            state.remove()
            yield pd.DataFrame({"user": [user], "last_edit_ms": [last], "timeout_ms": [last + gap_ms]})
            return
        times = sorted({int(t) for frame in batches for t in frame["ms"].tolist()})
        last = state.get[0] if state.exists else None
        fired = []
        for t in times:
            if last is not None and t <= last:
                continue
            if last is not None and t - last > gap_ms:
                fired.append(last)
            last = t
        state.update((last,))
        state.setTimeoutTimestamp(last + gap_ms)
        yield pd.DataFrame({"user": [user] * len(fired), "last_edit_ms": fired,
                            "timeout_ms": [t + gap_ms for t in fired]})

    fired = rows.groupBy("user").applyInPandasWithState(
        on_edits, "user string, last_edit_ms long, timeout_ms long", "last long", "append",
        GroupStateTimeout.EventTimeTimeout)
    return fired.select("user", millis_to_timestamp("last_edit_ms").alias("last_edit_ts"),
                        millis_to_timestamp("timeout_ms").alias("timeout_ts"))


def rule_governed_alerts(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Alerts for readings above the rule in force at their event time, with the
    rule stream held as keyed state shared with the metric stream.

    Both streams are merged into one stream keyed by (metric name, field).
    The state of a key is its list of rules (small: one entry per rule
    change); each micro-batch first adds the new rules, then checks the new
    readings against the rule with the largest time not after the reading's
    event time (larger rule id wins ties; a null threshold means no rule).
    """
    import json as _json

    from eventide.functions import json as J

    valid = decode_metrics(messages).where("valid")
    readings = valid.select(
        "partition", "offset", "name", "event_ms", "host_ip",
        F.explode(J.number_map(F.col("doc"), "$.fields")).alias("field", "__v"))
    readings = readings.select(
        F.lit(1).alias("kind"), "name", "field", "partition", "offset", "event_ms", "host_ip",
        F.when(J.is_number_kind(F.schema_of_variant("__v")), F.variant_get("__v", "$", "double")).alias("value"),
        F.lit(None).cast("long").alias("rule_id"), F.lit(None).cast("long").alias("rule_us"),
        F.lit(None).cast("double").alias("threshold"), F.lit(None).cast("string").alias("severity")) \
        .where(F.col("value").isNotNull())
    rule_rows = rules.select(
        F.lit(0).alias("kind"), F.col("metric_name").alias("name"), "field",
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("long").alias("event_ms"), F.lit(None).cast("string").alias("host_ip"),
        F.lit(None).cast("double").alias("value"), "rule_id", F.unix_micros("ts").alias("rule_us"),
        "threshold", "severity")

    def check(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(batches))
        held = _json.loads(state.get[0]) if state.exists else []
        new_rules = frame[frame["kind"] == 0]
        for r in new_rules.itertuples():
            threshold = None if pd.isna(r.threshold) else float(r.threshold)
            held.append([int(r.rule_us), int(r.rule_id), threshold, r.severity])
        held.sort()
        state.update((_json.dumps(held),))
        alerts = []
        for r in frame[frame["kind"] == 1].itertuples():
            at_us = int(r.event_ms) * 1000
            in_force = None
            for rule in held:
                if rule[0] <= at_us:
                    in_force = rule
                else:
                    break
            if in_force is not None and in_force[2] is not None and r.value > in_force[2]:
                alerts.append({"partition": int(r.partition), "offset": int(r.offset), "name": key[0],
                               "event_ms": int(r.event_ms), "host_ip": None if pd.isna(r.host_ip) else r.host_ip,
                               "field": key[1], "value": float(r.value), "threshold": in_force[2],
                               "rule_id": in_force[1], "severity": in_force[3]})
        yield pd.DataFrame(alerts, columns=["partition", "offset", "name", "event_ms", "host_ip", "field",
                                            "value", "threshold", "rule_id", "severity"])

    return readings.unionByName(rule_rows).groupBy("name", "field").applyInPandasWithState(
        check, "partition int, offset long, name string, event_ms long, host_ip string, field string, "
               "value double, threshold double, rule_id long, severity string",
        "rules string", "append", GroupStateTimeout.NoTimeout)


def catalog_upsert(messages: DataFrame, table_path: str, checkpoint: str | None = None) -> StreamingQuery:
    """Maintain the product catalog from product events, merged by id.

    Each micro-batch merges its last event per id into the catalog state
    (latest arrival wins, deletions kept as tombstones) and writes the new
    state as version ``batch=<id>`` under ``table_path``.  A replayed batch
    rewrites the same version with the same content, and replayed messages
    never win over newer ones, so restarts are idempotent.  Read the current
    catalog with ``read_catalog``.
    """
    from eventide.plans.products import catalog_changes, merge_catalog
    from eventide.sources.topics import decode_prices

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = catalog_changes(decode_prices(batch))
        previous = _latest_version(spark, table_path, before=batch_id)
        state = changes if previous is None else merge_catalog(
            spark.read.parquet(previous).unionByName(changes))
        state.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id:012d}")

    return (messages.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", _checkpoint(messages, checkpoint, "catalog_upsert")).start())


def _latest_version(spark, table_path: str, before: int | None = None) -> str | None:
    """Path of the newest catalog version (optionally older than batch ``before``)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    versions = sorted(int(status.getPath().getName().split("=")[1]) for status in fs.listStatus(jvm_path)
                      if status.getPath().getName().startswith("batch="))
    versions = [v for v in versions if before is None or v < before]
    if not versions:
        return None
    return f"{table_path}/batch={versions[-1]:012d}"


def read_catalog(spark, table_path: str) -> DataFrame:
    """The current catalog written by ``catalog_upsert`` (tombstones removed)."""
    from eventide.plans.products import catalog_view

    return catalog_view(spark.read.parquet(_latest_version(spark, table_path)))
