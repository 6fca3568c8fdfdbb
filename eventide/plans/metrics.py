"""Jobs over the metric topic: decoding, validation, routing and rolling statistics.

A valid metric is a value that decodes as a UTF-8 JSON object with a non-empty
string ``name`` and an integer ``timestamp`` (its event time in epoch
milliseconds).  Names are used exactly; arrival order is record timestamp,
then partition, then offset.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.functions.binary import int_be, long_be
from eventide.functions.time import DAY_US, HOUR_US, YEAR_1_MS, YEAR_9999_MS, floor_time, millis_to_timestamp
from eventide.operators.approx import quantiles
from eventide.operators.scan import Running, range_buckets, running
from eventide.plans.sqlparts import METRICS, jint, jstr, topic_json
from eventide.sources.tables import read_table
from eventide.sources.topics import arrival_order, decode_metrics, value_text


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_metrics(read_table(spark, data_dir, "metric_messages"))


def metric_topic_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored message value of the metric topic as text, nothing parsed or dropped."""
    messages = read_table(spark, data_dir, "metric_messages", "partition", "offset", "value")
    return value_text(messages).select("partition", "offset", "line")


METRIC_TOPIC_TEXT_SQL = """
SELECT partition, "offset", decode(value) AS line FROM metric_messages
"""


def metric_topic_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages decoded as JSON key and value with topic, partition and offset."""
    decoded = _metrics(spark, data_dir)
    return decoded.select(
        "topic", "partition", "offset",
        F.when(F.col("key").isNotNull(), J.utf8_text("key")).alias("key_text"),
        F.col("doc").isNotNull().alias("is_json"),
        "name",
        F.col("event_ms"),
        "host_ip")


METRIC_TOPIC_JSON_SQL = f"""
WITH {METRICS}
SELECT topic, partition, "offset", decode(key) AS key_text, j IS NOT NULL AS is_json, name, event_ms, host_ip
FROM metrics
"""


def heartbeat_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuated watermark: heartbeat messages advance event time; every other
    valid metric is flagged when it arrives behind it."""
    raw = read_table(spark, data_dir, "metric_messages")
    valid = decode_metrics(raw).where("valid").select("timestamp", "partition", "offset", "name", "event_ms")
    is_marker = F.col("name") == "heartbeat"
    bucket = range_buckets(raw, F.unix_micros("timestamp"))
    scanned = running(valid, [], arrival_order(),
                      [Running("wm", "max", F.when(is_marker, F.col("event_ms")), inclusive=False)], bucket)
    return (scanned.where(~is_marker)
            .select("partition", "offset", "name", "event_ms", "wm",
                    F.coalesce(F.col("event_ms") < F.col("wm"), F.lit(False)).alias("late")))


HEARTBEAT_WATERMARK_SQL = f"""
WITH {METRICS},
v AS (SELECT *, max(CASE WHEN name = 'heartbeat' THEN event_ms END)
        OVER (ORDER BY "timestamp", partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM metrics WHERE valid)
SELECT partition, "offset", name, event_ms, wm, coalesce(event_ms < wm, false) AS late
FROM v WHERE name <> 'heartbeat'
"""


def ascending_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, valid messages whose event time is below the highest seen
    earlier in that partition (offset order); the message keeps its own time."""
    raw = read_table(spark, data_dir, "metric_messages")
    valid = decode_metrics(raw).where("valid").select("partition", "offset", "event_ms")
    scanned = running(valid, ["partition"], [F.col("offset")],
                      [Running("running_max", "max", F.col("event_ms"), inclusive=False)],
                      range_buckets(raw, F.col("offset")))
    return (scanned.where(F.col("event_ms") < F.col("running_max"))
            .select("partition", "offset", "event_ms", "running_max",
                    (F.col("running_max") - F.col("event_ms")).alias("behind_ms")))


ASCENDING_VIOLATIONS_SQL = f"""
WITH {METRICS},
v AS (SELECT partition, "offset", event_ms, max(event_ms) OVER (PARTITION BY partition ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS running_max FROM metrics WHERE valid)
SELECT partition, "offset", event_ms, running_max, running_max - event_ms AS behind_ms
FROM v WHERE event_ms < running_max
"""


def metrics_to_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search documents for every valid metric: index and type named after the
    metric, a stable id from partition and offset, and the value text as body."""
    decoded = _metrics(spark, data_dir).where("valid")
    return search_documents(decoded)


def search_documents(valid: DataFrame) -> DataFrame:
    """``(index, doc_type, doc_id, body)`` for decoded valid metrics."""
    return valid.select(
        F.col("name").alias("index"), F.col("name").alias("doc_type"),
        F.concat(F.lit("metric-"), F.col("partition").cast("string"), F.lit("-"),
                 F.col("offset").cast("string")).alias("doc_id"),
        J.utf8_text("value").alias("body"))


METRICS_TO_SEARCH_INDEX_SQL = f"""
WITH {METRICS}
SELECT name AS "index", name AS doc_type, 'metric-' || partition || '-' || "offset" AS doc_id, decode(value) AS body
FROM metrics WHERE valid
"""


def stream_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading as a cell ``info_stream:test`` keyed by its write time in
    milliseconds, partition and offset (20 bytes), so readings in one
    millisecond never overwrite each other."""
    decoded = _metrics(spark, data_dir).where(F.col("valid") & F.col("used_percent").isNotNull())
    return readings_to_cells(decoded)


def decimal_text(number: Column) -> Column:
    """A double in decimal notation, never with an exponent, with one decimal at least."""
    text = number.cast("string")
    plain = F.regexp_replace(number.cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E"), plain).otherwise(text)


def readings_to_cells(readings: DataFrame) -> DataFrame:
    ms = F.unix_millis("timestamp")
    key = F.unhex(F.concat(long_be(ms), int_be(F.col("partition")), long_be(F.col("offset"))))
    return readings.select(key.alias("row_key"), F.lit("info_stream").alias("family"),
                           F.lit("test").alias("qualifier"),
                           decimal_text(F.col("used_percent")).alias("value"), ms.alias("version"))


def rolling_metric_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and mean of used_percent per host and metric name, per reading."""
    raw = read_table(spark, data_dir, "metric_messages")
    decoded = decode_metrics(raw)
    readings = decoded.where(F.col("doc").isNotNull() & (F.length("name") > 0)
                             & F.col("host_ip").isNotNull() & F.col("used_percent").isNotNull()) \
        .select("timestamp", "partition", "offset", "host_ip", "name", "used_percent")
    scanned = running(readings, ["host_ip", "name"], arrival_order(),
                      [Running("n", "count", F.lit(1)), Running("__sum", "sum", F.col("used_percent"))],
                      range_buckets(raw, F.unix_micros("timestamp")))
    return scanned.select("partition", "offset", "host_ip", "name", "n",
                          (F.col("__sum") / F.col("n")).alias("mean_used"))


ROLLING_METRIC_MEAN_SQL = f"""
WITH {METRICS},
r AS (SELECT partition, "offset", host_ip, name,
             count(*) OVER w AS n, avg(used_percent) OVER w AS mean_used
      FROM metrics WHERE j IS NOT NULL AND name <> '' AND host_ip IS NOT NULL AND used_percent IS NOT NULL
      WINDOW w AS (PARTITION BY host_ip, name ORDER BY "timestamp", partition, "offset" ROWS UNBOUNDED PRECEDING))
SELECT * FROM r
"""


def metric_validation(decoded: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check of a metric message, null when valid."""
    doc = F.col("doc")
    fields = J.number_map(doc, "$.fields")
    tags = F.when(J.is_object(doc, "$.tags"), F.variant_get(doc, "$.tags", "map<string,variant>"))
    fields_ok = F.forall(F.map_values(fields), lambda v: J.is_number_kind(F.schema_of_variant(v)))
    tags_ok = F.forall(F.map_values(tags), lambda v: F.schema_of_variant(v) == J.STRING_KIND)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(doc.isNull(), F.lit("not_json"))
              .when(F.col("name").isNull() | (F.length("name") == 0), F.lit("bad_name"))
              .when(F.col("event_ms").isNull(), F.lit("bad_timestamp"))
              .when(J.is_present(doc, "$.fields") & (fields.isNull() | ~fields_ok), F.lit("bad_fields"))
              .when(J.is_present(doc, "$.tags") & (tags.isNull() | ~tags_ok), F.lit("bad_tags")))
    return decoded.withColumn("reason", reason)


def split_valid_metrics(decoded: DataFrame) -> dict[str, DataFrame]:
    """Main output of valid metrics and a ``rejects`` side output with the reason."""
    checked = metric_validation(decoded)
    return {"main": checked.where(F.col("reason").isNull()),
            "rejects": checked.where(F.col("reason").isNotNull())}


def metric_validation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its status (valid or rejected) and the first failing check."""
    checked = metric_validation(_metrics(spark, data_dir))
    return checked.select("partition", "offset",
                          F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
                          .alias("status"), "reason")


METRIC_VALIDATION_REJECTS_SQL = f"""
WITH {METRICS},
c AS (SELECT partition, "offset", CASE
  WHEN value IS NULL THEN 'null_value'
  WHEN j IS NULL THEN 'not_json'
  WHEN name IS NULL OR name = '' THEN 'bad_name'
  WHEN event_ms IS NULL THEN 'bad_timestamp'
  WHEN json_type(j, '$.fields') IS NOT NULL AND (json_type(j, '$.fields') <> 'OBJECT'
       OR NOT coalesce((SELECT bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) FROM json_each(j, '$.fields')), true))
    THEN 'bad_fields'
  WHEN json_type(j, '$.tags') IS NOT NULL AND (json_type(j, '$.tags') <> 'OBJECT'
       OR NOT coalesce((SELECT bool_and(type = 'VARCHAR') FROM json_each(j, '$.tags')), true))
    THEN 'bad_tags' END AS reason FROM metrics)
SELECT partition, "offset", CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason FROM c
"""


def metric_fields_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per field entry of each valid metric, with its tags."""
    decoded = _metrics(spark, data_dir).where("valid")
    fields = J.number_map(F.col("doc"), "$.fields")
    exploded = decoded.select("partition", "offset", "name", "event_ms", "host_ip", "cluster",
                              F.explode(fields).alias("field", "__v"))
    kind = F.schema_of_variant("__v")
    return exploded.select("partition", "offset", "name", "event_ms", "host_ip", "cluster", "field",
                           F.when(J.is_number_kind(kind), F.variant_get("__v", "$", "double")).alias("value"))


METRIC_FIELDS_FLATTEN_SQL = f"""
WITH {METRICS},
e AS (SELECT m.partition, m."offset", m.name, m.event_ms, m.host_ip, m.cluster, f.key AS field, f.type AS t,
             f.value AS v
      FROM metrics m, json_each(m.j, '$.fields') f WHERE m.valid AND json_type(m.j, '$.fields') = 'OBJECT')
SELECT partition, "offset", name, event_ms, host_ip, cluster, field,
       CASE WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v::DOUBLE END AS value FROM e
"""


def metric_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time statistics of used_percent per host and metric name, with
    the reading holding the maximum (earliest arrival wins ties)."""
    readings = _metrics(spark, data_dir).where(
        F.col("valid") & F.col("host_ip").isNotNull() & F.col("used_percent").isNotNull())
    window_start = F.window(millis_to_timestamp("event_ms"), "1 hour").start
    best = F.max(F.struct(F.col("used_percent").alias("u"), (-F.unix_micros("timestamp")).alias("t"),
                          (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o")))
    return (readings.groupBy("host_ip", "name", window_start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("used_percent").alias("sum_used"),
                 F.min("used_percent").alias("min_used"), F.max("used_percent").alias("max_used"),
                 best.alias("__best"))
            .select("host_ip", "name", "window_start", "readings", "sum_used", "min_used", "max_used",
                    (-F.col("__best.p")).cast("int").alias("max_partition"),
                    (-F.col("__best.o")).alias("max_offset")))


METRIC_WINDOW_STATS_SQL = f"""
WITH {METRICS},
r AS (SELECT *, to_timestamp(0) + to_microseconds((event_ms // 3600000) * 3600000000) AS window_start
      FROM metrics WHERE valid AND host_ip IS NOT NULL AND used_percent IS NOT NULL),
g AS (SELECT host_ip, name, window_start, count(*) AS readings, sum(used_percent) AS sum_used,
             min(used_percent) AS min_used, max(used_percent) AS max_used,
             arg_max({{'p': partition, 'o': "offset"}},
                     {{'u': used_percent, 't': -epoch_us("timestamp"), 'p': -partition, 'o': -"offset"}}) AS b
      FROM r GROUP BY 1, 2, 3)
SELECT host_ip, name, window_start, readings, sum_used, min_used, max_used, b.p AS max_partition, b.o AS max_offset
FROM g
"""


def cluster_hourly_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly memory usage per cluster: readings, reporting hosts, average and
    peak used_percent, and hosts above 90 percent."""
    readings = _metrics(spark, data_dir).where(
        F.col("valid") & (F.col("name") == "mem") & F.col("used_percent").isNotNull()
        & F.col("cluster").isNotNull())
    window_start = F.window(millis_to_timestamp("event_ms"), "1 hour").start
    return (readings.groupBy("cluster", window_start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("host_ip").alias("hosts"),
                 F.avg("used_percent").alias("avg_used"), F.max("used_percent").alias("max_used"),
                 F.count_distinct(F.when(F.col("used_percent") > 90, F.col("host_ip"))).alias("hot_hosts")))


CLUSTER_HOURLY_MEMORY_SQL = f"""
WITH {METRICS},
r AS (SELECT *, to_timestamp(0) + to_microseconds((event_ms // 3600000) * 3600000000) AS window_start
      FROM metrics WHERE valid AND name = 'mem' AND used_percent IS NOT NULL AND cluster IS NOT NULL)
SELECT cluster, window_start, count(*) AS readings, count(DISTINCT host_ip) AS hosts, avg(used_percent) AS avg_used,
       max(used_percent) AS max_used, count(DISTINCT CASE WHEN used_percent > 90 THEN host_ip END) AS hot_hosts
FROM r GROUP BY 1, 2
"""


def metric_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per minute of arrival (processing) time, with valid and late-valid counts."""
    decoded = _metrics(spark, data_dir)
    w = F.window("timestamp", "1 minute").start
    late = F.col("valid") & (F.col("event_ms") < F.unix_millis(w))
    return (decoded.groupBy(w.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("valid"), 1)).alias("valid"),
                 F.count(F.when(late, 1)).alias("late_valid")))


METRIC_ARRIVAL_WINDOWS_SQL = f"""
WITH {METRICS},
r AS (SELECT *, to_timestamp(0) + to_microseconds(epoch_us("timestamp") // 60000000 * 60000000) AS window_start
      FROM metrics)
SELECT window_start, count(*) AS messages, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE valid AND event_ms < epoch_ms(window_start)) AS late_valid
FROM r GROUP BY 1
"""


def metric_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median, 95th and 99th percentile of used_percent per host
    and metric name (rank error at most 0.01% of the readings)."""
    readings = _metrics(spark, data_dir).where(
        F.col("valid") & F.col("host_ip").isNotNull() & F.col("used_percent").isNotNull())
    day = floor_time(millis_to_timestamp("event_ms"), DAY_US)
    q = quantiles("used_percent", [0.5, 0.95, 0.99])
    return (readings.groupBy("host_ip", "name", day.alias("day_start"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("__q"))
            .select("host_ip", "name", "day_start", "readings", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p95"), F.col("__q")[2].alias("p99")))


def early_arrival_metric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly arrival-time message counts per metric name, with early results every 10 minutes."""
    from eventide.functions.time import HOUR_US, MINUTE_US
    from eventide.operators.panes import early_panes
    named = _metrics(spark, data_dir).where(F.col("doc").isNotNull() & (F.length("name") > 0)) \
        .withColumn("window_start", F.window("timestamp", "1 hour").start)
    return early_panes(named, ["name"], "window_start", HOUR_US, "timestamp", 10 * MINUTE_US,
                       {"messages": ("count", F.lit(1))})


EARLY_ARRIVAL_METRIC_COUNTS_SQL = f"""
WITH {METRICS},
r AS (SELECT name, "timestamp" AS t, to_timestamp(0) + to_microseconds(epoch_us("timestamp") // 3600000000 * 3600000000) AS ws
      FROM metrics WHERE j IS NOT NULL AND name <> ''),
g AS (SELECT name, ws, min(t) AS f FROM r GROUP BY 1, 2),
p AS (SELECT name, ws, unnest(generate_series(to_timestamp(0) + to_microseconds(epoch_us(f) // 600000000 * 600000000 + 600000000),
                                              ws + INTERVAL 1 HOUR, INTERVAL 10 MINUTE)) AS pane_end FROM g)
SELECT p.name, p.ws AS window_start, p.pane_end, count(r.t) AS messages
FROM p LEFT JOIN r ON r.name = p.name AND r.ws = p.ws AND r.t < p.pane_end GROUP BY 1, 2, 3
"""


def topic_start_from_timestamp(spark: SparkSession, data_dir: str,
                               start: str = "2026-03-15 00:00:00") -> DataFrame:
    """Read the metric topic from a point in time: per partition, from the first
    offset whose record timestamp reaches ``start`` (UTC)."""
    messages = read_table(spark, data_dir, "metric_messages", "partition", "offset", "timestamp")
    return start_from_timestamp(messages, start).select("partition", "offset", "timestamp")


def start_from_timestamp(messages: DataFrame, start: str) -> DataFrame:
    """Messages at or after each partition's start offset for timestamp ``start``."""
    when = datetime.datetime.fromisoformat(start).replace(tzinfo=datetime.timezone.utc)
    at = F.timestamp_micros(F.lit(int(when.timestamp()) * 1_000_000 + when.microsecond))
    starts = (messages.where(F.col("timestamp") >= at).groupBy("partition")
              .agg(F.min("offset").alias("__start")))
    # One row per topic partition: small and bounded by the partition count.
    return (messages.join(F.broadcast(starts), "partition")
            .where(F.col("offset") >= F.col("__start")).drop("__start"))


TOPIC_START_FROM_TIMESTAMP_SQL = """
WITH s AS (SELECT partition, min("offset") AS so FROM metric_messages
           WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00' GROUP BY 1)
SELECT m.partition, m."offset", m."timestamp" FROM metric_messages m JOIN s ON m.partition = s.partition
WHERE m."offset" >= s.so
"""


def metric_table_rows(decoded: DataFrame) -> DataFrame:
    """Columnar rows of valid metrics: the table the streaming job keeps current."""
    return decoded.where("valid").select(
        "partition", "offset", "name", millis_to_timestamp("event_ms").alias("event_time"),
        "host_ip", "cluster", "used_percent")


def metrics_to_parquet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch result of the streaming decode into a columnar folder table."""
    return metric_table_rows(_metrics(spark, data_dir))


METRICS_TO_PARQUET_STREAM_SQL = f"""
WITH {METRICS}
SELECT partition, "offset", name, to_timestamp(0) + to_microseconds(event_ms * 1000) AS event_time,
       host_ip, cluster, used_percent FROM metrics WHERE valid
"""


def valid_reading_rows(spark: SparkSession, data_dir: str) -> list:
    """Small helper for checks: (host_ip, name, event_ms, used_percent) of valid
    readings, collected; only for small tables."""
    readings = _metrics(spark, data_dir).where(
        F.col("valid") & F.col("host_ip").isNotNull() & F.col("used_percent").isNotNull())
    return readings.select("host_ip", "name", "event_ms", "used_percent").collect()


def host_silence_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that go quiet: a timeout whenever 5 minutes of event time pass
    without a valid reading from the host (any metric name).  One row per
    firing: host_ip, last_ts (the last reading's event time), timeout_ts."""
    from eventide.functions.time import MINUTE_US
    from eventide.operators.windows import inactivity_timeouts

    raw = read_table(spark, data_dir, "metric_messages")
    readings = decode_metrics(raw).where(F.col("valid") & F.col("host_ip").isNotNull()) \
        .select("host_ip", millis_to_timestamp("event_ms").alias("event_time"))
    # Event times track record times: size the scan buckets on the raw topic.
    buckets = range_buckets(raw, -F.unix_micros("timestamp"))
    return inactivity_timeouts(readings, ["host_ip"], "event_time", 5 * MINUTE_US, buckets).select(
        "host_ip", "last_ts", "timeout_ts")


HOST_SILENCE_TIMEOUTS_SQL = f"""
WITH {METRICS},
t AS (SELECT DISTINCT host_ip, event_ms FROM metrics WHERE valid AND host_ip IS NOT NULL),
n AS (SELECT *, lead(event_ms) OVER (PARTITION BY host_ip ORDER BY event_ms) AS nxt FROM t)
SELECT host_ip, to_timestamp(0) + to_microseconds(event_ms * 1000) AS last_ts,
       to_timestamp(0) + to_microseconds((event_ms + 300000) * 1000) AS timeout_ts
FROM n WHERE nxt IS NULL OR nxt > event_ms + 300000
"""


def metric_field_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, lowest, highest and mean value of every numeric field, per metric name and hour."""
    valid = _metrics(spark, data_dir).where("valid").where(F.col("event_ms").between(YEAR_1_MS, YEAR_9999_MS))
    fields = valid.select("name", "event_ms", F.explode(J.number_map(F.col("doc"), "$.fields")).alias("field", "__v"))
    value = F.when(J.is_number_kind(F.schema_of_variant("__v")), F.variant_get("__v", "$", "double"))
    window_start = floor_time(millis_to_timestamp("event_ms"), HOUR_US).alias("window_start")
    return fields.select("name", "field", window_start, value.alias("value")).where("value is not null").groupBy(
        "name", "field", "window_start").agg(
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))


METRIC_FIELD_HOURLY_ROLLUP_SQL = f"""
WITH {METRICS},
f AS (SELECT m.name, e.key AS field, m.event_ms, e.value::DOUBLE AS v FROM metrics m, json_each(m.j, '$.fields') e
      WHERE m.valid AND json_type(m.j, '$.fields') = 'OBJECT' AND e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND m.event_ms BETWEEN {YEAR_1_MS} AND {YEAR_9999_MS})
SELECT name, field, to_timestamp(0) + to_microseconds(CAST(floor(event_ms / 3600000) AS BIGINT) * 3600000000) AS window_start,
       count(*) AS readings, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM f GROUP BY 1, 2, 3
"""


def start_positions(messages: DataFrame, committed: DataFrame, start: str) -> DataFrame:
    """Per partition and kind of start position, the first offset to read and the messages from there on.

    ``committed`` has one ``offset`` for each ``partition`` that a reader
    committed.  Without a committed offset, or without a message at or after
    ``start`` (UTC), a reader begins after the last message.
    """
    at = F.to_timestamp(F.lit(f"{start}+00:00"))
    offsets = messages.groupBy("partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("latest"),
        F.min(F.when(F.col("timestamp") >= at, F.col("offset"))).alias("timestamp"))
    offsets = offsets.join(committed.withColumnRenamed("offset", "committed"), "partition", "left")
    kinds = ["earliest", "latest", "timestamp", "committed"]
    starts = offsets.select("partition", *[F.coalesce(kind, "latest").alias(kind) for kind in kinds])
    # Messages are counted per partition before the few start positions are unpivoted.
    counts = messages.select("partition", "offset").join(starts, "partition").groupBy("partition", *kinds).agg(
        *[F.count_if(F.col("offset") >= F.col(kind)).alias(f"from_{kind}") for kind in kinds])
    return counts.select("partition", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("start"), F.col(kind).alias("start_offset"), F.col(f"from_{kind}").alias("messages"))
        for kind in kinds]))).select("start", "partition", "start_offset", "messages")


def topic_start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start positions of the metric topic on 15 March 2026, for a reader that
    committed the even partitions up to 20 March."""
    messages = read_table(spark, data_dir, "metric_messages", "partition", "offset", "timestamp")
    read = (F.col("partition") % 2 == 0) & (F.col("timestamp") < F.to_timestamp(F.lit("2026-03-20 00:00:00+00:00")))
    committed = messages.where(read).groupBy("partition").agg((F.max("offset") + 1).alias("offset"))
    return start_positions(messages, committed, "2026-03-15 00:00:00")


TOPIC_START_POSITIONS_SQL = """
WITH o AS (SELECT partition, min("offset") AS earliest, max("offset") + 1 AS latest,
                  min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00') AS since,
                  max("offset") FILTER (WHERE "timestamp" < TIMESTAMPTZ '2026-03-20 00:00:00+00' AND partition % 2 = 0) + 1 AS done
           FROM metric_messages GROUP BY 1),
s AS (SELECT 'earliest' AS start, partition, earliest AS start_offset FROM o
      UNION ALL SELECT 'latest', partition, latest FROM o
      UNION ALL SELECT 'timestamp', partition, coalesce(since, latest) FROM o
      UNION ALL SELECT 'committed', partition, coalesce(done, latest) FROM o)
SELECT s.start, s.partition, s.start_offset, count(m.partition) AS messages
FROM s LEFT JOIN metric_messages m ON m.partition = s.partition AND m."offset" >= s.start_offset GROUP BY 1, 2, 3
"""


def replayed_documents(first: DataFrame, second: DataFrame) -> DataFrame:
    """The search documents left after a topic was delivered twice, and in how many deliveries each was."""
    sent = decode_metrics(first.withColumn("delivery", F.lit(1)).unionByName(second.withColumn("delivery", F.lit(2))))
    last = F.max(F.struct("delivery", "name", J.utf8_text("value").alias("body"))).alias("last")
    kept = sent.where("valid").groupBy("partition", "offset").agg(last, F.min("delivery").alias("since"))
    return kept.select(
        F.col("last.name").alias("index"), F.col("last.name").alias("doc_type"),
        F.concat_ws("-", F.lit("metric"), "partition", "offset").alias("doc_id"), F.col("last.body").alias("body"),
        (F.col("last.delivery") - F.col("since") + 1).alias("deliveries"))


def search_index_after_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index after the metric topic and its second delivery."""
    return replayed_documents(*[read_table(spark, data_dir, name) for name in ("metric_messages", "metric_redelivery")])


SEARCH_INDEX_AFTER_REPLAY_SQL = f"""
WITH t AS (SELECT 1 AS delivery, partition, "offset", value FROM metric_messages
           UNION ALL SELECT 2, partition, "offset", value FROM metric_redelivery),
d AS ({topic_json('t')}),
v AS (SELECT *, {jstr('$.name')} AS name FROM d WHERE {jstr('$.name')} <> '' AND {jint('$.timestamp')} IS NOT NULL)
SELECT arg_max(name, delivery) AS index, arg_max(name, delivery) AS doc_type,
       'metric-' || partition || '-' || "offset" AS doc_id, arg_max(j, delivery) AS body,
       count(DISTINCT delivery)::INTEGER AS deliveries
FROM v GROUP BY partition, "offset"
"""
