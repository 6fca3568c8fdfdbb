"""Jobs joining metrics with each other, with alert rules, and across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import millis_to_timestamp
from eventide.functions import json as J
from eventide.operators.eventtime import merged_partition_watermark
from eventide.operators.joins import asof_rules, join_small, window_join
from eventide.operators.scan import Buckets, Running, range_buckets, running
from eventide.plans.sqlparts import METRICS
from eventide.sources.tables import read_table
from eventide.sources.topics import decode_metrics


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_metrics(read_table(spark, data_dir, "metric_messages")).where("valid")


def cpu_mem_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of cpu and mem readings of the same host in the same 1-minute event-time window."""
    valid = _valid(spark, data_dir).where(F.col("host_ip").isNotNull())
    return cpu_mem_pairs(valid)


def cpu_mem_pairs(valid: DataFrame, event_time: str | None = None) -> DataFrame:
    """The window join itself; runs on two streaming sides as well, where
    ``event_time`` names the watermarked time column so join state expires."""
    time = F.col(event_time) if event_time else millis_to_timestamp("event_ms")
    window_start = F.window(time, "1 minute").start.alias("window_start")
    cpu = valid.where(F.col("name") == "cpu").select(
        "host_ip", window_start, F.col("partition").alias("cpu_partition"),
        F.col("offset").alias("cpu_offset"), F.col("used_percent").alias("cpu_used"))
    mem = valid.where(F.col("name") == "mem").select(
        "host_ip", window_start, F.col("partition").alias("mem_partition"),
        F.col("offset").alias("mem_offset"), F.col("used_percent").alias("mem_used"))
    return window_join(cpu, mem, ["host_ip"]).select(
        "host_ip", "window_start", "cpu_partition", "cpu_offset", "mem_partition", "mem_offset",
        "cpu_used", "mem_used")


CPU_MEM_WINDOW_JOIN_SQL = f"""
WITH {METRICS},
v AS (SELECT *, to_timestamp(0) + to_microseconds((event_ms // 60000) * 60000000) AS window_start
      FROM metrics WHERE valid AND host_ip IS NOT NULL)
SELECT c.host_ip, c.window_start, c.partition AS cpu_partition, c."offset" AS cpu_offset,
       m.partition AS mem_partition, m."offset" AS mem_offset, c.used_percent AS cpu_used, m.used_percent AS mem_used
FROM v c JOIN v m ON c.host_ip = m.host_ip AND c.window_start = m.window_start
WHERE c.name = 'cpu' AND m.name = 'mem'
"""


def current_rules(rules: DataFrame) -> DataFrame:
    """Final state of the rule stream: per (metric_name, field) the row with the
    largest rule_id; a null threshold removes the rule."""
    latest = rules.groupBy("metric_name", "field").agg(
        F.max(F.struct("rule_id", "threshold", "severity")).alias("r"))
    return latest.where(F.col("r.threshold").isNotNull()).select(
        "metric_name", "field", "r.rule_id", "r.threshold", "r.severity")


def metric_rule_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid metric enriched with the current used_percent rule for its name."""
    valid = _valid(spark, data_dir)
    rules = read_table(spark, data_dir, "metric_rules")
    return enrich_with_rules(valid, current_rules(rules))


def enrich_with_rules(valid: DataFrame, rule_set: DataFrame) -> DataFrame:
    """Look up the used_percent rule of each metric in a small rule set sent to every task."""
    used = rule_set.where(F.col("field") == "used_percent").select(
        F.col("metric_name").alias("name"), "threshold", "severity")
    joined = join_small(valid.select("partition", "offset", "name", "host_ip", "used_percent"), used,
                        "name", "left")
    return joined.select("partition", "offset", "name", "host_ip", "used_percent", "threshold", "severity",
                         (F.col("used_percent") > F.col("threshold")).alias("breach"))


METRIC_RULE_BROADCAST_SQL = f"""
WITH {METRICS},
r AS (SELECT metric_name, field, arg_max(threshold, rule_id) AS threshold, arg_max(severity, rule_id) AS severity,
             max(rule_id) AS rid FROM metric_rules GROUP BY 1, 2),
u AS (SELECT metric_name, threshold, severity FROM r WHERE field = 'used_percent' AND threshold IS NOT NULL)
SELECT m.partition, m."offset", m.name, m.host_ip, m.used_percent, u.threshold, u.severity,
       m.used_percent > u.threshold AS breach
FROM metrics m LEFT JOIN u ON m.name = u.metric_name WHERE m.valid
"""


def _with_rule(readings: DataFrame, rules: DataFrame, keys: list[str], payload: list[str], raw: DataFrame) -> DataFrame:
    """Readings with the ``rule`` in force at their ``event_ms``."""
    # A rule applies from the first whole millisecond on.  Event times track record
    # times, so these size the scan buckets without decoding the messages once more.
    since = F.ceil(F.unix_micros("ts") / 1000)
    return asof_rules(readings, rules, keys, F.col("event_ms"), since, payload, ["ts", "rule_id"],
                      buckets=range_buckets(raw, F.unix_millis("timestamp")))


def rule_governed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for readings above the rule in force at their event time, with rules
    changing over time (an as-of lookup into the rule stream)."""
    raw = read_table(spark, data_dir, "metric_messages")
    valid = decode_metrics(raw).where("valid")
    fields = valid.select("partition", "offset", "name", "event_ms", "host_ip",
                          F.explode(J.number_map(F.col("doc"), "$.fields")).alias("field", "__v"))
    readings = fields.select(
        "partition", "offset", "name", "event_ms", "host_ip", "field",
        F.when(J.is_number_kind(F.schema_of_variant("__v")), F.variant_get("__v", "$", "double")).alias("value")) \
        .where(F.col("value").isNotNull())
    rules = read_table(spark, data_dir, "metric_rules").withColumnRenamed("metric_name", "name")
    matched = _with_rule(readings, rules, ["name", "field"], ["threshold", "severity"], raw)
    return (matched.where(F.col("value") > F.col("rule.threshold"))
            .select("partition", "offset", "name", "event_ms", "host_ip", "field", "value",
                    F.col("rule.threshold").alias("threshold"), F.col("rule.rule_id").alias("rule_id"),
                    F.col("rule.severity").alias("severity")))


RULE_GOVERNED_ALERTS_SQL = f"""
WITH {METRICS},
f AS (SELECT m.partition, m."offset", m.name, m.event_ms, m.host_ip, e.key AS field, e.value::DOUBLE AS value
      FROM metrics m, json_each(m.j, '$.fields') e
      WHERE m.valid AND json_type(m.j, '$.fields') = 'OBJECT' AND e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
k AS (SELECT f.partition, f."offset", f.field,
             arg_max({{'t': r.threshold, 'id': r.rule_id, 's': r.severity}}, {{'ts': r.ts, 'id': r.rule_id}}) AS rr
      FROM f JOIN metric_rules r ON r.metric_name = f.name AND r.field = f.field AND epoch_us(r.ts) <= f.event_ms * 1000
      GROUP BY 1, 2, 3)
SELECT f.partition, f."offset", f.name, f.event_ms, f.host_ip, f.field, f.value, k.rr.t AS threshold,
       k.rr.id AS rule_id, k.rr.s AS severity
FROM f JOIN k ON f.partition = k.partition AND f."offset" = k."offset" AND f.field = k.field
WHERE f.value > k.rr.t
"""


def partition_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic watermark (per-partition watermarks merged by minimum, 10 s delay)
    in force as each valid metric message arrives."""
    messages = read_table(spark, data_dir, "metric_messages")
    valid = decode_metrics(messages).where("valid").select("timestamp", "partition", "offset", "event_ms")
    return merged_partition_watermark(valid, messages.select("partition"), 10_000, sized_from=messages)


PARTITION_WATERMARK_SQL = f"""
WITH {METRICS},
v AS (SELECT partition, "offset", event_ms, row_number() OVER (ORDER BY "timestamp", partition, "offset") AS r
      FROM metrics WHERE valid),
rm AS (SELECT partition, r, max(event_ms) OVER (PARTITION BY partition ORDER BY r ROWS UNBOUNDED PRECEDING) AS m FROM v),
parts AS (SELECT DISTINCT partition AS pp FROM metric_messages),
grid AS (SELECT v.partition, v."offset", v.event_ms, v.r, parts.pp FROM v JOIN parts ON true),
lk AS (SELECT g.partition, g."offset", g.event_ms, rm.m FROM grid g ASOF LEFT JOIN rm ON g.pp = rm.partition AND g.r > rm.r),
a AS (SELECT partition, "offset", event_ms, CASE WHEN count(m) = count(*) THEN min(m) - 10000 END AS wm
      FROM lk GROUP BY 1, 2, 3)
SELECT partition, "offset", event_ms, wm, coalesce(event_ms <= wm, false) AS late FROM a
"""


def incidents(readings: DataFrame, buckets: Buckets) -> DataFrame:
    """Per host and metric name, the runs of readings that all ``breach``.

    Every normal reading ends what came before it, so the number of normal
    readings so far names the run; it resolves the incident numbered one below.
    """
    series, order = ["host_ip", "name"], [F.col(c) for c in ("event_ms", "partition", "offset")]
    breach = F.col("breach")
    counted = running(readings, series, order, [Running("normal", "count", F.when(~breach, 1))], buckets)
    run = F.when(breach, F.col("normal")).otherwise(F.col("normal") - 1).alias("run")
    first = F.min(F.when(breach, F.struct("event_ms", "partition", "offset"))).alias("first")
    found = counted.groupBy(*series, run).agg(
        first, F.max(F.when(breach, F.col("event_ms"))).alias("last_ms"),
        F.max(F.when(~breach, F.col("event_ms"))).alias("resolved_ms"), F.count_if(breach).alias("readings"),
        F.max(F.when(breach, F.col("used_percent"))).alias("peak"))
    return found.where("readings > 0").select(
        "first.partition", "first.offset", "host_ip", "name", F.col("first.event_ms").alias("opened_ms"), "last_ms",
        "resolved_ms", "readings", "peak")


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of used_percent above the threshold in force at each reading."""
    raw = read_table(spark, data_dir, "metric_messages")
    readings = decode_metrics(raw).where("valid and host_ip is not null and used_percent is not null").select(
        "partition", "offset", "host_ip", "name", "event_ms", "used_percent")
    rules = read_table(spark, data_dir, "metric_rules").where("field = 'used_percent'").withColumnRenamed(
        "metric_name", "name")
    ruled = _with_rule(readings, rules, ["name"], ["threshold"], raw)
    breach = F.coalesce(F.col("used_percent") > F.col("rule.threshold"), F.lit(False))
    buckets = range_buckets(raw, F.unix_millis("timestamp"))
    return incidents(ruled.withColumn("breach", breach).drop("rule"), Buckets(
        buckets.of(F.col("event_ms")), buckets.count))


ALERT_INCIDENTS_SQL = f"""
WITH {METRICS},
r AS (SELECT partition, "offset", host_ip, name, event_ms, used_percent, coalesce(used_percent > (
        SELECT arg_max({{'t': q.threshold}}, {{'ts': q.ts, 'id': q.rule_id}}) FROM metric_rules q
        WHERE q.metric_name = m.name AND q.field = 'used_percent' AND epoch_us(q.ts) <= m.event_ms * 1000).t, false) AS breach
      FROM metrics m WHERE valid AND host_ip IS NOT NULL AND used_percent IS NOT NULL),
n AS (SELECT *, lead(event_ms) OVER w AS following, count(*) FILTER (WHERE NOT breach) OVER w AS run FROM r
      WINDOW w AS (PARTITION BY host_ip, name ORDER BY event_ms, partition, "offset"))
SELECT arg_min(partition, {{'e': event_ms, 'p': partition, 'o': "offset"}}) AS partition,
       arg_min("offset", {{'e': event_ms, 'p': partition, 'o': "offset"}}) AS "offset", host_ip, name,
       min(event_ms) AS opened_ms, max(event_ms) AS last_ms,
       arg_max({{'f': following}}, {{'e': event_ms, 'p': partition, 'o': "offset"}}).f AS resolved_ms,
       count(*) AS readings, max(used_percent) AS peak
FROM n WHERE breach GROUP BY host_ip, name, run
"""
