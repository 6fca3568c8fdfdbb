"""Jobs over the product topic: prices, keyed state, folds and custom triggers.

A valid price message is a JSON object whose ``id`` and ``price`` are JSON
integers.  Arrival order is record timestamp, then partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.functions.time import DAY_US, floor_time
from eventide.operators.carried import delta_trigger, halving_fold
from eventide.operators.panes import keep_near_last, triggered_panes
from eventide.operators.scan import Buckets, Running, range_buckets, running
from eventide.plans.sqlparts import DAY, PRODUCTS, bucket, jint, jstr, topic_json
from eventide.sources.tables import read_table
from eventide.sources.topics import ARRIVAL, arrival_key, arrival_order, decode_prices, with_doc, with_fields


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_prices(_raw(spark, data_dir))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_messages")


def _arrival_bucket(spark: SparkSession, data_dir: str):
    """Scan buckets by arrival time, sized from the raw topic (no decoding needed)."""
    return range_buckets(_raw(spark, data_dir), F.unix_micros("timestamp"))


def latest_prices(valid: DataFrame) -> DataFrame:
    """Last accepted price per product id in arrival order, as hash entries."""
    last = valid.groupBy("id").agg(F.max(F.struct(arrival_key().alias("k"), F.col("price"))).alias("l"))
    return last.select(F.lit("redis-sink").alias("hash"), F.col("id").cast("string").alias("field"),
                       F.col("l.price").cast("string").alias("value"))


def prices_to_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key-value hash ``redis-sink``: product id to its latest accepted price."""
    return latest_prices(_prices(spark, data_dir).where("valid_price"))


PRICES_TO_HASH_SQL = f"""
WITH {PRODUCTS}
SELECT 'redis-sink' AS hash, id::VARCHAR AS field, arg_max(price, ("timestamp", partition, "offset"))::VARCHAR AS value
FROM products WHERE id IS NOT NULL AND price IS NOT NULL GROUP BY id
"""


def rolling_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every valid price message, the lowest and highest price so far for its product."""
    valid = _prices(spark, data_dir).where("valid_price").select("timestamp", "partition", "offset", "id", "price")
    scanned = running(valid, ["id"], arrival_order(),
                      [Running("min_price", "min", F.col("price")), Running("max_price", "max", F.col("price"))],
                      _arrival_bucket(spark, data_dir))
    return scanned.select("partition", "offset", "id", "price", "min_price", "max_price")


ROLLING_PRICE_EXTREMES_SQL = f"""
WITH {PRODUCTS}
SELECT partition, "offset", id, price, min(price) OVER w AS min_price, max(price) OVER w AS max_price
FROM products WHERE id IS NOT NULL AND price IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY "timestamp", partition, "offset" ROWS UNBOUNDED PRECEDING)
"""


def _priced(messages: DataFrame) -> DataFrame:
    """Valid price messages with the columns that price jobs need."""
    return decode_prices(messages).where("valid_price").select("timestamp", "partition", "offset", "id", "price")


def halved_prices(messages: DataFrame) -> DataFrame:
    """Each product's prices reduced in arrival order with ``(a + b) / 2``, with every intermediate result."""
    buckets = range_buckets(messages, F.unix_micros("timestamp"))
    return halving_fold(_priced(messages), "id", ARRIVAL, "price", buckets).select(
        "partition", "offset", "id", "price", "acc")


def price_halving_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halving reduce of the product topic's prices."""
    return halved_prices(_raw(spark, data_dir))


def sale_price_halving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halving reduce of the sale topic, where one product holds most messages."""
    return halved_prices(read_table(spark, data_dir, "sale_messages"))


def _halving_sql(table: str) -> str:
    return f"""
WITH RECURSIVE d AS ({topic_json(table)}),
p AS (SELECT *, {jint('$.id')} AS id, {jint('$.price')} AS price FROM d),
v AS (SELECT partition, "offset", id, price,
             row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") AS rn
      FROM p WHERE id IS NOT NULL AND price IS NOT NULL),
r AS (SELECT partition, "offset", id, price, price AS acc, rn FROM v WHERE rn = 1
      UNION ALL
      SELECT v.partition, v."offset", v.id, v.price,
             (CASE WHEN r.acc::HUGEINT + v.price >= 0 THEN (r.acc::HUGEINT + v.price) // 2
                   ELSE -((-(r.acc::HUGEINT + v.price)) // 2) END)::BIGINT, v.rn
      FROM r JOIN v ON v.id = r.id AND v.rn = r.rn + 1)
SELECT partition, "offset", id, price, acc FROM r
"""


PRICE_HALVING_REDUCE_SQL = _halving_sql("product_messages")
SALE_PRICE_HALVING_SQL = _halving_sql("sale_messages")


def price_delta_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta trigger: fire for a product whenever its price moves more than 1000
    cents from the last fired price (the first message is the first anchor)."""
    messages = _raw(spark, data_dir)
    buckets = range_buckets(messages, F.unix_micros("timestamp"))
    return delta_trigger(_priced(messages), "id", ARRIVAL, "price", buckets, 1000).select(
        "partition", "offset", "id", "price", "anchor_price")


PRICE_DELTA_TRIGGER_SQL = f"""
WITH RECURSIVE {PRODUCTS},
v AS (SELECT partition, "offset", id, price,
             row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") AS rn
      FROM products WHERE id IS NOT NULL AND price IS NOT NULL),
r AS (SELECT partition, "offset", id, price, price AS anchor, NULL::BIGINT AS before, false AS fired, rn
      FROM v WHERE rn = 1
      UNION ALL
      SELECT v.partition, v."offset", v.id, v.price,
             CASE WHEN abs(v.price - r.anchor) > 1000 THEN v.price ELSE r.anchor END,
             r.anchor, abs(v.price - r.anchor) > 1000, v.rn
      FROM r JOIN v ON v.id = r.id AND v.rn = r.rn + 1)
SELECT partition, "offset", id, price, before AS anchor_price FROM r WHERE fired
"""


def product_status_changes_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's status messages folded into a running count of status changes."""
    decoded = _prices(spark, data_dir).where(F.col("id").isNotNull() & F.col("status").isNotNull()) \
        .select("timestamp", "partition", "offset", "id", F.col("status").try_cast("int").alias("status"))
    bucket = _arrival_bucket(spark, data_dir)
    prev = running(decoded, ["id"], arrival_order(),
                   [Running("__prev", "max", F.struct(arrival_key().alias("k"), F.col("status")), inclusive=False)],
                   bucket)
    flagged = prev.withColumn("__change", (F.col("__prev.status").isNotNull()
                                           & (F.col("__prev.status") != F.col("status"))).cast("long"))
    counted = running(flagged, ["id"], arrival_order(), [Running("changes", "sum", F.col("__change"))], bucket)
    return counted.select("partition", "offset", "id", "status", "changes")


PRODUCT_STATUS_CHANGES_FOLD_SQL = f"""
WITH {PRODUCTS},
s AS (SELECT partition, "offset", id, status::INTEGER AS status, "timestamp",
             lag(status) OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") AS prev
      FROM products WHERE id IS NOT NULL AND status IS NOT NULL)
SELECT partition, "offset", id, status,
       sum(CASE WHEN prev IS NOT NULL AND prev <> status THEN 1 ELSE 0 END)
         OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset" ROWS UNBOUNDED PRECEDING)::BIGINT AS changes
FROM s
"""


def product_state(valid: DataFrame) -> DataFrame:
    """Keyed state per product: message count, largest price (reducing state) and
    the last message's price and position (value state)."""
    last = F.max(F.struct(arrival_key().alias("k"), "price", "partition", "offset")).alias("l")
    return (valid.groupBy("id")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("price").alias("max_price"), last)
            .select("id", "messages", "max_price", F.col("l.price").alias("last_price"),
                    F.col("l.partition").alias("last_partition"), F.col("l.offset").alias("last_offset")))


def product_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product keyed state over the whole topic, as a queryable table."""
    return product_state(_prices(spark, data_dir).where("valid_price"))


PRODUCT_STATE_TABLE_SQL = f"""
WITH {PRODUCTS}
SELECT id, count(*) AS messages, max(price) AS max_price,
       arg_max(price, ("timestamp", partition, "offset")) AS last_price,
       arg_max(partition, ("timestamp", partition, "offset")) AS last_partition,
       arg_max("offset", ("timestamp", partition, "offset")) AS last_offset
FROM products WHERE id IS NOT NULL AND price IS NOT NULL GROUP BY id
"""


def delta_evictor_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta evictor: per product and arrival day, average only prices within 1000
    cents of the day's last price."""
    valid = _prices(spark, data_dir).where("valid_price") \
        .withColumn("window_start", floor_time(F.col("timestamp"), DAY_US))
    kept = keep_near_last(valid, ["id", "window_start"], arrival_key(), "price", 1000)
    return (kept.groupBy("id", "window_start")
            .agg(F.count(F.lit(1)).alias("kept"), F.first("last_value").alias("last_price"),
                 F.avg("price").alias("avg_kept_price")))


DELTA_EVICTOR_WINDOW_SQL = f"""
WITH {PRODUCTS},
v AS (SELECT *, {bucket('"timestamp"', DAY)} AS window_start FROM products WHERE id IS NOT NULL AND price IS NOT NULL),
l AS (SELECT *, last_value(price) OVER (PARTITION BY id, window_start ORDER BY "timestamp", partition, "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_price FROM v)
SELECT id, window_start, count(*) AS kept, any_value(last_price) AS last_price, avg(price) AS avg_kept_price
FROM l WHERE abs(price - last_price) < 1000 GROUP BY 1, 2
"""


def catalog_changes(decoded: DataFrame) -> DataFrame:
    """The last valid event per product id among ``decoded`` messages, with its
    arrival key ``k`` (kept so later changes can be merged by arrival order)."""
    doc = F.col("doc")
    fields = decoded.where(F.col("id").isNotNull()).select(
        "id", arrival_key().alias("k"), "partition", "offset",
        J.get_string(doc, "$.name").alias("name"), J.get_string(doc, "$.code").alias("code"),
        J.get_int(doc, "$.shopId").alias("shop_id"), J.get_string(doc, "$.brandName").alias("brand_name"),
        F.col("status").try_cast("int").alias("status"), F.col("price"),
        F.when(J.is_array(doc, "$.tags"), J.string_elements(doc, "$.tags")).alias("tags"))
    return merge_catalog(fields)


def merge_catalog(events: DataFrame) -> DataFrame:
    """Keep, per id, the event with the largest arrival key ``k`` (upsert by id).
    Deleted products stay as tombstones so an older replayed event cannot
    bring them back."""
    payload = [c for c in events.columns if c not in ("id", "k")]
    last = events.groupBy("id").agg(F.max(F.struct("k", *payload)).alias("l"))
    return last.select("id", "l.k", *[F.col(f"l.{c}").alias(c) for c in payload])


def catalog_view(state: DataFrame) -> DataFrame:
    """The visible catalog: tombstones (status -3) removed."""
    return state.where(F.coalesce(F.col("status") != -3, F.lit(True))).select(
        "id", "name", "code", "shop_id", "brand_name", "status", "price", "tags",
        F.col("partition").alias("last_partition"), F.col("offset").alias("last_offset"))


def catalog_rows(decoded: DataFrame) -> DataFrame:
    """Current catalog from product events: the last valid message per id decides;
    a status of -3 deletes the product."""
    return catalog_view(catalog_changes(decoded))


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog after upserting every event by id and deleting status -3."""
    return catalog_rows(_prices(spark, data_dir))


PRODUCT_CATALOG_UPSERT_SQL = f"""
WITH {PRODUCTS},
l AS (SELECT id, arg_max({{'name': {jstr('$.name')}, 'code': {jstr('$.code')}, 'shop_id': {jint('$.shopId')},
                           'brand_name': {jstr('$.brandName')}, 'status': status::INTEGER, 'price': price,
                           'tags': CASE WHEN json_type(j, '$.tags') = 'ARRAY' THEN
                                     list_filter(json_extract_string(j, '$.tags[*]'),
                                                 lambda x, i: json_type(j, '$.tags[' || (i - 1) || ']') = 'VARCHAR') END,
                           'p': partition, 'o': "offset"}},
                          ("timestamp", partition, "offset")) AS r
      FROM products WHERE id IS NOT NULL GROUP BY id)
SELECT id, r.name, r.code, r.shop_id, r.brand_name, r.status, r.price, r.tags, r.p AS last_partition, r.o AS last_offset
FROM l WHERE r.status IS NULL OR r.status <> -3
"""


def product_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag occurrences and the number of messages carrying each tag."""
    decoded = _prices(spark, data_dir).where(J.is_array(F.col("doc"), "$.tags"))
    tags = decoded.select(J.string_elements(F.col("doc"), "$.tags").alias("tags"))
    per_message = tags.select(F.explode(F.array_distinct("tags")).alias("tag"), "tags").select(
        "tag", F.size(F.filter("tags", lambda x: x == F.col("tag"))).alias("n"))
    return per_message.groupBy("tag").agg(F.sum("n").cast("long").alias("occurrences"),
                                          F.count(F.lit(1)).alias("messages"))


PRODUCT_TAG_COUNTS_SQL = f"""
WITH {PRODUCTS},
t AS (SELECT partition, "offset", unnest(range(json_array_length(j, '$.tags')::BIGINT)) AS i, j FROM products
      WHERE json_type(j, '$.tags') = 'ARRAY'),
s AS (SELECT partition, "offset", json_extract_string(j, '$.tags[' || i || ']') AS tag FROM t
      WHERE json_type(j, '$.tags[' || i || ']') = 'VARCHAR')
SELECT tag, count(*) AS occurrences, count(DISTINCT (partition, "offset")) AS messages FROM s GROUP BY tag
"""


def price_history(valid: DataFrame, buckets: Buckets) -> DataFrame:
    """Per product, the periods in which its price stood still, with the time each was valid.

    ``valid`` holds price messages; a price that returns later opens a new
    period.  The last period of a product has no end.
    """
    last = F.struct(arrival_key().alias("k"), "price")
    before = running(valid, ["id"], arrival_order(), [Running("__last", "max", last, inclusive=False)], buckets)
    opens = F.coalesce(F.col("__last.price") != F.col("price"), F.lit(False)).cast("long")
    numbered = running(before.withColumn("__opens", opens), ["id"], arrival_order(),
                       [Running("period", "sum", F.col("__opens"))], buckets)
    periods = numbered.groupBy("id", "period").agg(
        F.any_value("price").alias("price"), F.min("timestamp").alias("valid_from"), F.count(F.lit(1)).alias("messages"))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("period"))
    return periods.select("id", "period", "price", "valid_from", following.alias("valid_to"), "messages")


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price history of every product of the product topic."""
    messages = _raw(spark, data_dir)
    return price_history(_priced(messages), range_buckets(messages, F.unix_micros("timestamp")))


PRODUCT_PRICE_HISTORY_SQL = f"""
WITH {PRODUCTS},
v AS (SELECT *, lag(price) OVER w AS before FROM products WHERE id IS NOT NULL AND price IS NOT NULL
      WINDOW w AS (PARTITION BY id ORDER BY "timestamp", partition, "offset")),
n AS (SELECT *, sum(CASE WHEN before <> price THEN 1 ELSE 0 END)
               OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset" ROWS UNBOUNDED PRECEDING)::BIGINT AS period
      FROM v),
g AS (SELECT id, period, min(price) AS price, min("timestamp") AS valid_from, count(*) AS messages FROM n GROUP BY 1, 2)
SELECT id, period, price, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY period) AS valid_to, messages
FROM g
"""


def listing_reports(messages: DataFrame) -> DataFrame:
    """Price range of each product over its listing, reported when its status says so.

    Delisting (-1) reports the messages since the listing began and keeps them,
    freezing (-2) discards them unreported, and deletion (-3) does both.
    """
    valid = decode_prices(messages).where("valid_price and status is not null").select(
        "timestamp", "partition", "offset", "id", "price", "status")
    status, price = F.col("status"), F.col("price")
    panes = triggered_panes(
        valid, ["id"], arrival_order(), status.isin(-1, -3), status.isin(-2, -3),
        [Running("messages", "count", F.lit(1)), Running("first", "min", F.struct(arrival_key().alias("k"), "price")),
         Running("min_price", "min", price), Running("max_price", "max", price)],
        range_buckets(messages, F.unix_micros("timestamp")))
    return panes.select("partition", "offset", "id", status.cast("int").alias("status"), "messages",
                        F.col("first.price").alias("first_price"), "min_price", "max_price")


def product_listing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing reports of the product topic."""
    return listing_reports(_raw(spark, data_dir))


PRODUCT_LISTING_REPORTS_SQL = f"""
WITH {PRODUCTS},
v AS (SELECT *, row_number() OVER (ORDER BY "timestamp", partition, "offset") AS n FROM products
      WHERE id IS NOT NULL AND price IS NOT NULL AND status IS NOT NULL),
r AS (SELECT f.n, f.partition, f."offset", f.id, f.status,
             (SELECT coalesce(max(p.n), 0) FROM v p WHERE p.id = f.id AND p.n < f.n AND p.status IN (-2, -3)) AS since
      FROM v f WHERE f.status IN (-1, -3))
SELECT r.partition, r."offset", r.id, r.status::INTEGER AS status, count(*) AS messages,
       arg_min(v.price, v.n) AS first_price, min(v.price) AS min_price, max(v.price) AS max_price
FROM r JOIN v ON v.id = r.id AND v.n > r.since AND v.n <= r.n GROUP BY 1, 2, 3, 4
"""


def cell_writes(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The last write to each cell and the last deletion of each product, and the messages that name no product.

    A message writes a cell for each field, but ``id``, that is a string or an
    integer; status -3 deletes what the product's earlier messages wrote.
    """
    doc = F.col("doc")
    decoded = with_fields(with_doc(messages), [
        J.get_int(doc, "$.id").alias("id"), J.get_int(doc, "$.status").alias("status"),
        F.variant_get(doc, "$", "map<string,variant>").alias("fields")])
    rejects = decoded.where("id is null")
    decoded = decoded.where("id is not null")
    deletes = F.coalesce(F.col("status") == -3, F.lit(False))
    text = F.when(F.col("value").cast("string").rlike("[0-9]{19}"), F.col("value").cast("string")).alias("text")
    written = decoded.select("id", arrival_key().alias("at"), text, F.explode(
        F.when(deletes, F.create_map(F.lit(""), F.lit(None).cast("variant"))).otherwise(F.col("fields"))
    ).alias("qualifier", "__v"), deletes.alias("deletes"))
    kind = F.schema_of_variant("__v")
    large = F.when(J.is_number_kind(kind) & (kind != J.INTEGER_KIND), J.large_integer(F.col("text"), F.col("qualifier")))
    cells = written.withColumn("large", large).where(F.col("deletes") | ((F.col("qualifier") != "id") & (
        kind.isin(J.STRING_KIND, J.INTEGER_KIND) | F.col("large").isNotNull())))
    # The latest write of each field, and of each product the latest deletion.
    writes = cells.select("id", "deletes", "qualifier", F.struct(
        "at", F.coalesce("large", F.variant_get("__v", "$", "string")).alias("value")).alias("last"))
    return _last_writes(writes), rejects


def _last_writes(writes: DataFrame) -> DataFrame:
    return writes.groupBy("id", "deletes", "qualifier").agg(F.max("last").alias("last"))


def cells_left(writes: DataFrame) -> DataFrame:
    """The cells that remain after ``writes``, which may come from several batches in any order."""
    latest = _last_writes(writes)
    deleted = F.max(F.when(F.col("deletes"), F.col("last.at"))).over(Window.partitionBy("id"))
    left = latest.withColumn("deleted", deleted).where(
        ~F.col("deletes") & (F.col("deleted").isNull() | (F.col("last.at") > F.col("deleted"))))
    return left.select(F.col("id").cast("string").alias("row_key"), F.lit("info").alias("family"), "qualifier",
                       F.col("last.value").alias("value"), F.floor(F.col("last.at.t") / 1000).alias("version"))


def products_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide-column product table after the whole product topic."""
    return cells_left(cell_writes(_raw(spark, data_dir))[0])


PRODUCTS_TO_CELLS_SQL = f"""
WITH {PRODUCTS},
v AS (SELECT *, row_number() OVER (ORDER BY "timestamp", partition, "offset") AS n FROM products WHERE id IS NOT NULL),
d AS (SELECT id, max(n) AS deleted FROM v WHERE status = -3 GROUP BY 1),
c AS (SELECT v.id, v.n, v."timestamp", f.key AS qualifier, f.value ->> '$' AS value
      FROM v LEFT JOIN d ON v.id = d.id, json_each(v.j) f
      WHERE f.key <> 'id' AND f.type IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND (deleted IS NULL OR v.n > deleted))
SELECT id::VARCHAR AS row_key, 'info' AS family, qualifier, value, epoch_ms("timestamp") AS version
FROM c QUALIFY row_number() OVER (PARTITION BY id, qualifier ORDER BY n DESC) = 1
"""
