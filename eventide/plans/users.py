"""Jobs between the user topic and the relational user table.

The table is read in full (in parallel ranges of ``id`` from a database, see
``eventide.sources.jdbc``); messages are decoded and checked, and new users are
inserted exactly once however often the topic is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.functions.time import YEAR_1_MS, YEAR_9999_MS
from eventide.plans.sqlparts import USERS
from eventide.sources.tables import read_table
from eventide.sources.topics import arrival_key, decode_users

USER_COLUMNS = ["id", "username", "age", "create_date"]


def read_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole user table as typed rows."""
    return read_table(spark, data_dir, "app_users", *USER_COLUMNS)


READ_USER_TABLE_SQL = "SELECT id, username, age, create_date FROM app_users"


def first_valid_per_id(decoded: DataFrame) -> DataFrame:
    """The earliest loadable message of each user id (arrival order)."""
    loadable = decoded.where(F.col("reason").isNull())
    first = loadable.groupBy("id").agg(
        F.min(F.struct(arrival_key().alias("k"), "username", "age", "create_date")).alias("f"))
    return first.select("id", "f.username", "f.age", "f.create_date")


def load_users(table: DataFrame, decoded: DataFrame) -> dict[str, DataFrame]:
    """What loading decoded user messages into ``table`` does.

    ``inserts`` are the first loadable message of each id not already in the
    table; ``table`` is the resulting table; ``rejects`` are the messages that
    fail a check, with the reason.  Replaying the same messages inserts nothing
    new, because ids already present are skipped.
    """
    inserts = first_valid_per_id(decoded).join(table.select("id"), "id", "left_anti")
    return {"inserts": inserts.select(*USER_COLUMNS),
            "table": table.select(*USER_COLUMNS).unionByName(inserts.select(*USER_COLUMNS)),
            "rejects": decoded.where(F.col("reason").isNotNull())}


def users_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table after inserting every new user decoded from the user topic."""
    table = read_table(spark, data_dir, "app_users", *USER_COLUMNS)
    decoded = decode_users(read_table(spark, data_dir, "user_messages"))
    return load_users(table, decoded)["table"]


USERS_TOPIC_TO_TABLE_SQL = f"""
WITH {USERS},
f AS (SELECT id, arg_min({{'u': username, 'a': age_l::INTEGER, 'd': (DATE '1970-01-01' + (create_ms // 86400000)::INTEGER)}},
                         ("timestamp", partition, "offset")) AS r
      FROM users WHERE reason IS NULL GROUP BY id)
SELECT id, username, age, create_date FROM app_users
UNION ALL
SELECT f.id, f.r.u, f.r.a, f.r.d FROM f WHERE f.id NOT IN (SELECT id FROM app_users)
"""


def user_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user message classified by what loading it does: inserted, existing,
    duplicate or rejected (with the reason)."""
    table = read_table(spark, data_dir, "app_users", "id")
    decoded = decode_users(read_table(spark, data_dir, "user_messages"))
    first = (decoded.where(F.col("reason").isNull()).groupBy("id")
             .agg(F.min(arrival_key()).alias("__first")))
    existing = table.select("id", F.lit(True).alias("__exists"))
    joined = decoded.join(first, "id", "left").join(existing, "id", "left")
    outcome = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
               .when(F.col("__exists"), F.lit("existing"))
               .when(arrival_key() == F.col("__first"), F.lit("inserted"))
               .otherwise(F.lit("duplicate")))
    return joined.select("partition", "offset", "id", outcome.alias("outcome"), "reason")


USER_LOAD_AUDIT_SQL = f"""
WITH {USERS},
f AS (SELECT id, min(("timestamp", partition, "offset")) AS k FROM users WHERE reason IS NULL GROUP BY id)
SELECT u.partition, u."offset", u.id,
       CASE WHEN u.reason IS NOT NULL THEN 'rejected'
            WHEN u.id IN (SELECT id FROM app_users) THEN 'existing'
            WHEN (u."timestamp", u.partition, u."offset") = f.k THEN 'inserted'
            ELSE 'duplicate' END AS outcome, u.reason
FROM users u LEFT JOIN f ON u.id = f.id
"""


def reconcile(table: DataFrame, decoded: DataFrame) -> DataFrame:
    """Each user of the table or the topic, with what differs between the row and the last valid message.

    ``missing`` users are in the topic only, ``unsent`` ones in the table only.
    A message whose creation date no calendar of the years 1 to 9999 holds is
    not valid.
    """
    created = J.kind(F.col("doc"), "$.createDate")
    dated = created.isNull() | (created == J.NULL_KIND) | F.coalesce(
        J.get_int(F.col("doc"), "$.createDate").between(YEAR_1_MS, YEAR_9999_MS), F.lit(False))
    names = USER_COLUMNS[1:]
    sent = decoded.where(F.col("reason").isNull() & dated).groupBy("id").agg(
        F.max(F.struct(arrival_key().alias("k"), *names)).alias("sent"))
    both = table.select("id", F.struct(*names).alias("stored")).join(sent, "id", "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"stored.{name}").eqNullSafe(F.col(f"sent.{name}")), F.lit(name)) for name in names]))
    known = F.col("stored").isNotNull() & F.col("sent").isNotNull()
    changed = F.when(known, differing).otherwise(F.array().cast("array<string>"))
    state = (F.when(F.col("stored").isNull(), "missing").when(F.col("sent").isNull(), "unsent")
             .when(F.size(changed) > 0, "changed").otherwise("same"))
    return both.select("id", state.alias("state"), changed.alias("changed"),
                       F.col("sent.k.p").alias("partition"), F.col("sent.k.o").alias("offset"))


def user_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table compared with the latest state in the user topic."""
    return reconcile(read_table(spark, data_dir, "app_users", *USER_COLUMNS),
                     decode_users(read_table(spark, data_dir, "user_messages")))


USER_TABLE_RECONCILIATION_SQL = f"""
WITH {USERS},
v AS (SELECT *, DATE '1970-01-01' + floor(create_ms / 86400000)::INTEGER AS created FROM users
      WHERE reason IS NULL AND (create_ms IS NULL OR create_ms BETWEEN {YEAR_1_MS} AND {YEAR_9999_MS})),
m AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1),
b AS (SELECT coalesce(t.id, m.id) AS id, t.id IS NULL AS missing, m.id IS NULL AS unsent, m.partition, m."offset",
             list_filter([CASE WHEN t.username IS DISTINCT FROM m.username THEN 'username' END,
                          CASE WHEN t.age IS DISTINCT FROM m.age_l THEN 'age' END,
                          CASE WHEN t.create_date IS DISTINCT FROM m.created THEN 'create_date' END],
                         lambda c: c IS NOT NULL) AS differing
      FROM app_users t FULL JOIN m ON t.id = m.id)
SELECT id, CASE WHEN missing THEN 'missing' WHEN unsent THEN 'unsent' WHEN len(differing) > 0 THEN 'changed'
                ELSE 'same' END AS state,
       CASE WHEN missing OR unsent THEN [] ELSE differing END AS changed, partition, "offset"
FROM b
"""


def users_to_topic_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user row as a compact JSON message (fields id, username, age,
    createDate in epoch ms at 00:00 UTC; null fields omitted), keyed null."""
    table = read_table(spark, data_dir, "app_users", *USER_COLUMNS)
    return user_messages(table).select("id", "value")


def user_messages(table: DataFrame) -> DataFrame:
    """Topic records for user rows: ``key`` null, ``value`` the JSON text, and the id."""
    create_ms = F.unix_date(F.col("create_date")).cast("long") * 86_400_000  # 00:00 UTC
    value = F.to_json(F.struct("id", "username", "age", create_ms.alias("createDate")))
    return table.select("id", F.lit(None).cast("binary").alias("key"), value.alias("value"))


USERS_TO_TOPIC_JSON_SQL = """
SELECT id, CASE WHEN create_date IS NULL THEN json_object('id', id, 'username', username, 'age', age)
                ELSE json_object('id', id, 'username', username, 'age', age,
                                 'createDate', epoch_ms(create_date::TIMESTAMP)) END::VARCHAR AS value
FROM app_users
"""
