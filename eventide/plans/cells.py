"""Jobs over the wide-column store dump: snapshots, scans, lookups and time-keyed cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.binary import bytes_to_long_be
from eventide.functions.json import utf8_text
from eventide.functions.time import HOUR_US, floor_time, millis_to_timestamp
from eventide.sources.cells import latest_cells, lookup_rows, scan_column, text_prefix
from eventide.sources.tables import read_table


#: Decimal numbers; casts also accept NaN, Infinity and Java's type suffixes.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def wide_cells_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of the store: the current value of every cell and its version count."""
    cells = read_table(spark, data_dir, "wide_cells")
    return latest_cells(cells, count_versions=True)


WIDE_CELLS_LATEST_SQL = """
SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version,
       count(*) AS versions
FROM wide_cells GROUP BY 1, 2, 3
"""


def scan_cells_prefix(spark: SparkSession, data_dir: str, table_name: str = "store") -> DataFrame:
    """Rows of column ``info:bar`` whose current value starts with the table name."""
    cells = read_table(spark, data_dir, "wide_cells")
    current = scan_column(cells, "info", "bar").select(utf8_text("row_key").alias("row_key"),
                                                       utf8_text("value").alias("value"))
    return current.where(text_prefix(F.col("value"), table_name))


def user_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current profile cells (email, city, tier) looked up by user name."""
    users = read_table(spark, data_dir, "app_users", "id", "username") \
        .withColumn("__key", F.encode("username", "UTF-8"))
    cells = read_table(spark, data_dir, "wide_cells")
    found = lookup_rows(cells, users, "__key", "profile", ["email", "city", "tier"])
    return found.select("id", "username", "email", "city", "tier")


def stream_cells_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells keyed by 8-byte epoch milliseconds decoded into a time series, totalled per hour."""
    cells = read_table(spark, data_dir, "wide_cells").where(
        (F.col("family") == "info_stream") & (F.col("qualifier") == "test") & (F.octet_length("row_key") == 8))
    text = F.trim(utf8_text("value"))
    series = cells.select(millis_to_timestamp(bytes_to_long_be(F.col("row_key"))).alias("write_time"),
                          F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")).alias("x"))
    return (series.groupBy(floor_time(F.col("write_time"), HOUR_US).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("cells"), F.count("x").alias("numeric"),
                 F.sum("x").alias("sum_value"), F.max("x").alias("max_value")))


STREAM_CELLS_DECODE_SQL = """
WITH c AS (SELECT ('0x' || hex(row_key))::BIGINT AS ms, TRY_CAST(decode(value) AS DOUBLE) AS x FROM wide_cells
           WHERE family = 'info_stream' AND qualifier = 'test' AND octet_length(row_key) = 8)
SELECT to_timestamp(0) + to_microseconds(ms // 3600000 * 3600000000) AS hour_start, count(*) AS cells,
       count(x) AS numeric, sum(x) AS sum_value, max(x) AS max_value
FROM c GROUP BY 1
"""
