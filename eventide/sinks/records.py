"""Record shapes for external stores: search documents, hash entries,
wide-column cells, topic messages and printable lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_entries(df: DataFrame, hash_name: str, field: Column, value: Column, order: Column) -> DataFrame:
    """Hash entries ``(hash, field, value)`` where the last write wins: one row
    per field, the value of the row with the largest ``order``."""
    last = (df.groupBy(field.alias("field"))
            .agg(F.max(F.struct(order.alias("o"), value.alias("v"))).alias("l")))
    return last.select(F.lit(hash_name).alias("hash"), "field", F.col("l.v").alias("value"))


def cells_from_columns(df: DataFrame, row_key: Column, family: str, columns: list[str]) -> DataFrame:
    """Unpivot columns into wide-column cells ``(row_key, family, qualifier, value)``
    with the value as text."""
    stacked = df.select(row_key.alias("row_key"),
                        F.explode(F.array(*[F.struct(F.lit(c).alias("q"), F.col(c).cast("string").alias("v"))
                                            for c in columns])).alias("c"))
    return stacked.select("row_key", F.lit(family).alias("family"), F.col("c.q").alias("qualifier"),
                          F.col("c.v").alias("value"))


def topic_records(df: DataFrame, value_columns: list[str], key: Column | None = None) -> DataFrame:
    """Broker records: ``key`` (null unless given) and ``value`` the compact JSON
    of the chosen columns (null fields omitted)."""
    value = F.to_json(F.struct(*value_columns))
    key_col = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), value.cast("binary").alias("value"))


def print_lines(df: DataFrame, template: str, *columns: str) -> DataFrame:
    """One printable text line per record, e.g. ``"%s : %d"`` for word counts."""
    return df.select(F.format_string(template, *[F.col(c) for c in columns]).alias("line"))
