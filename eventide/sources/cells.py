"""Wide-column store dumps: one row per stored cell version.

A cell is ``(row_key, family, qualifier)``; each stored version carries a
``value`` (bytes) and a ``version`` (epoch milliseconds).  The current value
of a cell is its highest version; among equal highest versions the greatest
value in unsigned byte order wins, so every replica resolves ties alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.json import utf8_text

CELL = ["row_key", "family", "qualifier"]


def latest_cells(cells: DataFrame, *, count_versions: bool = False) -> DataFrame:
    """Current value and version of every cell (older versions removed).

    A partial aggregate per task keeps only each cell's best version before
    the shuffle, so hot rows with many versions cost little network.
    """
    best = F.max(F.struct(F.col("version").alias("v"), F.col("value").alias("x"))).alias("__best")
    aggs = [best] + ([F.count(F.lit(1)).alias("versions")] if count_versions else [])
    out = cells.groupBy(*CELL).agg(*aggs)
    cols = [*CELL, F.col("__best.x").alias("value"), F.col("__best.v").alias("version")]
    return out.select(*cols, *(["versions"] if count_versions else []))


def scan_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Current cells of one column ``family:qualifier`` (the filter reaches the scan)."""
    picked = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return latest_cells(picked)


def lookup_rows(cells: DataFrame, keys: DataFrame, key_col: str, family: str,
                qualifiers: list[str]) -> DataFrame:
    """Bulk get: for each row of ``keys``, the current value of each qualifier of
    ``family`` under row key ``key_col`` (bytes), decoded as text; missing cells are null."""
    current = latest_cells(cells.where((F.col("family") == family)
                                       & F.col("qualifier").isin(qualifiers)))
    wide = (current.groupBy("row_key")
            .pivot("qualifier", qualifiers)
            .agg(F.first(utf8_text("value"))))
    return keys.join(wide, keys[key_col] == wide["row_key"], "left").drop("row_key")


def text_prefix(value: Column, prefix: str) -> Column:
    """Case-sensitive prefix test on decoded text, no trimming."""
    return value.startswith(prefix)
