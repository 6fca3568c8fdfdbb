"""Sketch-based aggregates: distinct counts and quantiles in one pass.

Sketches are built per task and merged in the final aggregate, so the data
is never shuffled per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the HLL register count: 2^14 registers give ~0.8% relative standard error.
HLL_LG_K = 14


def distinct_estimate(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values (HyperLogLog, as a long)."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))).cast("long")


def quantiles(col: str | Column, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles: each is a value of the column whose rank is within
    ``n / accuracy`` of the exact rank."""
    return F.percentile_approx(col, probabilities, accuracy)
