"""Routing: tagged sub-streams, side outputs and checked unions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names whose predicate holds, in the order given (split)."""
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules]))


def select_tags(df: DataFrame, tags: str, names: list[str]) -> DataFrame:
    """Keep rows carrying at least one of ``names`` (select on a split stream)."""
    if any(n is None for n in names):
        raise ValueError("selected names must not be null")
    return df.where(F.arrays_overlap(F.col(tags), F.array(*[F.lit(n) for n in names])))


def side_outputs(df: DataFrame, route: Column, outputs: list[str]) -> dict[str, DataFrame]:
    """Split one parent into named outputs by the value of ``route``."""
    return {name: df.where(route == F.lit(name)) for name in outputs}


def union_all(*frames: DataFrame) -> DataFrame:
    """Union that keeps duplicates and requires identical column names and types."""
    first = frames[0]
    for other in frames[1:]:
        if [(f.name, f.dataType) for f in other.schema] != [(f.name, f.dataType) for f in first.schema]:
            raise ValueError("union inputs must have the same columns and types")
    out = first
    for other in frames[1:]:
        out = out.unionByName(other)
    return out
