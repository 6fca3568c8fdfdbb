"""A Merkle manifest of a dataset: one root that vouches for every row.

Rows are leaves.  The leaves of a group, such as a language, stand in order and
form a tree in which every ``FAN_OUT`` neighbours become one node; the groups'
roots form a last tree above them.  Whoever holds the root can check any single
row with the siblings along its path.

Proofs are made for a whole span of neighbouring leaves at once.  The span
yields most siblings itself; the coordinates of the others are few and listed
once, fetched with one join, and the nodes above the span are derived from them
once for all its leaves.

Defined cases: null and empty values have digests of their own; a null group is
a group and comes first; of rows with equal ids the smaller digest comes first;
equal rows are leaves each; a lone leaf is its group's root and a lone group's
root is the root, with the digest of an empty string as proof; an empty table
gives no rows.  Texts are hashed whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import stored

FAN_OUT = 8
#: Leaves whose proofs are made together.
SPAN = FAN_OUT ** 3
#: The tree over the groups' roots.
TOP = -1

#: Low bits of a row number that count rows within a partition.
_ROW_BITS = 33


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and the value; ``-`` for a null."""
    def field(column: Column) -> Column:
        value = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def missing_nodes(first: int, count: int, size: int) -> Iterator[tuple[int, int]]:
    """Level and index of the nodes that the proofs of neighbouring leaves need besides these leaves."""
    low, high, level = first, first + count, 0
    while size > 1:
        begin, end = low - low % FAN_OUT, min(high + -high % FAN_OUT, size)
        yield from ((level, i) for i in (*range(begin, low), *range(high, end)))
        low, high, size, level = begin // FAN_OUT, -(-end // FAN_OUT), -(-size // FAN_OUT), level + 1


def shared_levels(digests: list[str], first: int, size: int,
                  fetched: dict[tuple[int, int], str]) -> tuple[list[tuple[int, list[str]]], str]:
    """All nodes on the paths of neighbouring leaves and beside them, level by level with the first index, and the root."""
    levels = []
    while size > 1:
        low, high, level = first, first + len(digests), len(levels)
        begin, end = low - low % FAN_OUT, min(high + -high % FAN_OUT, size)
        row = [*(fetched[level, i] for i in range(begin, low)), *digests, *(fetched[level, i] for i in range(high, end))]
        levels.append((begin, row))
        digests = [_joined(row[i:i + FAN_OUT]) for i in range(0, len(row), FAN_OUT)]
        first, size = begin // FAN_OUT, -(-size // FAN_OUT)
    return levels, digests[0]


def proof_and_fold(index: int, levels: list[tuple[int, list[str]]], received: str) -> tuple[list[str], str]:
    """The siblings along a leaf's path, and the root that they give for a received leaf."""
    proof = []
    for begin, row in levels:
        place = index - begin
        run = row[place - place % FAN_OUT:place - place % FAN_OUT + FAN_OUT]
        before, after = run[:place % FAN_OUT], run[place % FAN_OUT + 1:]
        proof += before + after
        received = _joined([*before, received, *after])
        index //= FAN_OUT
    return proof, received


def _placed(leaves: DataFrame) -> DataFrame:
    """The leaves with the number of their group's ``tree``, their ``index`` in it and its ``size``."""
    order = [F.asc_nulls_first("grp"), F.asc_nulls_first("id"), F.asc("leaf"), F.asc("tie")]
    rows = stored(leaves.withColumn("tie", F.monotonically_increasing_id()), "leaves")
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie").withColumn(
        "row", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("row", _ROW_BITS)
    # One row for each partition and group that meet, so hardly more than there are partitions.
    spans = rows.groupBy("grp", part.alias("part")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("grp")
    spans = stored(spans.select(
        "part", F.col("grp").alias("span_grp"),
        (F.coalesce(F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         - F.col("first")).alias("shift"),
        F.sum("n").over(group).alias("size"),
        (F.dense_rank().over(Window.orderBy(F.asc_nulls_first("grp"))) - 1).cast("long").alias("tree")), "spans")
    return rows.join(spans, (part == F.col("part")) & F.col("grp").eqNullSafe(F.col("span_grp"))).select(
        "tree", (F.col("row") + F.col("shift")).alias("index"), "size", "id", "leaf", "received")


def _grown(leaves: DataFrame) -> DataFrame:
    """All nodes above the leaves, and the leaf of a tree that has only one, as ``tree``, ``level``, ``index``, ``size``, ``digest``.

    ``size`` is the number of nodes on the level, 1 at a tree's root.
    """
    run = F.array_sort(F.collect_list(F.struct("index", "digest")))
    nodes = leaves.select("tree", F.lit(0).alias("level"), "index", "size", "digest")
    levels, most = [nodes.filter("size = 1")], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        nodes = stored(nodes.filter("size > 1").groupBy(
            "tree", (F.col("level") + 1).alias("level"), F.expr(f"index div {FAN_OUT}").alias("index"),
            F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size")).agg(
            F.sha2(F.array_join(run["digest"], ""), 256).alias("digest")), "nodes")
        levels.append(nodes)
        most = -(-most // FAN_OUT)
    above = levels[0]
    for nodes in levels[1:]:
        above = above.unionByName(nodes)
    return above


def proved(leaves: DataFrame) -> DataFrame:
    """Prove every leaf and check what was received in its place.

    ``leaves`` holds ``id``, ``grp``, the digest ``leaf`` in the manifest and
    the digest ``received`` of the row to check.  Returns ``id``, ``leaf``, the
    group's ``subroot``, the ``root``, ``proof`` (all siblings, joined),
    ``folded_root`` (what ``received`` leads to) and ``verified``.
    """
    leaves = _placed(leaves)
    groups = _grown(leaves.withColumn("digest", F.col("leaf")))
    roots = groups.filter("size = 1")
    n_groups = roots.count()
    tops = roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("index"),
                        F.lit(n_groups).cast("long").alias("size"), "digest")
    # The leaves of the top tree are the groups' roots.
    nodes = groups.unionByName(tops.filter("size > 1").withColumn("level", F.lit(0))).unionByName(_grown(tops))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row["tree"], row["span"], tree, level, index) for row in batch.to_pylist()
                    for tree, own in ((row["tree"], missing_nodes(row["span"] * SPAN, row["n"], row["size"])),
                                      (TOP, missing_nodes(row["tree"], 1, n_groups)))
                    for level, index in own]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("for_tree", "span", "tree", "level", "index"), row)) for row in rows],
                pa.schema([("for_tree", pa.int64()), ("span", pa.int64()), ("tree", pa.int64()), ("level", pa.int32()),
                           ("index", pa.int64())]))

    span = F.expr(f"index div {SPAN}").alias("span")
    spans = leaves.groupBy("tree", span, "size").agg(F.count(F.lit(1)).alias("n"))
    fetched = spans.mapInArrow(wanted, "for_tree long, span long, tree long, level int, index long").join(
        nodes.drop("size"), ["tree", "level", "index"])

    def expanded(own: pa.Table, others: pa.Table) -> pa.Table:
        own = own.sort_by("index")
        known = {(row["tree"], row["level"], row["index"]): row["digest"] for row in others.to_pylist()}
        tree, first, size = (own[name][0].as_py() for name in ("tree", "index", "size"))
        levels, subroot = shared_levels(own["leaf"].to_pylist(), first, size,
                                        {key[1:]: digest for key, digest in known.items() if key[0] == tree})
        top_levels, root = shared_levels([subroot], tree, n_groups,
                                         {key[1:]: digest for key, digest in known.items() if key[0] == TOP})
        proofs, folded = [], []
        for index, received in enumerate(own["received"].to_pylist(), first):
            proof, low_root = proof_and_fold(index, levels, received)
            top_proof, high_root = proof_and_fold(tree, top_levels, low_root)
            proofs.append("".join(proof + top_proof))
            folded.append(high_root)
        return pa.table({"id": own["id"], "leaf": own["leaf"], "subroot": [subroot] * len(own), "root": [root] * len(own),
                         "proof": proofs, "folded_root": folded, "verified": [one == root for one in folded]})

    id_type = leaves.schema["id"].dataType.simpleString()
    return leaves.withColumn("span", span).groupBy("tree", "span").cogroup(
        fetched.groupBy("for_tree", "span")).applyInArrow(
        expanded, f"id {id_type}, leaf string, subroot string, root string, proof string, folded_root string, "
                  "verified boolean")
