"""Merkle proofs against a tree built in plain Python, on small rows made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventide.llm.merkle import missing_nodes, proved, row_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes, paths):
    """The root of ``nodes``; ``paths[i]`` gets the siblings of leaf i."""
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            begin = i // 8 * 8
            paths[leaf] += nodes[begin:i] + nodes[i + 1:begin + 8]
            at[leaf] = i // 8
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "": 1, "de": 8, "en": 1300},
                                   {f"l{i:02}": i + 1 for i in range(20)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 1009, lang, digest(f"{lang} {i}"), digest(f"{lang} {i}" + "!" * (i % 5 == 0)))
            for lang, n in sizes.items() for i in range(n)]
    rows.append(rows[-1])  # a repeated row is a leaf of its own
    expected, roots, paths = {}, [], {}
    for lang in sorted(sizes, key=lambda lang: (lang is not None, lang)):
        own = sorted((row for row in rows if row[1] == lang), key=lambda row: (row[0], row[2]))
        paths[lang] = [[] for _ in own]
        roots.append(climb([row[2] for row in own], paths[lang]))
        expected[lang] = own
    above = [[] for _ in roots]
    root = climb(list(roots), above)
    want = sorted((row[0], row[2], subroot, root, "".join(path + top), row[2] == row[3])
                  for (lang, own), subroot, top in zip(expected.items(), roots, above)
                  for row, path in zip(own, paths[lang]))
    got = proved(spark.createDataFrame(rows, "id long, grp string, leaf string, received string")).collect()
    assert sorted((r["id"], r["leaf"], r["subroot"], r["root"], r["proof"], r["verified"]) for r in got) == want
    assert all((r["folded_root"] == root) == r["verified"] for r in got)


def test_a_span_lists_only_nodes_it_cannot_derive():
    assert list(missing_nodes(0, 8, 8)) == []
    assert list(missing_nodes(8, 8, 20)) == [(1, 0), (1, 2)]
    assert list(missing_nodes(7, 2, 20)) == [(0, i) for i in (*range(7), *range(9, 16))] + [(1, 2)]


def test_row_digest_tells_nulls_from_texts(spark):
    rows = spark.createDataFrame([(1, None), (1, ""), (1, "-"), (None, "1"), (1, "é")], "a long, b string")
    got = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [digest(text) for text in ("1:1-", "1:10:", "1:11:-", "-1:1", "1:12:é")]


def test_empty_table(spark):
    assert proved(spark.createDataFrame([], "id long, grp string, leaf string, received string")).collect() == []
