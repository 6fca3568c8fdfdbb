"""The divergence report against SQL, on small rows made up for the tests and on whole tables."""

import os
import random

import pytest

from eventide.llm import source_divergence
from tests.oracle import assert_matches_sql

COLUMNS = "doc_id long, text string, lang string, source string, n string, term string"


def test_report_equals_sql_on_odd_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", 40)  # many runs, and sums handed on early
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["The", "the", "naïve", "日本", "x1y", "B-side", f"w{rng.randrange(9)}"])
                         for _ in range(rng.randrange(40))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "c", "é", None]), "clash", None) for i in range(300)]
    rows += [(300, None, "en", "only nulls", None, None), (301, "", "fr", "a", None, None),
             (302, "une", "fr", "b", None, None),
             (303, "long " * 50_000, "en", "a", None, None), rows[0]]
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.coalesce(1).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    sql = source_divergence.SOURCE_DIVERGENCE_SQL.replace(
        "FROM documents", f"FROM '{scratch_dir}/documents.parquet/*.parquet'")
    assert_matches_sql(source_divergence.source_divergence(spark, scratch_dir), sql, data_dir=None)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_report_equals_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(source_divergence.source_divergence(spark, data_dir), source_divergence.SOURCE_DIVERGENCE_SQL,
                       data_dir)


def test_empty_table(spark):
    assert source_divergence.divergence_report(spark.createDataFrame([], COLUMNS)).collect() == []
