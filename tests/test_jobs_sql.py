"""Every job that has a SQL statement of its result matches DuckDB, on the
smallest tables and on the copy with nulls, repeated rows and repeated keys."""

import importlib
import os

import pytest

from tests.oracle import assert_matches_sql

MODULES = ["edit_time", "edit_windows", "edit_keyed", "edit_reports", "words", "metrics", "metric_joins", "products",
           "users", "cells", "topics", "editor_activity", "metric_baselines", "topic_schemas"]


def _jobs():
    for name in MODULES:
        module = importlib.import_module(f"eventide.plans.{name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and hasattr(module, attr[:-4].lower()):
                yield pytest.param(module, attr[:-4].lower(), id=f"{name}.{attr[:-4].lower()}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", list(_jobs()))
def test_job_matches_sql(spark, data_root, folder, module, job):
    data_dir = os.path.join(data_root, folder)
    df = getattr(module, job)(spark, data_dir)
    assert_matches_sql(df, getattr(module, job.upper() + "_SQL"), data_dir)
