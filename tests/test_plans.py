"""Plan checks: jobs stay on the JVM (no Python operators) except the few whose
order-dependent folds need Python, and scans read only the columns they use."""

import importlib
import inspect
import os

import pytest

MODULES = ["edit_time", "edit_windows", "edit_keyed", "words", "metrics", "metric_joins", "products",
           "users", "cells", "topics", "editor_activity", "metric_baselines", "topic_schemas"]
# Jobs that fold in Python by design (sequential or per-bucket walks).
PYTHON_JOBS = {"price_halving_reduce", "price_delta_trigger", "partition_watermark", "metric_baseline_alerts",
               "topic_schema_report"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "MapInArrow")


def _jobs():
    for name in MODULES:
        module = importlib.import_module(f"eventide.plans.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not attr.startswith("_") and params[:2] == ["spark", "data_dir"] \
                    and all(p.default is not inspect.Parameter.empty for p in
                            list(inspect.signature(fn).parameters.values())[2:]):
                yield pytest.param(fn, id=f"{name}.{attr}")


@pytest.mark.parametrize("job", list(_jobs()))
def test_plan_stays_on_the_jvm(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    if not hasattr(df, "_jdf"):
        pytest.skip("not a DataFrame")
    plan = df._jdf.queryExecution().executedPlan().toString()
    if job.__name__ not in PYTHON_JOBS:
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, data_root):
    from eventide.plans import edit_windows

    df = edit_windows.editor_totals(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ts:timestamp,user:string,byte_diff:int>" in plan
    assert "PushedFilters: [IsNotNull(user)]" in plan
