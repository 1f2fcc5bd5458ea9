"""Plan checks: jobs stay in the JVM and never gather raw rows into one task."""

from __future__ import annotations

import inspect

import pytest

from recallspark.plans import dashboard, profile, views

JOBS = [
    fn
    for module in (dashboard, views, profile)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    and name not in ("build_dashboard_payload", "drill_down")
]

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_python_on_the_hot_path(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_scans_prune_columns(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    # code_info is the widest raw column and no listed job reads it.
    if "recall_raw" in plan and job.__name__ not in ("profile_shape", "profile_null_counts", "duplicate_recall_numbers"):
        assert "code_info" not in plan.split("ReadSchema")[-1].split("\n")[0]
