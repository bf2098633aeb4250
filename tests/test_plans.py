"""Plan shape of every batch job: no cartesian products, no Python in the batch paths."""

from __future__ import annotations

import inspect
import os

import pytest

from martflow.plans import changes, dashboard, logs, summaries, trade



def _is_job(name: str, fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    return (
        not name.startswith("_")
        and [p.name for p in params[:2]] == ["spark", "data_dir"]
        and all(p.default is not inspect.Parameter.empty for p in params[2:])
        and inspect.signature(fn).return_annotation in ("DataFrame",)
    )


JOBS = [
    fn
    for module in (changes, logs, trade, summaries, dashboard)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and _is_job(name, fn)
]
BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.fixture(scope="module")
def small_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.rsplit('.', 1)[1]}.{j.__name__}" for j in JOBS])
def test_plan_has_no_cartesian_product_or_python(spark, small_dir, job):
    df = job(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [b for b in BAD if b in plan], plan


def test_log_scan_reads_only_the_line(spark, small_dir):
    plan = logs.page_log(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    parsed = logs.parsed_lines(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in parsed
    assert "CartesianProduct" not in plan
