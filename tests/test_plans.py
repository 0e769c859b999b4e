"""Physical plans of every job: no row-at-a-time Python, no cartesian products, and
Python only where the rules are Python's own."""

import importlib
import inspect
import pkgutil

import pytest

import ledgerlift.plans
from conftest import data_root

# Jobs that run side effects (writes, streams) when called; their parts are planned
# and tested elsewhere.
SIDE_EFFECTS = {"upgrade_snapshot", "full_upgrade_run", "upgrade_resume_after_stop"}
# Jobs whose rules are Python's: JSON dialect and Unicode case folding.
PYTHON_RULES = {"invalid_extra_json", "party_extra_to_json", "party_name_duplicates"}


def _jobs():
    found = {}
    for info in pkgutil.iter_modules(ledgerlift.plans.__path__, "ledgerlift.plans."):
        module = importlib.import_module(info.name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in SIDE_EFFECTS:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "root"]:
                found[name] = fn
    return found


JOBS = _jobs()


def test_jobs_are_found():
    assert len(JOBS) > 60


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_the_jvm(spark, name):
    df = JOBS[name](spark, data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    if name not in PYTHON_RULES:
        assert "ArrowEvalPython" not in plan
