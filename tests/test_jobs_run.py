"""Every lake job runs on the odd tables (nulls, repeated rows, repeated keys); failure paths fail."""

from __future__ import annotations

import contextlib
import importlib
import io
import re
import inspect
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import PLAN_MODULES


def all_jobs():
    out = []
    for m in PLAN_MODULES:
        mod = importlib.import_module(m)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == mod.__name__:
                out.append((name[4:], fn))
    return out


JOBS = all_jobs()


def test_jobs_are_found():
    assert len(JOBS) > 90


#: Jobs whose only unpartitioned window ranks a bounded top-k list.
GLOBAL_WINDOW_OK = {"approx_top_feature_names"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def unpartitioned_windows(plan: str) -> int:
    """Window specs with no partition key: the first argument is already an ordering or the frame."""
    n = 0
    for spec in re.findall(r"windowspecdefinition\((.*?)\)", plan):
        first = spec.split(",")[0].strip()
        if first.startswith("specifiedwindowframe") or first.endswith(("ASC NULLS FIRST", "ASC NULLS LAST", "DESC NULLS FIRST", "DESC NULLS LAST")):
            n += 1
    return n


@pytest.mark.parametrize("name,fn", JOBS, ids=[n for n, _ in JOBS])
def test_job_runs_on_odd_tables(spark, odd_dir, name, fn):
    df = fn(spark, odd_dir)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
    plan = plan_text(df)
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert forbidden not in plan, f"{name} plans a {forbidden}"
    if name not in GLOBAL_WINDOW_OK:
        assert unpartitioned_windows(plan) == 0, f"{name} plans a window without partition keys"


def test_bad_record_budget_fails_before_writing(spark):
    from lapidary.plans.responses import landed_response_load
    from lapidary.sources.store import path_exists

    rows = [(i, "places", 1, None, "{'bad': True}" if i % 2 else '{"ok": 1}') for i in range(10)]
    df = spark.createDataFrame(rows, "response_id long, source string, page_number long, landed_ts timestamp, body string").withColumn(
        "landed_ts", F.current_timestamp())
    root = tempfile.mkdtemp(prefix="lapidary-budget-")
    with pytest.raises(RuntimeError, match="not valid JSON"):
        landed_response_load(spark, df, os.path.join(root, "out"))
    assert not path_exists(spark, os.path.join(root, "out", "loaded"))


def test_quality_gate_fails_on_violations_and_broken_checks(spark):
    from lapidary.operators.quality import CheckFailed
    from lapidary.plans.operations import quality_gate

    target = os.path.join(tempfile.mkdtemp(prefix="lapidary-gate-"), "v")
    checks = {"dup": lambda: spark.createDataFrame([("7",)], "key_value string")}
    with pytest.raises(CheckFailed):
        quality_gate(spark, checks, None, target)
    assert spark.read.parquet(target).count() == 1
    allow = spark.createDataFrame([("dup", "7")], "check_name string, key_value string")
    assert quality_gate(spark, checks, allow, target + "2").count() == 0

    def broken():
        raise ValueError("missing table")

    with pytest.raises(CheckFailed, match="could not run"):
        quality_gate(spark, {"broken": broken}, None, target + "3")
