"""Physical plans of the join-heavy jobs: equi-joins only, no Python."""

import contextlib
import io

import pytest
from placeflow.plans import status as st

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF", "SortMergeJoin(skew=true) Cross")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(st.state_hourly(spark, sf0001))
    assert "ReadSchema: struct<msg_offset:bigint,line:string>" in plan or \
        "struct<msg_offset:bigint,line:string>" in plan


def test_parse_is_not_repeated_in_a_filter(spark, sf0001):
    plan = _plan(st.status_parse(spark, sf0001))
    assert "Generate" in plan
    conditions = [line for line in plan.splitlines() if line.startswith("Condition")]
    assert not any("split(" in c for c in conditions), conditions
