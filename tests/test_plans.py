import os

import pytest

from farebox.plans import insight_jobs, payload_jobs, realtime_jobs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInArrow", "CartesianProduct",
             "BroadcastNestedLoopJoin", "SinglePartition"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_is_the_only_python_step(spark, tiny):
    plan = _plan(payload_jobs.rt_snapshot_decode(spark, tiny))
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan


def test_scans_prune_columns(spark, tiny):
    plan = _plan(insight_jobs.feed_health(spark, tiny))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "entity" not in scan.split("ReadSchema:")[1]
    pushed = _plan(realtime_jobs.vehicles_in_latest_snapshot(spark, tiny))
    assert "PushedFilters: [IsNotNull(endpoint), EqualTo(endpoint,vehiclepositions)" in pushed


def test_entities_are_not_sorted_before_the_shuffle_that_finds_copies(spark, tiny):
    plan = _plan(realtime_jobs.trip_update_flatten(spark, tiny))
    before = plan.split("hashpartitioning(snapshot_id", 1)[1]
    assert "Sort" not in before and "Aggregate" not in before
