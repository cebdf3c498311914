"""Plan checks: no Python in any job, filters and columns pushed to the scan."""

import pytest

from fetchlens.plans import batch


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_outcome_scan_is_pruned_and_filtered(spark, sf001):
    plan = plan_of(batch.daily_outcome_rates(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(provider_id)]" in scan
    assert "detail" not in scan and "ingested_at" not in scan and "user_id" not in scan


def test_thread_winner_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_of(batch.thread_final_status(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_session_pass_has_no_range_join(spark, sf001):
    plan = plan_of(batch.interval_activity(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    # One plan for keys of any size: no join at all, and one scan of the events.
    assert "Join" not in plan
    assert plan.count("FileScan parquet") == 1
