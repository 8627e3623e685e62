"""Physical plans of the jobs: no Cartesian products or row-at-a-time Python, filters reach the
Parquet scan, and ordered scans run per (key, sub-range)."""

import os

import pytest

from txnlake.plans import jobs

JOBS = [
    "transaction_fact", "customer_features", "monthly_moving_average", "amount_anomalies", "transaction_gaps",
    "segment_ranking", "inactive_customers", "running_balance", "monthly_risk_summary", "transaction_fact_as_of",
    "fact_orphan_report", "customer_profile_snapshot", "daily_account_balances", "monthly_segment_rollup",
    "customer_extract_diff", "segment_population_monthly",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_or_python_rows(spark, source, name):
    plan = _plan(getattr(jobs, name)(spark, source))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, source):
    plan = _plan(jobs.high_value_alerts(spark, source))
    assert "GreaterThan(amount,50000.00)" in plan
    plan = _plan(jobs.scd2_current_job(spark, source))
    assert "EqualTo(_is_current,true)" in plan


def test_ordered_scans_partition_by_sub_range(spark, source):
    plan = _plan(jobs.running_balance(spark, source))
    assert "_split" in plan and "Window" in plan


GROUPED_JOBS = [j for j in JOBS if j != "fact_orphan_report"]  # that one is a global total by design


@pytest.mark.parametrize("name", GROUPED_JOBS)
def test_no_single_partition_exchange(spark, source, name):
    assert "SinglePartition" not in _plan(getattr(jobs, name)(spark, source))
