"""The approximate jobs on the sample tables stay within their stated error against exact answers."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from txnlake.plans import analytics, jobs
from txnlake.plans.lake import Lake


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.01")


def test_sketched_distinct_counts(spark, source):
    approx = jobs.approx_monthly_active_customers(spark, source)
    exact = analytics.monthly_risk_summary(Lake.open(spark, source).fact())
    cond = (approx["month"] == exact["month"]) & approx["segment"].eqNullSafe(exact["segment"])
    rows = approx.join(exact, cond, "full_outer").collect()
    assert len(rows) == exact.count()
    for r in rows:
        for est, true in ((r.approx_txn_count, r.txn_count), (r.approx_active_customers, r.active_customers)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true
        assert r[approx.columns.index("total_amount")] == r.total_amount


def test_quantiles_within_rank_error(spark, source):
    fact = Lake.open(spark, source).fact().where(F.col("amount").isNotNull())
    approx = {r.segment: r for r in jobs.approx_amount_quantiles(spark, source).collect()}
    ranked = fact.select("segment", "amount").withColumn(
        "_r", F.row_number().over(Window.partitionBy("segment").orderBy("amount"))
    )
    bounds = ranked.groupBy("segment", "amount").agg(F.min("_r").alias("lo"), F.max("_r").alias("hi")).collect()
    ranks = {}
    for b in bounds:
        ranks.setdefault(b.segment, {})[b.amount] = (b.lo, b.hi)
    for seg, r in approx.items():
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = ranks[seg][value]  # the value is an amount of the group
            target = q * r.n
            assert lo - 0.01 * r.n - 1 <= target <= hi + 0.01 * r.n + 1
        assert r.p50 <= r.p90 <= r.p99


def test_heavy_accounts_laws(spark, source):
    fact = Lake.open(spark, source).fact()
    n = fact.count()
    exact = {r.account_id: r["count"] for r in fact.groupBy("account_id").count().collect()}
    got = {r.account_id: r.approx_rows for r in jobs.approx_top_accounts(spark, source).collect()}
    assert all(k in got for k, c in exact.items() if c > 0.01 * n)
    assert all(exact[k] >= 0.005 * n and abs(est - exact[k]) <= 0.001 * n for k, est in got.items())
