"""Analytics on small rows made up for each test (ids, amounts and dates are invented)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from txnlake.plans import analytics, gold

FACT = (
    "txn_id string, customer_id long, account_id long, txn_ts timestamp, amount decimal(18,2), txn_type string, "
    "channel string, customer_name string, segment string, account_type string, balance decimal(18,2)"
)


def _fact(spark, rows):
    """rows: (txn_id, customer_id, account_id, ts, amount, txn_type, segment)"""
    full = [(t, c, a, ts, Decimal(str(x)) if x is not None else None, ty, "PIX", "n", seg, "CORRENTE", Decimal("0"))
            for t, c, a, ts, x, ty, seg in rows]
    return spark.createDataFrame(full, FACT)


def d(y, m, day=1, h=0, s=0, us=0):
    return dt.datetime(y, m, day, h, 0, s, us)


def test_moving_average_skips_idle_months(spark):
    rows = [("a", 1, 1, d(2024, 1), 10, "DEBITO", "S"), ("b", 1, 1, d(2024, 2), 20, "DEBITO", "S"),
            ("c", 1, 1, d(2024, 6), 60, "DEBITO", "S"), ("e", 1, 1, d(2024, 7), 100, "DEBITO", "S")]
    out = analytics.monthly_moving_average(_fact(spark, rows)).orderBy("month").collect()
    assert [r.moving_avg for r in out] == [10, 15, 30, 60]


def test_anomalies_examples(spark):
    def run(amounts):
        rows = [(f"t{i}", 1, 1, d(2024, 1, 1 + i), a, "DEBITO", "S") for i, a in enumerate(amounts)]
        return analytics.amount_anomalies(_fact(spark, rows)).collect()

    assert run([1, 1, 1, 9]) == []
    hit = run([1, 1, 1, 13])
    assert len(hit) == 1 and hit[0].ratio == 3.25
    zero_mean = run([-5, 5])
    assert len(zero_mean) == 1 and zero_mean[0].ratio is None


def test_gap_cuts_each_time_to_seconds(spark):
    rows = [("a", 1, 1, d(2024, 1, 1, 0, 0, 900_000), 1, "DEBITO", "S"), ("b", 1, 1, d(2024, 1, 1, 0, 1, 100_000), 1, "DEBITO", "S")]
    out = analytics.transaction_gaps(_fact(spark, rows)).collect()
    assert len(out) == 1 and out[0].gap_minutes == 0.02


def test_segment_ranking_is_dense(spark):
    rows = [("a", 1, 1, d(2024, 1), 100, "DEBITO", "S"), ("b", 2, 2, d(2024, 1), 100, "DEBITO", "S"),
            ("c", 3, 3, d(2024, 1), 50, "DEBITO", "S")]
    hist = spark.createDataFrame(
        [(c, "n", "S", d(2023, 1), None, True) for c in (1, 2, 3)],
        "customer_id long, customer_name string, segment string, _valid_from timestamp, _valid_to timestamp, _is_current boolean",
    )
    ranks = sorted((r.customer_id, r.segment_rank) for r in analytics.segment_ranking(_fact(spark, rows), hist).collect())
    assert ranks == [(1, 1), (2, 1), (3, 2)]


def test_inactive_boundary(spark):
    rows = [("a", 1, 1, d(2024, 10, 3, 12), 5, "DEBITO", "S"), ("b", 2, 2, d(2024, 10, 2, 12), 5, "DEBITO", "S")]
    hist = spark.createDataFrame(
        [(c, "n", "S", d(2023, 1), None, True) for c in (1, 2, 3)],
        "customer_id long, customer_name string, segment string, _valid_from timestamp, _valid_to timestamp, _is_current boolean",
    )
    out = analytics.inactive_customers(_fact(spark, rows), hist, "2025-01-01").collect()
    assert sorted((r.customer_id, r.idle_days) for r in out) == [(2, 91), (3, None)]


def test_running_balance_sign_rule(spark):
    rows = [("a", 1, 7, d(2024, 1, 1), 100, "CREDITO", "S"), ("b", 1, 7, d(2024, 1, 2), 30, "DEBITO", "S"),
            ("c", 1, 7, d(2024, 1, 3), 20, None, "S"), ("e", 1, 7, d(2024, 1, 4), 10, "credito", "S")]
    out = analytics.running_balance(_fact(spark, rows)).orderBy("txn_ts").collect()
    assert [r.running_balance for r in out] == [Decimal(100), Decimal(70), Decimal(50), Decimal(40)]


def test_risk_summary_counts_distinct_but_sums_repeats(spark):
    rows = [("a", 1, 1, d(2024, 3, 5), 60000, "DEBITO", "S"), ("a", 1, 1, d(2024, 3, 5), 60000, "DEBITO", "S")]
    r = analytics.monthly_risk_summary(_fact(spark, rows)).first()
    assert (r.txn_count, r.total_amount, r.alert_count) == (1, Decimal("120000.00"), 2)


def test_high_value_threshold_is_strict(spark):
    rows = [("a", 1, 1, d(2024, 3, 5), "10000.00", "DEBITO", "S"), ("b", 1, 1, d(2024, 3, 6), "10000.01", "DEBITO", "S")]
    f = gold.customer_features(_fact(spark, rows), "2025-01-01T00:00:00+00:00").first()
    assert f.high_value_count == 1 and f.txn_count == 2


def test_feature_merges_equal_full_recompute(spark):
    rows = [(f"t{i}", i % 4, i % 5, d(2024, 1 + i % 6, 1), i * 3 + 1, "DEBITO", "S") for i in range(60)]
    fact = _fact(spark, rows).withColumn("batch", F.col("txn_id").substr(2, 5).cast("int") % 3)
    state = None
    for b in range(3):
        part = gold.feature_state(fact.where(F.col("batch") == b))
        state = part if state is None else gold.merge_feature_state(state, part)
    merged = gold.finish_features(state, "2025-01-01T00:00:00+00:00")
    full = gold.customer_features(fact, "2025-01-01T00:00:00+00:00")
    assert sorted(merged.collect(), key=str) == sorted(full.collect(), key=str)


def test_daily_closing_balance(spark):
    rows = [("a", 1, 7, d(2024, 1, 1, 1), 100, "CREDITO", "S"), ("b", 1, 7, d(2024, 1, 1, 5), 30, "DEBITO", "S"),
            ("c", 1, 7, d(2024, 1, 3), 20, "CREDITO", "S")]
    out = analytics.daily_account_balances(_fact(spark, rows)).orderBy("day").collect()
    assert [(r.day_rows, r.day_net, r.closing_balance) for r in out] == [
        (2, Decimal(70), Decimal(70)), (1, Decimal(20), Decimal(90))]


def test_anomaly_ratio_is_rounded_once(spark):
    import datetime as dt
    from decimal import Decimal

    # Made up: the exact ratio is 3.12499997.
    amounts = ["781250.00", "72916.67", "72916.67", "72916.67"]
    rows = [(f"T{i}", 1, dt.datetime(2024, 1, 1), Decimal(a)) for i, a in enumerate(amounts)]
    fact = spark.createDataFrame(rows, "txn_id string, customer_id long, txn_ts timestamp, amount decimal(18,2)")
    assert [r.ratio for r in analytics.amount_anomalies(fact).collect()] == [3.12]
