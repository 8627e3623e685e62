import random

from pyspark.sql import functions as F

from txnlake.operators.sketches import heavy_hitters


def test_heavy_hitters_laws(spark):
    rnd = random.Random(1)
    keys = [7] * 3000 + [8] * 600 + [9] * 90 + [rnd.randrange(100, 5000) for _ in range(6310)]
    df = spark.createDataFrame([(k,) for k in keys], "account_id long").repartition(6)
    n = len(keys)
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    got = {r.account_id: r.approx_rows for r in heavy_hitters(df, "account_id", "approx_rows", tracked=8192).collect()}
    for k, c in exact.items():
        if c > 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * n
        assert abs(est - exact[k]) <= 0.001 * n


def test_sketch_distinct_counts_exact_when_small(spark):
    from txnlake.operators.sketches import HLL_LG_K

    for n in (1, 7, 42, 99):  # the empty text is an id like any other
        df = spark.range(n).select(F.col("id").cast("string").alias("x"))
        est = df.agg(F.hll_sketch_estimate(F.hll_sketch_agg("x", HLL_LG_K))).first()[0]
        assert est == n


def test_empty_ids_count_and_missing_ids_do_not(spark):
    from txnlake.operators.sketches import monthly_active_sketch_summary

    rows = [("a", 1, "2024-01-02", 1), ("", 1, "2024-01-03", 1), ("b", 2, "2024-01-03", 1), (None, 2, "2024-01-03", 1)]
    fact = spark.createDataFrame(rows, "txn_id string, customer_id long, d string, amount int").select(
        "txn_id", "customer_id", F.col("d").cast("timestamp").alias("txn_ts"), F.lit("X").alias("segment"),
        F.col("amount").cast("decimal(18,2)").alias("amount"),
    )
    assert monthly_active_sketch_summary(fact).first().approx_txn_count == 3
