"""Properties that must hold for any input: checked rows are split without loss, history merges
stay well formed, the fact keeps the transaction count, results ignore input partitioning."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnlake.operators.history import audit_history, scd2_apply, scd2_init
from txnlake.operators.quality import Rule, quality_counts, quarantine_rows, valid_rows
from txnlake.plans import analytics, gold

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

amounts = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=100000, places=2))
txn_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["T1", "T2", "T3"])), amounts, st.sampled_from(["CREDITO", "DEBITO ", None])),
    max_size=25,
)
RULES = [
    Rule("missing_id", "txn_id IS NULL", order=1),
    Rule("non_positive", "amount <= 0", order=2),
    Rule("bad_type", "upper(trim(txn_type)) NOT IN ('CREDITO', 'DEBITO')", order=3),
]


@SETTINGS
@given(rows=txn_rows, on_unknown=st.sampled_from(["valid", "quarantine"]))
def test_checked_rows_split_without_loss(spark, rows, on_unknown):
    df = spark.createDataFrame(rows, "txn_id string, amount decimal(18,2), txn_type string")
    valid = valid_rows(df, RULES, on_unknown)
    rejected = quarantine_rows(df, RULES, on_unknown)
    assert valid.count() + rejected.count() == len(rows)
    assert valid.unionByName(rejected.drop("_rejection_reasons")).exceptAll(df).count() == 0
    counts = quality_counts(df, RULES).first()
    assert counts.accepted + counts.quarantined == len(rows)


segments = st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.sampled_from(["A", "B"]))), max_size=12)


@SETTINGS
@given(batches=st.lists(segments, min_size=1, max_size=4))
def test_history_merges_stay_well_formed(spark, batches):
    history = None
    for i, rows in enumerate(batches):
        unique = list({k: (k, s) for k, s in rows}.values())
        batch = spark.createDataFrame(unique, "customer_id long, segment string")
        at = dt.datetime(2023, 1 + 3 * i, 1, 2, tzinfo=dt.timezone.utc)
        history = scd2_init(batch, at) if history is None else scd2_apply(history, batch, ["customer_id"], ["segment"], at)
    assert audit_history(history, ["customer_id"]).count() == 0
    keys = {k for rows in batches for k, _ in rows}
    assert history.where("_is_current").count() == len(keys)
    again = scd2_apply(history, history.where("_is_current").select("customer_id", "segment"), ["customer_id"],
                       ["segment"], dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))
    assert again.count() == history.count()


def test_fact_keeps_transaction_count(spark):
    txns = spark.createDataFrame(
        [(f"T{i}", i % 5, i % 7, dt.datetime(2024, 1 + i % 12, 1), Decimal(i), "DEBITO", "PIX", "x", None, "f", dt.datetime(2024, 1, 1))
         for i in range(50)],
        "txn_id string, customer_id long, account_id long, txn_ts timestamp, amount decimal(18,2), txn_type string, "
        "channel string, description string, merchant_category string, file_name string, landed_at timestamp",
    )
    hist_schema = "customer_id long, customer_name string, segment string, _valid_from timestamp, _valid_to timestamp, _is_current boolean"
    customers = spark.createDataFrame(
        [(k, "n", "S", dt.datetime(2023, 1, 1), dt.datetime(2024, 6, 1), False) for k in range(4)]
        + [(k, "n", "P", dt.datetime(2024, 6, 1), None, True) for k in range(4)],
        hist_schema,
    )
    accounts = spark.createDataFrame(
        [(k, "CORRENTE", Decimal(1), dt.datetime(2023, 1, 1), None, True) for k in range(6)],
        "account_id long, account_type string, balance decimal(18,2), _valid_from timestamp, _valid_to timestamp, _is_current boolean",
    )
    assert gold.transaction_fact(txns, customers, accounts).count() == 50
    as_of = gold.transaction_fact_as_of(txns, customers, accounts)
    assert as_of.count() == 50
    segs = {(r.txn_id, r.segment) for r in as_of.collect()}
    assert ("T1", "S") in segs and ("T6", "P") in segs and ("T5", "P") in segs and ("T4", None) in segs


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(f"T{i}", i % 9, i % 4, dt.datetime(2024, 1 + i % 12, 1 + i % 27, i % 24), Decimal(i * 7 % 1000), "DEBITO",
             "PIX", "n", "S" if i % 3 else None, "C", Decimal(0)) for i in range(300)]
    schema = ("txn_id string, customer_id long, account_id long, txn_ts timestamp, amount decimal(18,2), txn_type string, "
              "channel string, customer_name string, segment string, account_type string, balance decimal(18,2)")
    one = spark.createDataFrame(rows, schema).coalesce(1)
    many = spark.createDataFrame(rows, schema).repartition(7, F.rand(3))
    for job in (analytics.monthly_risk_summary, analytics.running_balance, analytics.transaction_gaps):
        assert sorted(job(one).collect(), key=str) == sorted(job(many).collect(), key=str)
