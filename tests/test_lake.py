"""Building and reopening a stored lake, on small raw tables made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from txnlake.plans.lake import Lake
from txnlake.schemas import ACCOUNT_EXTRACT, CUSTOMER_EXTRACT, TXN_SOURCE
from txnlake.session import use_lake_conventions

RULES = "rule_name string, target_table string, predicate string, severity string, rule_order int, active boolean"


def _raw(spark, folder, ids):
    at = dt.datetime(2024, 5, 1)
    txns = [(i, 1, 10, at, Decimal("5.00"), "DEBITO", "PIX", "x", None) for i in ids]
    landed = spark.createDataFrame(txns, TXN_SOURCE).selectExpr("*", "'f' AS file_name", "timestamp'2024-05-02' AS landed_at")
    landed.write.parquet(f"{folder}/txn_landing.parquet")
    customers = [(1, "Ana", "1", "VAREJO", "a@b.c", "X", "cust-2024-01", dt.datetime(2024, 1, 1, 2))]
    spark.createDataFrame(customers, CUSTOMER_EXTRACT).write.parquet(f"{folder}/customer_extracts.parquet")
    spark.createDataFrame([], ACCOUNT_EXTRACT).write.parquet(f"{folder}/account_extracts.parquet")
    rules = [("txn_missing_id", "txn_landing", "txn_id IS NULL", "error", 1, True)]
    spark.createDataFrame(rules, RULES).write.parquet(f"{folder}/quality_rules.parquet")
    return folder


def test_lake_is_reopened_only_for_its_own_inputs(spark, tmp_path):
    one, two = _raw(spark, str(tmp_path / "one"), ["T1", None]), _raw(spark, str(tmp_path / "two"), ["T1", "T2"])
    lake_dir = str(tmp_path / "lake")
    lake = Lake.open(spark, one, lake_dir=lake_dir)  # the account register is empty
    assert [r.txn_id for r in lake.fact().collect()] == ["T1"]
    assert lake.account_history().count() == 0
    assert Lake.open(spark, one, lake_dir=lake_dir).fact().count() == 1
    with pytest.raises(ValueError, match="other inputs"):
        Lake.open(spark, two, lake_dir=lake_dir)


def test_a_second_attempt_does_not_repeat_rejected_rows(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), _raw(spark, str(tmp_path / "raw"), ["T1", None]))
    lake._build_transactions()  # stopped before its marker was written
    assert lake.quarantine("txn_landing").count() == 1


def test_register_tables_do_not_need_the_transactions(spark, tmp_path):
    raw = _raw(spark, str(tmp_path / "raw"), ["T1"])
    spark.range(1).write.mode("overwrite").parquet(f"{raw}/txn_landing.parquet")  # unusable as transactions
    lake = Lake.open(spark, raw, lake_dir=str(tmp_path / "lake"))
    assert lake.customer_history().count() == 1
    assert sorted(p.name for p in (tmp_path / "lake" / "_built").iterdir() if p.name[0] != ".") == ["customer_extracts"]


def test_rows_are_not_sorted_to_split_a_table(spark, tmp_path):
    use_lake_conventions(spark)
    spark.sql(f"CREATE TABLE split_rows (id BIGINT, odd BOOLEAN) USING parquet PARTITIONED BY (odd) LOCATION '{tmp_path}'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO split_rows SELECT id, id % 2 = 1 FROM range(10)").first()[0]
        assert "WriteFiles" in plan and "Sort" not in plan
    finally:
        spark.sql("DROP TABLE split_rows")
