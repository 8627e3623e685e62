"""Quality rules on small rows made up for the tests."""

from decimal import Decimal

from txnlake.operators.quality import (
    Rule,
    flag_violations,
    quality_counts,
    quarantine_rows,
    rejection_reasons,
    valid_rows,
    validate,
)

MISSING_ID = Rule("missing_id", "txn_id IS NULL", order=1)
NON_POSITIVE = Rule("non_positive_amount", "amount <= 0", order=2)
TOO_LARGE = Rule("too_large", "amount > 1000000", order=3)
SCHEMA = "txn_id string, amount decimal(18,2)"


def test_single_rule_splits_rows(spark):
    df = spark.createDataFrame([("T1", Decimal("250.0")), (None, Decimal("500.0"))], SCHEMA)
    assert valid_rows(df, [MISSING_ID]).count() == 1
    assert quarantine_rows(df, [MISSING_ID]).count() == 1


def test_reasons_in_rule_order(spark):
    df = spark.createDataFrame([(None, Decimal("-5"))], SCHEMA)
    assert rejection_reasons(df, [MISSING_ID, NON_POSITIVE]).first()._rejection_reasons == [
        "missing_id",
        "non_positive_amount",
    ]


def test_undetermined_rows_by_setting(spark):
    df = spark.createDataFrame([("T1", None)], SCHEMA)
    rules = [NON_POSITIVE, TOO_LARGE]
    assert valid_rows(df, rules).count() == 1
    assert valid_rows(df, rules, on_unknown="drop").count() == 0
    assert quarantine_rows(df, rules, on_unknown="drop").count() == 0
    assert flag_violations(df, rules, on_unknown="quarantine").first()._rejected is True
    assert quarantine_rows(df, rules, on_unknown="quarantine").first()._rejection_reasons == ["_undetermined"]


def test_no_rules_means_everything_valid(spark):
    df = spark.createDataFrame([("T1", Decimal("1"))], SCHEMA)
    assert validate(df, []).first()._rejected is False


def test_valid_plus_quarantined_equal_input(spark):
    rows = [("T%d" % i if i % 3 else None, Decimal(i - 5) if i % 4 else None) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA)
    rules = [MISSING_ID, NON_POSITIVE]
    counts = quality_counts(df, rules).first()
    assert counts.accepted + counts.quarantined == 40
    assert valid_rows(df, rules).count() + quarantine_rows(df, rules).count() == 40
