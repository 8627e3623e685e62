"""Reports over one small bank, made up for the test, whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from txnlake.plans import jobs
from txnlake.schemas import ACCOUNT_EXTRACT, CUSTOMER_EXTRACT, TXN_LANDED

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
FIRST, SECOND, THIRD = (dt.datetime(y, m, 1, 2) for y, m in ((2023, 1), (2023, 7), (2024, 1)))
LANDED = {"f1": dt.datetime(2024, 1, 10, 18), "f2": dt.datetime(2024, 2, 2, 1), "f3": dt.datetime(2024, 2, 3, 10)}

# Customer 3 misses the second extract and customer 2 the third; 1 and 4 change their segment.
SEGMENTS = [
    ("c1", FIRST, {1: "VAREJO", 2: "PREMIUM", 3: "VAREJO"}),
    ("c2", SECOND, {1: "PREMIUM", 2: "PREMIUM", 4: None}),
    ("c3", THIRD, {1: "PREMIUM", 3: "VAREJO", 4: "AGRO"}),
]
ACCOUNTS = [(10, 1, "100.00"), (20, 2, None), (30, 3, "5.00")]
# T1 comes twice and is corrected later, T3 uses another customer's account, T4 matches no extract, T5 breaks three rules.
TRANSACTIONS = [
    ("T1", 1, 10, dt.datetime(2024, 1, 10, 12), "100.00", "CREDITO", "PIX", "f1"),
    ("T1", 1, 10, dt.datetime(2024, 1, 10, 12), "100.00", "CREDITO", "PIX", "f1"),
    ("T1", 1, 10, dt.datetime(2024, 1, 10, 12), "90.00", "CREDITO", "PIX", "f3"),
    ("T2", 1, 10, dt.datetime(2024, 1, 31, 23), "30.50", "DEBITO", "TED", "f2"),
    ("T3", 2, 10, dt.datetime(2024, 2, 1), "7.00", "DEBITO", None, "f2"),
    ("T4", 9, 99, dt.datetime(2024, 2, 3, 10), "1.25", "CREDITO", "pix", "f3"),
    ("T5", None, 10, dt.datetime(2024, 2, 5), "-2.00", "DEBITO", "PIX", "f3"),
]
RULES = [
    ("not_positive", "txn_landing", "amount <= 0", "error", 1, True),
    ("after_landing", "txn_landing", "txn_ts > landed_at", "warn", 2, True),
    ("no_customer", "txn_landing", "customer_id IS NULL", "error", 3, True),
]
REPORTS = [(1, "T1", True), (2, "T1", False), (3, "T3", False), (4, "unknown", True)]


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bank"))
    customers = [
        (i, f"Name {i}", f"tax {i}", segment, f"{i}@example.com", "Recife", batch, at)
        for batch, at, some in SEGMENTS
        for i, segment in some.items()
    ]
    accounts = [
        (i, owner, "CORRENTE", balance and D(balance), "ATIVA", dt.date(2020, 1, 1), "a1", FIRST) for i, owner, balance in ACCOUNTS
    ]
    txns = [(i, c, a, ts, D(v), kind, ch, "memo", None, file, LANDED[file]) for i, c, a, ts, v, kind, ch, file in TRANSACTIONS]
    tables = {
        "customer_extracts": (customers, CUSTOMER_EXTRACT),
        "account_extracts": (accounts, ACCOUNT_EXTRACT),
        "txn_landing": (txns, TXN_LANDED),
        "quality_rules": (
            RULES, "rule_name string, target_table string, predicate string, severity string, rule_order int, active boolean"
        ),
        "fraud_reports": (
            [(i, t, 1, dt.datetime(2024, 3, 1), "APP", yes) for i, t, yes in REPORTS],
            "report_id long, txn_id string, customer_id long, reported_at timestamp, report_source string, is_fraud boolean",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _population():
    rows = []
    for n in range(1, 24):  # months after January 2023, where no customer is known yet
        at = dt.datetime(2023 + n // 12, n % 12 + 1, 1)
        if at <= SECOND:
            known = {"VAREJO": 2, "PREMIUM": 1}
        else:
            known = {"PREMIUM": 2, "VAREJO": 1, None if at <= THIRD else "AGRO": 1}
        rows += [(at, segment, count) for segment, count in known.items()]
    return rows


EXPECTED = {
    "monthly_segment_rollup": [
        ("month_segment_channel", JAN, "PREMIUM", "PIX", 3, D("290.00")),
        ("month_segment_channel", JAN, "PREMIUM", "TED", 1, D("30.50")),
        ("month_segment_channel", FEB, "PREMIUM", None, 1, D("7.00")),
        ("month_segment_channel", FEB, None, "pix", 1, D("1.25")),
        ("month_segment", JAN, "PREMIUM", None, 4, D("320.50")),
        ("month_segment", FEB, "PREMIUM", None, 1, D("7.00")),
        ("month_segment", FEB, None, None, 1, D("1.25")),
        ("month", JAN, None, None, 4, D("320.50")),
        ("month", FEB, None, None, 2, D("8.25")),
        ("all", None, None, None, 6, D("328.75")),
    ],
    "monthly_channel_pivot": [
        (JAN, D("290.00"), D("0.00"), D("30.50"), *[D("0.00")] * 5),
        (FEB, *[D("0.00")] * 7, D("8.25")),
    ],
    "account_balance_reconciliation": [
        (10, 1, D("100.00"), 5, D("252.50"), D("-152.50")),
        (20, 2, None, 0, D("0.00"), None),
        (30, 3, D("5.00"), 0, D("0.00"), D("5.00")),
    ],
    "fact_orphan_report": [
        ("no_customer", 1, D("1.25"), 1), ("no_account", 1, D("1.25"), 1), ("other_owner", 1, D("7.00"), 1),
    ],
    "fraud_rate_by_segment": [(JAN, "PREMIUM", 2, 1, 1, 0.5), (FEB, "PREMIUM", 1, 1, 0, 0.0), (FEB, None, 1, 0, 0, 0.0)],
    "segment_migration_matrix": [(SECOND, "VAREJO", "PREMIUM", 1), (THIRD, None, "AGRO", 1)],
    "segment_population_monthly": _population(),
    "customer_extract_diff": [
        ("c2", 1, "changed"), ("c2", 2, "unchanged"), ("c2", 3, "missing"), ("c2", 4, "new"),
        ("c3", 1, "unchanged"), ("c3", 2, "missing"), ("c3", 3, "returned"), ("c3", 4, "changed"),
    ],
    "quarantine_reason_summary": [
        (FEB, "not_positive", "error", 1, D("-2.00")),
        (FEB, "after_landing", "warn", 1, D("-2.00")),
        (FEB, "no_customer", "error", 1, D("-2.00")),
    ],
    "ingest_batch_audit": [
        ("f1", 2, 2, 0, 1, LANDED["f1"], LANDED["f1"]),
        ("f2", 2, 2, 0, 2, LANDED["f2"], LANDED["f2"]),
        ("f3", 3, 2, 1, 3, LANDED["f3"], LANDED["f3"]),
    ],
    "conflicting_transaction_ids": [("T1", 2, 3, LANDED["f1"], LANDED["f3"], [D("90.00"), D("100.00")])],
    "late_arrivals_by_month": [(JAN, 4, 2, D("120.50"), 23), (FEB, 2, 0, D("0.00"), 1)],
    "landing_freshness": [
        (dt.date(2024, 1, 10), 2, 0, 0, 6 * 3600),
        (dt.date(2024, 2, 2), 2, 2, 0, 26 * 3600),
        (dt.date(2024, 2, 3), 3, 1, 1, (23 * 24 + 22) * 3600),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, bank, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, bank).collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED[name], key=repr)
