"""The star schema's keys and the late extract, on small histories made up for the test."""

import datetime as dt

from txnlake.operators.history import history_changes, scd2_backfill, scd2_build

JAN, MAR, JUL, DEC = (dt.datetime(2024, m, 1) for m in (1, 3, 7, 12))
HISTORY = "{0}_id long, name string, _valid_from timestamp, _valid_to timestamp, _is_current boolean"
TXNS = "txn_id string, customer_id long, account_id long, txn_ts timestamp, amount decimal(18,2), txn_type string, channel string"


def test_a_late_extract_changes_the_history_as_if_it_had_come_in_time(spark):
    schema = "id long, v string, extracted_at timestamp"
    # Key 1 returns to its old value, key 2 only changed earlier than known, key 3 appears once, key 4 is not in it.
    known = [(1, "a", JAN), (1, "a", JUL), (2, "a", JAN), (2, "b", JUL), (4, "a", JAN)]
    late = spark.createDataFrame([(1, "b", MAR), (2, "b", MAR), (3, "c", MAR)], schema)
    before = scd2_build(spark.createDataFrame(known, schema), ["id"], ["v"])
    extracts = spark.createDataFrame(known, schema).union(late)
    after = scd2_backfill(before, extracts, late, ["id"], ["v"])
    assert sorted(map(str, after.collect())) == sorted(map(str, scd2_build(extracts, ["id"], ["v"]).collect()))
    changes = {(r.id, r._valid_from, r.change) for r in history_changes(before, after, ["id"]).collect()}
    assert changes == {
        (1, JAN, "changed"), (1, MAR, "added"), (1, JUL, "added"),
        (2, JAN, "changed"), (2, MAR, "added"), (2, JUL, "removed"), (3, MAR, "added"),
    }
    assert history_changes(after, scd2_backfill(after, extracts, late, ["id"], ["v"]), ["id"]).isEmpty()
