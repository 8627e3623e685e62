"""SCD2 operators on small extracts made up for the tests."""

import datetime as dt

import pytest

from txnlake.operators.history import (
    audit_history,
    change_log,
    prepare_extracts,
    scd2_apply,
    scd2_as_of,
    scd2_build,
    scd2_changes,
    scd2_current,
    scd2_init,
)

SCHEMA = "customer_id long, segment string, name string, batch_id string, extracted_at timestamp"
T1, T2, T3 = (dt.datetime(2023, 1, 1, 2), dt.datetime(2023, 7, 1, 2), dt.datetime(2024, 1, 1, 2))
UTC = dt.timezone.utc


def _batch(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, segment string")


def _sequential(spark, batches, null_safe=True):
    history = None
    for at, rows in batches:
        b = _batch(spark, rows)
        history = scd2_init(b, at) if history is None else scd2_apply(history, b, ["customer_id"], ["segment"], at, null_safe)
    return history


def _versions(history):
    return sorted(
        ((r.customer_id, r.segment, r._valid_from, r._valid_to, r._is_current) for r in history.collect()),
        key=str,
    )


def test_a_then_b_then_a_gives_three_contiguous_versions(spark):
    h = _sequential(spark, [(T1, [(1, "A")]), (T2, [(1, "B")]), (T3, [(1, "A")])])
    v = _versions(h)
    assert [x[1] for x in sorted(v, key=lambda x: x[2])] == ["A", "B", "A"]
    ordered = sorted(v, key=lambda x: x[2])
    assert ordered[0][3] == ordered[1][2] and ordered[1][3] == ordered[2][2]
    assert [x[4] for x in ordered] == [False, False, True]


def test_change_to_null_is_missed_only_by_plain_comparison(spark):
    batches = [(T1, [(1, "A")]), (T2, [(1, None)])]
    assert len(_versions(_sequential(spark, batches))) == 2
    assert len(_versions(_sequential(spark, batches, null_safe=False))) == 1


def test_replay_and_empty_batch_change_nothing(spark):
    h = _sequential(spark, [(T1, [(1, "A"), (2, "B")]), (T2, [(1, "C")])])
    before = _versions(h)
    again = scd2_apply(h, _batch(spark, [(1, "C")]), ["customer_id"], ["segment"], T2)
    assert _versions(again) == before
    empty = scd2_apply(h, _batch(spark, []), ["customer_id"], ["segment"], T3)
    assert _versions(empty) == before


@pytest.mark.parametrize(
    "rows,at",
    [([(1, "A"), (1, "B")], T3), ([(None, "A")], T3), ([(3, "A")], dt.datetime(2022, 1, 1))],
)
def test_bad_batches_are_refused(spark, rows, at):
    h = _sequential(spark, [(T1, [(1, "A")]), (T2, [(1, "B")])])
    with pytest.raises(ValueError):
        scd2_apply(h, _batch(spark, rows), ["customer_id"], ["segment"], at)


def test_bulk_build_equals_sequential_merges(spark):
    import random

    rnd = random.Random(5)
    times = [dt.datetime(2023, m, 1, 2) for m in (1, 4, 7, 10)]
    extracts = []
    batches = []
    for i, t in enumerate(times):
        rows = [(k, rnd.choice(["A", "B", None])) for k in range(30) if rnd.random() < 0.8]
        batches.append((t, rows))
        extracts += [(k, s, f"b{i}", t) for k, s in rows]
    df = spark.createDataFrame(extracts, "customer_id long, segment string, batch_id string, extracted_at timestamp")
    built = scd2_build(df, ["customer_id"], ["segment"])
    assert _versions(built) == _versions(_sequential(spark, batches))
    assert audit_history(built, ["customer_id"]).count() == 0


def test_prepare_extracts_drops_conflicting_keys(spark):
    rows = [
        (1, "A", "n", "b1", T1), (1, "A", "n", "b1", T1),  # exact repeat: kept once
        (2, "A", "n", "b1", T1), (2, "B", "n", "b1", T1),  # conflicting: quarantined
        (None, "A", "n", "b1", T1),
    ]
    clean, rejected = prepare_extracts(spark.createDataFrame(rows, SCHEMA), ["customer_id"])
    assert sorted(r.customer_id for r in clean.collect()) == [1]
    reasons = sorted(tuple(r._rejection_reasons) for r in rejected.collect())
    assert reasons == [("duplicate_key",), ("duplicate_key",), ("null_key",)]


def test_as_of_boundary_takes_newer_version(spark):
    h = _sequential(spark, [(T1, [(1, "A")]), (T2, [(1, "B")])])
    assert scd2_as_of(h, T2.replace(tzinfo=UTC)).first().segment == "B"
    assert scd2_as_of(h, (T2 - dt.timedelta(microseconds=1)).replace(tzinfo=UTC)).first().segment == "A"
    assert scd2_as_of(h, dt.datetime(2020, 1, 1, tzinfo=UTC)).count() == 0


def test_changes_and_change_log(spark):
    h = _sequential(spark, [(T1, [(1, "A"), (2, "B")])])
    batch = _batch(spark, [(1, "A"), (2, "C"), (3, "D")])
    assert [r.customer_id for r in scd2_changes(h, batch, ["customer_id"], ["segment"]).collect()] == [2]
    h2 = scd2_apply(h, batch, ["customer_id"], ["segment"], T2)
    log = change_log(h2, ["customer_id"], ["segment"]).collect()
    assert [(r.customer_id, r.old_value, r.new_value) for r in log] == [(2, "B", "C")]
    assert scd2_current(h2).count() == 3


def test_audit_finds_broken_versioning(spark):
    rows = [
        (1, T1, None, True), (1, T2, None, True),  # two open versions: overlap, several current
        (2, T1, T2, False),  # ends with nothing after it: no current
        (3, T2, T1, True),  # backward
        (4, T1, T2, False), (4, T3, None, True),  # gap between T2 and T3
    ]
    h = spark.createDataFrame(rows, "customer_id long, _valid_from timestamp, _valid_to timestamp, _is_current boolean")
    got = sorted((r.customer_id, r.problem) for r in audit_history(h, ["customer_id"]).collect())
    assert got == [(1, "overlap"), (1, "several_current"), (2, "no_current"), (3, "backward"), (4, "gap")]
