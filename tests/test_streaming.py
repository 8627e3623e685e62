"""Streaming operators on small invented streams: results over several runs (stops and restarts
between chunks) equal the same computation over all rows at once."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from txnlake.plans import gold
from txnlake.streaming import jobs as sjobs
from txnlake.streaming import stateful
from txnlake.streaming.common import read_appended, read_latest

FACT_SCHEMA = (
    "txn_id string, customer_id long, account_id long, txn_ts timestamp, amount decimal(18,2), txn_type string, "
    "channel string, customer_name string, segment string, account_type string, balance decimal(18,2), "
    "file_name string, landed_at timestamp"
)


def _rows():
    """Invented transactions for two customers and three accounts, landing over three chunks."""
    out = []
    for i in range(36):
        landed = dt.datetime(2024, 1 + i // 12, 1 + i % 12, 10)
        amount = Decimal(1000 if i in (7, 30) else 10 + i % 5)
        out.append((f"T{i:03d}", i % 2, i % 3, landed - dt.timedelta(hours=2), amount,
                    "CREDITO" if i % 4 == 0 else "DEBITO", "PIX", "n", "S", "CORRENTE", Decimal(0),
                    f"f{i // 12}", landed))
    return out


def _feed(spark, tmp_path, rows, start_query):
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    source = str(tmp_path / "source")
    os.makedirs(source)
    for chunk in range(3):
        part = df.where(F.col("file_name") == f"f{chunk}").coalesce(1)
        part.write.parquet(str(tmp_path / f"staged{chunk}"))
        name = [n for n in os.listdir(tmp_path / f"staged{chunk}") if n.startswith("part-")][0]
        os.rename(tmp_path / f"staged{chunk}" / name, os.path.join(source, f"chunk{chunk}.parquet"))
        start_query(spark.readStream.schema(df.schema).parquet(source))
    return df


def test_booked_balance_over_restarts(spark, tmp_path):
    sink, ckpt = str(tmp_path / "booked"), str(tmp_path / "ckpt")
    df = _feed(spark, tmp_path, _rows(), lambda s: stateful.booked_balance_stream(s, sink, ckpt))
    got = {(r.txn_id, r.booked_balance) for r in spark.read.parquet(sink).collect()}
    expected, balance = set(), {}
    for r in sorted(df.collect(), key=lambda r: (r.landed_at, r.file_name, r.txn_id)):
        signed = r.amount if r.txn_type == "CREDITO" else -r.amount
        balance[r.account_id] = balance.get(r.account_id, 0) + signed
        expected.add((r.txn_id, balance[r.account_id]))
    assert got == expected


def test_amount_alerts_use_mean_so_far(spark, tmp_path):
    sink, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    df = _feed(spark, tmp_path, _rows(), lambda s: stateful.amount_alerts_stream(s, sink, ckpt))
    expected, state = set(), {}
    for r in sorted(df.collect(), key=lambda r: (r.landed_at, r.file_name, r.txn_id)):
        total, n = state.get(r.customer_id, (0, 0))
        total, n = total + r.amount, n + 1
        state[r.customer_id] = (total, n)
        if r.amount * n > 3 * total:
            expected.add(r.txn_id)
    assert {r.txn_id for r in spark.read.parquet(sink).collect()} == expected and expected


def test_totals_survive_many_batches_and_a_replay(spark, tmp_path, monkeypatch):
    from txnlake.streaming import common

    monkeypatch.setattr(common, "FULL_EVERY", 3)  # store all keys often
    amounts = [(e, (e * i) % 4 or None, e * 10 + i) for e in range(8) for i in range(5)]  # some keys are NULL
    seen = {}
    for epoch in (0, 1, 2, 3, 4, 5, 5, 6, 7):
        rows = [a for a in amounts if a[0] == epoch]
        batch = spark.createDataFrame(rows, "e int, k int, v long").withColumn("t", F.timestamp_seconds("v"))
        out = common.add_running_totals(batch, epoch, "k", ["t"], {"total": F.col("v")}, str(tmp_path / "totals"))
        seen.update({r.v: r.total for r in out.collect()})
    assert seen == {v: sum(w for _, j, w in amounts if j == k and w <= v) for _, k, v in amounts}


def test_features_change_log_equals_batch_features(spark, tmp_path):
    table, ckpt = str(tmp_path / "features"), str(tmp_path / "ckpt")
    df = _feed(spark, tmp_path, _rows(), lambda s: sjobs.customer_features_stream(s, table, ckpt))
    cols = ["customer_id", "txn_count", "total_amount", "amount_count", "max_amount", "last_txn_ts", "high_value_count"]
    streamed = gold.finish_features(read_latest(spark, table, ["customer_id"], cols), "2025-01-01T00:00:00+00:00")
    batch = gold.customer_features(df, "2025-01-01T00:00:00+00:00")
    assert sorted(streamed.collect(), key=str) == sorted(batch.collect(), key=str)


def test_first_arrivals_pass_each_id_once(spark, tmp_path):
    rows = _rows()
    rows += [(r[0],) + r[1:4] + (r[4] + 1,) + r[5:11] + ("f2", r[12] + dt.timedelta(days=70)) for r in rows[:5]]  # late corrections
    sink, ckpt = str(tmp_path / "firsts"), str(tmp_path / "ckpt")
    _feed(spark, tmp_path, rows, lambda s: sjobs.first_arrivals_stream(
        s.select("txn_id", "customer_id", "amount", "file_name", "landed_at"), "txn_id", ["landed_at", "file_name", "amount"],
        sink, ckpt))
    out = read_appended(spark, sink, ["txn_id", "amount", "landed_at"]).collect()
    assert len(out) == 36 and len({r.txn_id for r in out}) == 36
    firsts = {r[0]: r[4] for r in _rows()}
    assert all(r.amount == firsts[r.txn_id] for r in out)


def test_daily_totals_drop_rows_after_their_day_closed(spark, tmp_path):
    # Made-up valid transactions arriving in three chunks with a one-day allowed lateness.
    def row(i, day, hour=12):
        return (f"T{i}", 1, 1, dt.datetime(2024, 3, day, hour), Decimal("10.00"), "DEBITO", "PIX", "n", "S",
                "CORRENTE", Decimal(0), "f", dt.datetime(2024, 3, 20))

    chunks = [
        [row(1, 1), row(2, 1), row(3, 2)],  # watermark after this chunk: 2 Mar 12:00 - 1 day
        [row(4, 5), row(5, 1, 23)],  # 1 Mar is still open when this arrives (watermark 1 Mar 12:00)
        [row(6, 2, 1), row(7, 9)],  # watermark now 4 Mar 12:00: 2 Mar is closed, T6 is dropped
        [row(8, 10)],  # moves the watermark to 8 Mar 12:00, closing 5 Mar
    ]
    schema = spark.createDataFrame([], FACT_SCHEMA).schema
    source, sink, ckpt = str(tmp_path / "source"), str(tmp_path / "daily"), str(tmp_path / "ckpt")
    os.makedirs(source)
    for i, rows in enumerate(chunks):
        staged = str(tmp_path / f"staged{i}")
        spark.createDataFrame(rows, FACT_SCHEMA).coalesce(1).write.parquet(staged)
        name = [n for n in os.listdir(staged) if n.startswith("part-")][0]
        os.rename(os.path.join(staged, name), os.path.join(source, f"chunk{i}.parquet"))
        sjobs.daily_totals_watermarked_stream(spark.readStream.schema(schema).parquet(source), sink, ckpt, lateness="1 day")
    out = {(r.day.isoformat(), r.txn_rows) for r in spark.read.parquet(sink).collect()}
    assert out == {("2024-03-01", 3), ("2024-03-02", 1), ("2024-03-05", 1)}


def test_quarantine_table_only_appears_with_rejected_rows(spark, tmp_path):
    from txnlake.plans.silver import store_quarantined

    path, rows = str(tmp_path / "q"), spark.createDataFrame([(1, ["r"])], "id int, _rejection_reasons array<string>")
    assert store_quarantined(rows.limit(0), path).count() == 0 and not os.path.exists(path)
    store_quarantined(rows, path)
    later = store_quarantined(rows.selectExpr("*", "'n' AS added"), path)
    assert later.count() == 2 and "added" in later.columns
