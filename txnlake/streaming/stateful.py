"""Running figures per account and customer in arrival order, kept across micro-batches and restarts.

Arrival order is given by columns (landing time, file name, transaction id, amount); micro-batches arrive in
that order too.  Each micro-batch adds its own running totals to those stored by the ones before it (see
``common.add_running_totals``).  Amounts are summed as whole cents, so every figure is exact.  Results are
written per micro-batch: read them with ``common.read_appended``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.money import exact_ratio, signed_amount
from .common import add_running_totals, run, with_trigger, write_epoch

ARRIVAL_ORDER = ["landed_at", "file_name", "txn_id", "amount"]
# The type breaks remaining ties, so that the booked balances are reproducible.
BALANCE_ORDER = ARRIVAL_ORDER + ["txn_type"]
BALANCE_COLUMNS = ["account_id", "txn_id", "txn_ts", "landed_at", "txn_type", "amount", "booked_balance"]
ALERT_COLUMNS = ["txn_id", "customer_id", "txn_ts", "landed_at", "amount", "mean_so_far", "ratio"]


def _start(rows: DataFrame, write, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        write(batch, epoch_id)
        batch.unpersist()

    writer = with_trigger(rows.writeStream.option("checkpointLocation", checkpoint_dir), available_now)
    return run(writer.foreachBatch(write_batch).start(), available_now)


def booked_balance_stream(fact_rows: DataFrame, sink_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Each account's balance as booked, row by row in arrival order: the sum of signed amounts
    of the rows arrived so far (credits exactly 'CREDITO' add, anything else subtracts).  A late
    row never changes balances already emitted."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        cents = {"_cents": (signed_amount() * 100).cast("long")}
        rows = add_running_totals(batch, epoch_id, "account_id", BALANCE_ORDER, cents, f"{checkpoint_dir}/totals")
        balance = (F.col("_cents").cast("decimal(28,0)") / F.lit(100)).cast("decimal(28,2)")
        write_epoch(rows.withColumn("booked_balance", balance).select(BALANCE_COLUMNS), sink_dir, epoch_id)

    return _start(fact_rows, write, checkpoint_dir, available_now)


def amount_alerts_stream(fact_rows: DataFrame, sink_dir: str, checkpoint_dir: str, factor: int = 3,
                         available_now: bool = True) -> StreamingQuery:
    """Alert the moment a transaction exceeds ``factor`` times its customer's mean amount so far
    (this row included).  The test ``amount * n > factor * sum`` is exact in whole cents; the
    ratio is rounded half away from zero to 2 places.  Alerts are never withdrawn."""
    cents = (F.col("amount") * 100).cast("long")

    def write(batch: DataFrame, epoch_id: int) -> None:
        values = {"_total": cents, "_count": F.col("amount").isNotNull().cast("long")}
        rows = add_running_totals(batch, epoch_id, "customer_id", ARRIVAL_ORDER, values, f"{checkpoint_dir}/totals")
        scaled, total = cents.cast("decimal(19,0)") * F.col("_count"), F.col("_total").cast("decimal(19,0)")
        found = rows.where(scaled > total * factor).withColumns(
            {"mean_so_far": F.col("_total") / 100.0 / F.col("_count"), "ratio": exact_ratio(scaled, total)}
        )
        write_epoch(found.select(ALERT_COLUMNS), sink_dir, epoch_id)

    return _start(fact_rows.where(F.col("customer_id").isNotNull()), write, checkpoint_dir, available_now)
