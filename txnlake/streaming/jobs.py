"""Streaming versions of the validation, enrichment and aggregation jobs.

State lives in Spark's state store (set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider on a cluster) and in the checkpoint, so every job resumes after a stop.  Result
tables that change by key are kept as change logs (see ``common.read_latest``): each micro-batch
appends only the keys it changed, written per epoch so a replayed epoch replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.money import mean_as_double
from ..functions.timeparts import utc_month
from ..operators.quality import Rule, validate
from ..plans import silver
from ..plans.gold import HIGH_VALUE, transaction_fact
from ..schemas import FACT_COLUMNS, MONEY_SUM
from .common import run, with_trigger, write_epoch


def _start(df: DataFrame, checkpoint_dir: str, available_now: bool, output_mode: str = "append",
           foreach_batch=None, sink_dir: str | None = None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir).outputMode(output_mode)
    writer = with_trigger(writer, available_now)
    if foreach_batch is not None:
        query = writer.foreachBatch(foreach_batch).start()
    else:
        query = writer.format("parquet").start(sink_dir)
    return run(query, available_now)


def validate_stream(rows: DataFrame, rules: list[Rule], silver_dir: str, quarantine_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> StreamingQuery:
    """Check arriving rows against the rules (read once at start); valid rows go to silver,
    rejected rows with their reasons to quarantine (no quarantine output for a clean batch)."""
    checked = validate(rows, rules)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        write_epoch(silver.accepted(batch), silver_dir, epoch_id)
        rejects = silver.rejected(batch)
        if not rejects.isEmpty():
            write_epoch(rejects, quarantine_dir, epoch_id)
        batch.unpersist()

    return _start(checked, checkpoint_dir, available_now, foreach_batch=write)


def enrich_stream(valid_rows: DataFrame, customer_history: DataFrame, account_history: DataFrame, fact_dir: str,
                  checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each arriving valid transaction to the gold fact with its customer's and account's
    current attributes (stream-static left joins; dimensions are read as they stand)."""
    fact = transaction_fact(valid_rows, customer_history, account_history).select(*FACT_COLUMNS)
    return _start(fact, checkpoint_dir, available_now, sink_dir=fact_dir)


def customer_features_stream(fact_rows: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                             high_value: int = HIGH_VALUE) -> StreamingQuery:
    """Per-customer sums kept in state; each micro-batch upserts the customers it changed.

    No watermark: late rows always count, so state keeps one row per customer."""
    state = fact_rows.groupBy("customer_id").agg(
        F.count("txn_id").alias("txn_count"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.count("amount").alias("amount_count"),
        F.max("amount").alias("max_amount"),
        F.max("txn_ts").alias("last_txn_ts"),
        F.count_if(F.col("amount") > high_value).alias("high_value_count"),
    )
    return _start(state, checkpoint_dir, available_now, "update",
                  foreach_batch=lambda b, e: write_epoch(b, table_dir, e))


def risk_summary_stream(fact_rows: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                        alert_above: int = 50_000) -> StreamingQuery:
    """Monthly risk summary kept up to date, with exact distinct counts.

    Distinct transactions and customers are counted through a streaming de-duplication of
    (month, segment, kind, id): the state holds each pair once, spread over all tasks, instead of
    one set per group.  Plain rows carry the sums.  Both feed one aggregation by (month, segment)
    in update mode; the changed groups are appended to the change log each micro-batch."""
    base = fact_rows.select(utc_month("txn_ts").alias("month"), "segment", "txn_id", "customer_id", "amount")
    ids = base.select(
        "month",
        "segment",
        F.explode(
            F.array(
                F.struct(F.lit("txn").alias("kind"), F.col("txn_id").alias("id")),
                F.struct(F.lit("cust").alias("kind"), F.col("customer_id").cast("string").alias("id")),
            )
        ).alias("_k"),
    ).select("month", "segment", "_k.kind", "_k.id").where(F.col("id").isNotNull())
    firsts = ids.dropDuplicates(["month", "segment", "kind", "id"]).select(
        "month", "segment", "kind", F.lit(None).cast("decimal(18,2)").alias("amount")
    )
    plain = base.select("month", "segment", F.lit("row").alias("kind"), "amount")
    summary = firsts.unionByName(plain).groupBy("month", "segment").agg(
        F.count_if(F.col("kind") == "txn").alias("txn_count"),
        F.count_if(F.col("kind") == "cust").alias("active_customers"),
        F.sum(F.when(F.col("kind") == "row", F.col("amount"))).cast(MONEY_SUM).alias("total_amount"),
        F.count(F.when(F.col("kind") == "row", F.col("amount"))).alias("_n"),
        F.count_if((F.col("kind") == "row") & (F.col("amount") > alert_above)).alias("alert_count"),
    )
    return _start(summary, checkpoint_dir, available_now, "update",
                  foreach_batch=lambda b, e: write_epoch(b, table_dir, e))


def finish_risk_summary(latest: DataFrame) -> DataFrame:
    return latest.select(
        "month", "segment", "txn_count", "active_customers", "total_amount",
        mean_as_double(F.col("total_amount"), F.col("_n")).alias("avg_amount"), "alert_count",
    ).orderBy(F.col("month").desc(), F.col("total_amount").desc_nulls_last())


def hourly_channel_volume_stream(valid_rows: DataFrame, table_dir: str, checkpoint_dir: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Rows and amount per channel in one-hour event-time windows; late rows update their window
    (no watermark), and each micro-batch appends the windows it changed."""
    volume = valid_rows.groupBy(F.window("txn_ts", "1 hour").alias("w"), "channel").agg(
        F.count(F.lit(1)).alias("txn_rows"), F.sum("amount").cast(MONEY_SUM).alias("total_amount")
    ).select(F.col("w.start").alias("window_start"), "channel", "txn_rows", "total_amount")
    return _start(volume, checkpoint_dir, available_now, "update",
                  foreach_batch=lambda b, e: write_epoch(b, table_dir, e))


def daily_totals_watermarked_stream(valid_rows: DataFrame, sink_dir: str, checkpoint_dir: str,
                                    lateness: str = "2 days", available_now: bool = True) -> StreamingQuery:
    """Daily totals per channel, emitted once the event-time watermark (latest transaction time
    seen minus ``lateness``) passes the end of the day; rows arriving after their day closed are
    dropped.  Bounded state: a day is forgotten once emitted."""
    totals = (
        valid_rows.withWatermark("txn_ts", lateness)
        .groupBy(F.window("txn_ts", "1 day").alias("w"), "channel")
        .agg(F.count(F.lit(1)).alias("txn_rows"), F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
        .select(F.to_date(F.col("w.start")).alias("day"), "channel", "txn_rows", "total_amount")
    )
    return _start(totals, checkpoint_dir, available_now, "append", sink_dir=sink_dir)


def first_arrivals_stream(rows: DataFrame, key: str, order: list[str], sink_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Pass each key once, at its first arrival (the smallest ``order`` within its first
    micro-batch), dropping later repeats however late they come.

    A streaming aggregation per key keeps the earliest row and the first and last micro-batch
    time the key was seen; a key is emitted in the micro-batch where those two are equal, which is
    the batch it first appeared in.  State is one small row per key, in the state store."""
    others = [c for c in rows.columns if c not in order and c != key]
    seen = rows.where(F.col(key).isNotNull()).withColumn("_seen_at", F.current_timestamp())
    firsts = seen.groupBy(key).agg(
        F.min(F.struct(*[F.col(c) for c in order + others])).alias("_first"),
        F.min("_seen_at").alias("_first_seen"),
        F.max("_seen_at").alias("_last_seen"),
    )
    columns = rows.columns

    def emit(batch: DataFrame, epoch_id: int) -> None:
        new = batch.where(F.col("_first_seen") == F.col("_last_seen"))
        write_epoch(new.select(key, *[F.col(f"_first.{c}").alias(c) for c in order + others]).select(*columns),
                    sink_dir, epoch_id)

    return _start(firsts, checkpoint_dir, available_now, "update", foreach_batch=emit)
