"""Gold data products: the enriched transaction fact and per-customer features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import mean_as_double
from ..functions.timeparts import utc_timestamp
from ..operators.history import scd2_current
from ..schemas import FACT_COLUMNS, FACT_TXN_COLUMNS, MONEY, MONEY_SUM, VALID_FROM, VALID_TO
from ..sources.tables import read_snapshot, snapshot_notes, write_snapshot

HIGH_VALUE = 10_000


def transaction_fact(
    txns: DataFrame,
    customer_history: DataFrame,
    account_history: DataFrame,
    extra_columns: list[str] | None = None,
) -> DataFrame:
    """Every transaction with its customer's and account's CURRENT attributes.

    Left joins keep transactions without a match (NULL attributes).  Current versions are unique
    per key, so the row count never changes.  The joins are plain equi-joins: Spark broadcasts the
    dimension when its measured size allows and otherwise shuffles, with adaptive skew splitting
    for a hot customer or account.  ``extra_columns`` carries more transaction columns along."""
    customers = scd2_current(customer_history).select("customer_id", "customer_name", "segment")
    accounts = scd2_current(account_history).select("account_id", "account_type", "balance")
    base = txns.select(*FACT_TXN_COLUMNS, *(extra_columns or []))
    fact = base.join(customers, "customer_id", "left").join(accounts, "account_id", "left")
    return fact.select(*FACT_COLUMNS, *(extra_columns or []))


def transaction_fact_as_of(
    txns: DataFrame,
    customer_history: DataFrame,
    account_history: DataFrame,
) -> DataFrame:
    """The fact with the versions valid at each transaction's time (point-in-time join).

    An equi-join on the key with the validity interval as a residual condition: a key has one
    version per extract that changed it, so each transaction meets only its key's few versions,
    and at most one of them matches.  A transaction before the key's first version gets NULLs."""
    t = txns.select(*FACT_TXN_COLUMNS).alias("t")
    c = customer_history.select("customer_id", "customer_name", "segment", VALID_FROM, VALID_TO).alias("c")
    a = account_history.select("account_id", "account_type", "balance", VALID_FROM, VALID_TO).alias("a")

    def valid_at(side: str):
        return (F.col(f"{side}.{VALID_FROM}") <= F.col("t.txn_ts")) & (
            F.col(f"{side}.{VALID_TO}").isNull() | (F.col("t.txn_ts") < F.col(f"{side}.{VALID_TO}"))
        )

    joined = t.join(c, (F.col("t.customer_id") == F.col("c.customer_id")) & valid_at("c"), "left").join(
        a, (F.col("t.account_id") == F.col("a.account_id")) & valid_at("a"), "left"
    )
    return joined.select(
        *[F.col(f"t.{x}") for x in FACT_TXN_COLUMNS],
        F.col("c.customer_name"),
        F.col("c.segment"),
        F.col("a.account_type"),
        F.col("a.balance"),
    )


def feature_state(fact: DataFrame, high_value: int = HIGH_VALUE) -> DataFrame:
    """Mergeable per-customer sums behind the features (one row per customer_id)."""
    return fact.groupBy("customer_id").agg(
        F.count("txn_id").alias("txn_count"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.count("amount").alias("amount_count"),
        F.max("amount").alias("max_amount"),
        F.max("txn_ts").alias("last_txn_ts"),
        F.count_if(F.col("amount") > high_value).alias("high_value_count"),
    )


def merge_feature_state(stored: DataFrame, batch_state: DataFrame) -> DataFrame:
    """Combine stored per-customer sums with those of a new batch (full outer join by customer)."""
    s, b = stored.alias("s"), batch_state.alias("b")
    joined = s.join(b, F.col("s.customer_id").eqNullSafe(F.col("b.customer_id")), "full_outer")

    def add(c: str):
        return (F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))).alias(c)

    def total():
        both = F.coalesce(F.col("s.total_amount"), F.lit(0)) + F.coalesce(F.col("b.total_amount"), F.lit(0))
        none = F.col("s.total_amount").isNull() & F.col("b.total_amount").isNull()
        return F.when(none, F.lit(None)).otherwise(both).cast(MONEY_SUM).alias("total_amount")

    return joined.select(
        F.coalesce(F.col("s.customer_id"), F.col("b.customer_id")).alias("customer_id"),
        add("txn_count").cast("bigint"),
        total(),
        add("amount_count").cast("bigint"),
        F.greatest(F.col("s.max_amount"), F.col("b.max_amount")).cast(MONEY).alias("max_amount"),
        F.greatest(F.col("s.last_txn_ts"), F.col("b.last_txn_ts")).alias("last_txn_ts"),
        add("high_value_count").cast("bigint"),
    )


def finish_features(state: DataFrame, processed_at) -> DataFrame:
    """Features from the per-customer sums: the mean is total over non-NULL amounts."""
    return state.select(
        "customer_id",
        "txn_count",
        "total_amount",
        mean_as_double(F.col("total_amount"), F.col("amount_count")).alias("avg_amount"),
        "max_amount",
        "last_txn_ts",
        "high_value_count",
        utc_timestamp(processed_at).alias("_processed_at"),
    )


def customer_features(fact: DataFrame, processed_at, high_value: int = HIGH_VALUE) -> DataFrame:
    """Per-customer count, total, mean, maximum, last time and high-value count.

    One aggregation with map-side partial sums, so a hot customer costs no more than others."""
    return finish_features(feature_state(fact, high_value), processed_at)


def customer_features_as_of(fact: DataFrame, at, high_value: int = HIGH_VALUE) -> DataFrame:
    """Features from the transactions that happened and had landed strictly before ``at``, stamped with
    ``at``: what a model trained at that instant could have known.  ``fact`` needs ``landed_at``."""
    cutoff = utc_timestamp(at)
    known = fact.where((F.col("txn_ts") < cutoff) & (F.col("landed_at") < cutoff))
    return finish_features(feature_state(known, high_value), at)


def upsert_features(fact_batch: DataFrame, batch_id: str, table_dir: str, processed_at,
                    high_value: int = HIGH_VALUE) -> DataFrame:
    """Merge a new batch of fact rows into the stored features instead of recomputing history.

    The table keeps mergeable per-customer sums as snapshots; each merge writes the next snapshot
    from the previous one and the batch's sums (one full outer join by customer), noting the
    batch id.  A batch already merged is skipped, so replays change nothing."""
    spark = fact_batch.sparkSession
    if batch_id in snapshot_notes(spark, table_dir):
        return current_features(spark, table_dir, processed_at)
    stored = read_snapshot(spark, table_dir)
    batch_state = feature_state(fact_batch, high_value)
    state = batch_state if stored is None else merge_feature_state(stored, batch_state)
    write_snapshot(state, table_dir, note=batch_id)
    return current_features(spark, table_dir, processed_at)


def current_features(spark, table_dir: str, processed_at) -> DataFrame:
    """The features of the latest stored snapshot."""
    return finish_features(read_snapshot(spark, table_dir), processed_at)
