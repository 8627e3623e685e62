"""Transactions checked against each other and against the registers, after the rules on single rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.row_sets import KnownKey, LatestOnly, validate_together
from ..schemas import REJECTED, TXN_LANDED
from ..sources.tables import overwrite_table
from . import silver

_FIRST = ["landed_at", "file_name", "amount"]
# Later rows of one transaction id, by landing first; the other columns only break ties.
LANDING_ORDER = (*_FIRST, *[c for c in TXN_LANDED.names if c not in _FIRST])


def cross_checked(transactions: DataFrame, customer_history: DataFrame, account_history: DataFrame) -> DataFrame:
    """Every transaction with its verdict: repeated ids but for the latest row, unknown customers and accounts.

    ``transactions`` must be read from files, whose names and row numbers tell equal rows apart."""
    rules = [
        LatestOnly("txn_repeated_id", "txn_id", LANDING_ORDER),
        KnownKey("txn_unknown_customer", "customer_id", customer_history),
        KnownKey("txn_unknown_account", "account_id", account_history, null_passes=False),
    ]
    return validate_together(transactions, rules, F.struct("_metadata.file_path", "_metadata.row_index"))


def store_cross_checked(checked: DataFrame, folder: str) -> DataFrame:
    """Store accepted rows as ``transactions``, rejected ones in ``quarantine`` and both counts in ``counts``.

    The verdicts are worked out once, into ``checked``; returns that table."""
    spark = checked.sparkSession
    overwrite_table(checked, f"{folder}/checked")
    stored = spark.read.schema(checked.schema).parquet(f"{folder}/checked")
    overwrite_table(silver.accepted(stored), f"{folder}/transactions")
    silver.store_quarantined(silver.rejected(stored), f"{folder}/quarantine")
    counts = stored.agg(F.count_if(~F.col(REJECTED)).alias("accepted"), F.count_if(F.col(REJECTED)).alias("quarantined"))
    overwrite_table(counts, f"{folder}/counts")
    return stored
