"""Declared schemas of the raw inputs and the column names used across layers."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# The nine columns a transaction landing file carries.
TXN_SOURCE = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("txn_ts", T.TimestampType()),
        T.StructField("amount", MONEY),
        T.StructField("txn_type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
    ]
)

# Landed transactions: the source columns plus the landing file and its landing time.
TXN_LANDED = T.StructType(
    TXN_SOURCE.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

CUSTOMER_EXTRACT = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("tax_id", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

ACCOUNT_EXTRACT = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("balance", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

TXN_COLUMNS = [f.name for f in TXN_LANDED.fields]
FACT_TXN_COLUMNS = ["txn_id", "customer_id", "account_id", "txn_ts", "amount", "txn_type", "channel"]
FACT_COLUMNS = FACT_TXN_COLUMNS + ["customer_name", "segment", "account_type", "balance"]

CUSTOMER_KEY = "customer_id"
CUSTOMER_TRACKED = ["customer_name", "tax_id", "segment", "email", "city"]
ACCOUNT_KEY = "account_id"
ACCOUNT_TRACKED = ["customer_id", "account_type", "balance", "status", "opened_on"]

VALID_FROM, VALID_TO, IS_CURRENT = "_valid_from", "_valid_to", "_is_current"
REJECTED, REASONS = "_rejected", "_rejection_reasons"

# Labels as the source systems type them.
CREDIT_LABEL = "CREDITO"
CHANNELS = ["PIX", "CARTAO", "TED", "BOLETO", "APP", "ATM", "AGENCIA"]
