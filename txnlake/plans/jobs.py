"""Job entry points: each takes a Spark session and the folder of raw tables (``<name>.parquet``
for txn_landing, customer_extracts, account_extracts, quality_rules and fraud_reports) and returns
the job's result as a DataFrame.

Jobs that need silver or gold tables get them from ``Lake.open``, which builds each table
once per raw folder and session when it is first read; the job then reads the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lineage import add_lineage, add_row_hash
from ..operators import history as scd
from ..operators import sketches
from ..operators.quality import flag_violations as _flag
from ..operators.quality import load_rules, quality_counts
from ..operators.quality import quarantine_rows as _quarantine
from ..operators.quality import rejection_reasons as _reasons
from ..operators.quality import valid_rows as _valid
from ..schemas import CUSTOMER_KEY, CUSTOMER_TRACKED, VALID_FROM, VALID_TO
from ..session import new_work_dir, use_lake_conventions
from ..sources.tables import overwrite_table, read_snapshot, write_snapshot
from . import analytics, cross_checks, fraud, gold, reports, sessions, silver, star, training
from .lake import PROCESSED_AT, Lake, read_raw

AS_OF_DATE = "2025-01-01"
LINEAGE_RUN = ("run-0001", "2025-01-02T03:04:05+00:00")
FIRST_EXTRACT = "cust-2023-01"
APPLIED_EXTRACT = "cust-2024-07"
AS_OF_INSTANT = "2024-01-01T02:00:00+00:00"
UPSERT_ORDER = ["landed_at", "file_name", "amount"]
UNKNOWN_RULES = ["txn_non_positive_amount", "txn_unknown_type", "txn_time_after_landing"]
HISTORY_COLUMNS = [CUSTOMER_KEY, *CUSTOMER_TRACKED]


def _lake(spark: SparkSession, source_dir: str) -> Lake:
    return Lake.open(spark, source_dir, PROCESSED_AT)


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    use_lake_conventions(spark)
    return read_raw(spark, source_dir, name)


def _rules(spark: SparkSession, source_dir: str, table: str, **kw):
    return load_rules(_raw(spark, source_dir, "quality_rules"), table, **kw)


# --- silver -----------------------------------------------------------------------------------


def validate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed transaction with its verdict and reasons (valid rows are silver)."""
    return _lake(spark, source_dir).checked("txn_landing")


def validate_customer_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer extract row with its verdict and reasons."""
    return _lake(spark, source_dir).checked("customer_extracts")


def validate_account_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account extract row with its verdict and reasons."""
    return _lake(spark, source_dir).checked("account_extracts")


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of the customer register from the valid rows of every extract."""
    return _lake(spark, source_dir).customer_history()


def account_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of the account register from the valid rows of every extract."""
    return _lake(spark, source_dir).account_history()


def flag_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed transactions flagged by three rules, undetermined rows flagged too."""
    rules = _rules(spark, source_dir, "txn_landing", active_only=False, names=UNKNOWN_RULES)
    return _flag(_raw(spark, source_dir, "txn_landing"), rules, on_unknown="quarantine")


def rejection_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed transactions with the names of every rule (active or not) they break."""
    rules = _rules(spark, source_dir, "txn_landing", active_only=False)
    return _reasons(_raw(spark, source_dir, "txn_landing"), rules)


def valid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed transactions passing three rules, undetermined rows dropped."""
    rules = _rules(spark, source_dir, "txn_landing", active_only=False, names=UNKNOWN_RULES)
    return _valid(_raw(spark, source_dir, "txn_landing"), rules, on_unknown="drop")


def quarantine_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account extract rows breaking an active rule, with reasons, as the quarantine table then holds them."""
    rejected = _quarantine(_raw(spark, source_dir, "account_extracts"), _rules(spark, source_dir, "account_extracts"))
    return silver.store_quarantined(rejected, new_work_dir(spark, "account-quarantine"))


def quality_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted, quarantined and undetermined counts per raw table under its active rules."""
    out = None
    for table in ("txn_landing", "customer_extracts", "account_extracts"):
        counts = quality_counts(_raw(spark, source_dir, table), _rules(spark, source_dir, table))
        counts = counts.select(F.lit(table).alias("table_name"), "*")
        out = counts if out is None else out.unionByName(counts)
    return out


def add_lineage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed transactions stamped with the lineage of a fixed run."""
    batch_id, run_ts = LINEAGE_RUN
    return add_lineage(_raw(spark, source_dir, "txn_landing"), batch_id, run_ts)


def add_row_hash_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer extract rows with their SHA-256 fingerprint."""
    return add_row_hash(_raw(spark, source_dir, "customer_extracts"))


# --- dimension history ------------------------------------------------------------------------


def _extract_time(extracts: DataFrame, batch_id: str):
    """The extraction instant of one extract, as a timestamp literal (read as epoch micros)."""
    micros = extracts.where(F.col("batch_id") == batch_id).agg(F.min(F.unix_micros("extracted_at"))).first()[0]
    if micros is None:
        raise ValueError(f"no extract {batch_id!r}")
    return F.timestamp_micros(F.lit(micros))


def scd2_init_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the customer history from the first extract, rows taken as they come."""
    extracts = _raw(spark, source_dir, "customer_extracts")
    first = extracts.where(F.col("batch_id") == FIRST_EXTRACT)
    return scd.scd2_init(first, _extract_time(extracts, FIRST_EXTRACT), HISTORY_COLUMNS)


def _history_before(lake: Lake, batch_id: str) -> tuple[DataFrame, DataFrame, object]:
    """History from the extracts before ``batch_id``, that extract's prepared rows, and its time."""
    clean, _ = silver.history_input(lake.checked("customer_extracts"), CUSTOMER_KEY)
    at = _extract_time(lake.raw("customer_extracts"), batch_id)
    before = clean.where(F.col("extracted_at") < at)
    history = scd.scd2_build(before, [CUSTOMER_KEY], CUSTOMER_TRACKED)
    batch = clean.where(F.col("batch_id") == batch_id)
    return history, batch, at


def scd2_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the July 2024 extract that change a customer's current version."""
    history, batch, _ = _history_before(_lake(spark, source_dir), APPLIED_EXTRACT)
    return scd.scd2_changes(history, batch, [CUSTOMER_KEY], CUSTOMER_TRACKED)


def scd2_apply_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer history after merging the July 2024 extract with a plain (not NULL-safe) comparison."""
    lake = _lake(spark, source_dir)
    history, batch, at = _history_before(lake, APPLIED_EXTRACT)
    table = new_work_dir(spark, "customer-history")
    write_snapshot(history, table)
    before = read_snapshot(spark, table)
    merged = scd.scd2_apply(before, batch.select(*HISTORY_COLUMNS), [CUSTOMER_KEY], CUSTOMER_TRACKED, at, null_safe=False)
    write_snapshot(merged, table)  # the next snapshot: a path other than the one read
    return read_snapshot(spark, table)


def scd2_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every customer."""
    return scd.scd2_current(_lake(spark, source_dir).customer_history()).select(*HISTORY_COLUMNS, VALID_FROM)


def scd2_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension as it stood at 2024-01-01 02:00 UTC."""
    return scd.scd2_as_of(_lake(spark, source_dir).customer_history(), AS_OF_INSTANT).select(
        *HISTORY_COLUMNS, VALID_FROM, VALID_TO
    )


def customer_extract_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer key of each extract classified against the previous extract."""
    lake = _lake(spark, source_dir)
    clean, _ = silver.history_input(lake.checked("customer_extracts"), CUSTOMER_KEY)
    return reports.extract_diff(clean, CUSTOMER_KEY, CUSTOMER_TRACKED, lake.raw("customer_extracts"))


def customer_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute-level change log of the customer history."""
    return scd.change_log(_lake(spark, source_dir).customer_history(), [CUSTOMER_KEY], CUSTOMER_TRACKED)


def segment_migration_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers moving between segments at each extract."""
    return analytics.segment_migration_matrix(_lake(spark, source_dir).customer_history())


def segment_population_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per segment at the start of every month of 2023 and 2024."""
    return analytics.segment_population_monthly(_lake(spark, source_dir).customer_history(), "2023-01-01", "2024-12-01")


# --- gold ---------------------------------------------------------------------------------------


def transaction_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold fact: valid transactions with current customer and account attributes."""
    return _lake(spark, source_dir).fact()


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer behaviour features over the fact."""
    return _lake(spark, source_dir).features()


def transaction_fact_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with the dimension versions valid at each transaction's time."""
    lake = _lake(spark, source_dir)
    return gold.transaction_fact_as_of(lake.silver_txns(), lake.customer_history(), lake.account_history())


# --- analytics ----------------------------------------------------------------------------------


def monthly_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly total per customer and its mean over the last three active months."""
    return analytics.monthly_moving_average(_lake(spark, source_dir).fact())


def amount_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions above three times their customer's mean amount."""
    return analytics.amount_anomalies(_lake(spark, source_dir).fact())


def amount_anomalies_with_stddev(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount anomalies with the customer's standard deviation and z-score."""
    return analytics.amount_anomalies(_lake(spark, source_dir).fact(), with_stddev=True)


def transaction_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes since the same customer's previous transaction."""
    return analytics.transaction_gaps(_lake(spark, source_dir).fact())


def segment_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of customers by total amount within their current segment."""
    lake = _lake(spark, source_dir)
    return analytics.segment_ranking(lake.fact(), lake.customer_history())


def top_customers_per_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest ranks of each segment."""
    return analytics.top_customers_per_segment(segment_ranking(spark, source_dir))


def inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers idle for more than 90 days before 2025-01-01, or never active."""
    lake = _lake(spark, source_dir)
    return analytics.inactive_customers(lake.fact(), lake.customer_history(), AS_OF_DATE)


def running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative signed amount per account after each transaction."""
    return analytics.running_balance(_lake(spark, source_dir).fact())


def monthly_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly distinct transactions and customers, volume, mean and alerts per segment."""
    return analytics.monthly_risk_summary(_lake(spark, source_dir).fact())


def high_value_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions above 50,000 with customer context."""
    return analytics.high_value_alerts(_lake(spark, source_dir).fact())


def daily_account_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-of-day balance per account for every day it moved."""
    return analytics.daily_account_balances(_lake(spark, source_dir).fact())


def monthly_segment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume by month, segment and channel with subtotals and a grand total."""
    return analytics.monthly_segment_rollup(_lake(spark, source_dir).fact())


def monthly_channel_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per month with each channel's amount side by side."""
    return analytics.monthly_channel_pivot(_lake(spark, source_dir).fact())


def account_balance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported balance of each current account against the net of its transactions."""
    lake = _lake(spark, source_dir)
    return analytics.account_balance_reconciliation(lake.fact(), lake.account_history())


def fact_orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with unknown customer, unknown account or an account owned by someone else."""
    lake = _lake(spark, source_dir)
    return analytics.fact_orphan_report(lake.fact(), lake.customer_history(), lake.account_history())


def customer_profile_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per current customer."""
    lake = _lake(spark, source_dir)
    ranking = analytics.segment_ranking(lake.fact(), lake.customer_history())
    return analytics.customer_profile_snapshot(
        lake.customer_history(), lake.account_history(), lake.features(), ranking, AS_OF_DATE
    )


def fraud_rate_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of transactions reported and confirmed as fraud, per segment."""
    lake = _lake(spark, source_dir)
    return analytics.fraud_rate_by_segment(lake.fact(), lake.raw("fraud_reports"))


def anomaly_hit_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed-fraud share among anomaly-flagged transactions and among the rest."""
    lake = _lake(spark, source_dir)
    return analytics.anomaly_hit_rate(lake.fact(), lake.raw("fraud_reports"))


# --- reports over landed and checked rows -------------------------------------------------------


def quarantine_reason_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected transactions per broken rule and landing month."""
    lake = _lake(spark, source_dir)
    return reports.quarantine_reason_summary(lake.checked("txn_landing"), _rules(spark, source_dir, "txn_landing"))


def ingest_batch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: rows read, accepted, quarantined, distinct, landing window."""
    return reports.ingest_batch_audit(_lake(spark, source_dir).checked("txn_landing"))


def conflicting_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids delivered with different contents."""
    return reports.conflicting_transaction_ids(_raw(spark, source_dir, "txn_landing"))


def transactions_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver transactions keyed by id, each holding its latest landed version."""
    table, rows = new_work_dir(spark, "silver-transactions"), _lake(spark, source_dir).silver_txns()
    period = F.date_trunc("year", "landed_at")
    periods = sorted((r.p for r in rows.select(period.alias("p")).distinct().collect()), key=str)
    if not periods:
        return rows
    for p in [*periods, periods[0]]:  # one merge for each landing year; the first comes twice, as after a retry
        batch = rows.where(period.eqNullSafe(F.lit(p)))
        reports.store_versions(batch, table, str(p)[:10])
    return reports.latest_versions(spark, table, "txn_id", UPSERT_ORDER)


def late_arrivals_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per transaction month, valid rows and amount landed after the month closed."""
    return reports.late_arrivals_by_month(_lake(spark, source_dir).silver_txns())


def landing_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day: rows, rows a day behind, future-dated rows and the worst lag."""
    return reports.landing_freshness(_raw(spark, source_dir, "txn_landing"))


# --- sketches and the fraud model ---------------------------------------------------------------


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly distinct transactions and customers per segment from HLL sketches."""
    return sketches.monthly_active_sketch_summary(_lake(spark, source_dir).fact())


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate amount quantiles per segment."""
    return sketches.amount_quantiles_by_segment(_lake(spark, source_dir).fact())


def approx_top_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts carrying more than 1% of the fact rows, with approximate counts."""
    return sketches.heavy_hitters(_lake(spark, source_dir).fact(), "account_id", "approx_rows")


def fraud_scoring_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the fraud score on rows before July 2024 and score the later rows."""
    lake = _lake(spark, source_dir)
    return fraud.train_and_score(
        lake.fact(),
        lake.raw("fraud_reports"),
        lake.path("gold", "fraud_model"),
        lake.path("gold", "fraud_scores"),
        lake.path("gold", "fraud_features"),
    )



FEATURES_CUTOFF = "2024-07-01T00:00:00+00:00"
STATUS_AS_OF = "2025-01-01T00:00:00+00:00"


def customer_features_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer features from the transactions known before 2024-07-01 UTC, for training models."""
    return gold.customer_features_as_of(_lake(spark, source_dir).fact_with_lineage(), FEATURES_CUTOFF)


def account_status_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds each account spent in each status up to 2025-01-01 UTC, from the account history."""
    return analytics.status_durations(_lake(spark, source_dir).account_history(), STATUS_AS_OF)


def landing_file_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected against landed files per source node and six-hour slot."""
    return reports.landing_reconciliation(_raw(spark, source_dir, "txn_landing"))


def late_extract_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the second newest customer extract, arriving last, into the stored history; returns the versions it
    changed, so that dependent reports can be redone."""
    checked = _lake(spark, source_dir).checked("customer_extracts")
    # A register has a handful of extracts.
    order = checked.groupBy("batch_id").agg(F.min("extracted_at").alias("at")).orderBy(F.desc("at")).limit(2).collect()
    is_late = F.col("batch_id").eqNullSafe(F.lit(order[-1].batch_id if len(order) > 1 else "no late extract"))
    work = new_work_dir(spark, "late-extract")
    history, _ = silver.history_from_extracts(checked.where(~is_late), CUSTOMER_KEY, CUSTOMER_TRACKED)
    write_snapshot(history, f"{work}/history")
    before = read_snapshot(spark, f"{work}/history")

    late, conflicts = silver.history_input(checked.where(is_late), CUSTOMER_KEY)
    silver.store_quarantined(silver.rejected(checked.where(is_late)).unionByName(conflicts), f"{work}/quarantine")
    extracts, _ = silver.history_input(checked, CUSTOMER_KEY)
    write_snapshot(scd.scd2_backfill(before, extracts, late, [CUSTOMER_KEY], CUSTOMER_TRACKED), f"{work}/history")
    return scd.history_changes(before, read_snapshot(spark, f"{work}/history"), [CUSTOMER_KEY])


def gold_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star schema's fact, with keys of the customer and account versions valid at each transaction."""
    lake = _lake(spark, source_dir)
    return star.build_star(lake.silver_txns(), lake.customer_history(), lake.account_history(), lake.path("gold", "star"))


def fraud_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled transactions with their customer's activity before that moment, as stored for training."""
    lake = _lake(spark, source_dir)
    latest = reports.latest_by_key(lake.silver_txns(), "txn_id", UPSERT_ORDER)
    table = new_work_dir(spark, "fraud-training")
    overwrite_table(training.training_set(latest, lake.customer_history(), lake.raw("fraud_reports")), table)
    return spark.read.parquet(table)


def cross_row_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid transactions checked for repeated ids, unknown customers and unknown accounts, as stored."""
    lake = _lake(spark, source_dir)
    checked = cross_checks.cross_checked(lake.silver_txns(), lake.customer_history(), lake.account_history())
    return cross_checks.store_cross_checked(checked, new_work_dir(spark, "cross-checked"))


def customer_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's sessions of transactions no more than 30 minutes apart."""
    return sessions.sessions(sessions.session_pieces(_lake(spark, source_dir).fact()))
