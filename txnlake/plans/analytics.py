"""Analytics over the gold fact and the silver histories.

Each function takes DataFrames and returns a DataFrame.  Amount sums stay ``decimal(28,2)``; means
are the exact decimal sum divided by the count of non-NULL amounts, as a double.

Scale notes: every per-customer or per-account statistic is an aggregation (map-side partial
sums, so a hot key costs nothing extra) joined back on the key, which adaptive execution splits
when a key is skewed.  Ordered scans over a customer or account (previous transaction, running
balance) use ``operators.ordered``, which splits heavy keys into ordered sub-ranges.  Ranking
inside a segment uses ``dense_rank_within`` for the same reason.  Windows that remain are over
already-aggregated rows with a small bound per key (months or days of one customer or account).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import exact_ratio, mean_as_double, signed_amount
from ..functions.timeparts import date_literal, utc_date, utc_midnight, utc_month, utc_timestamp
from ..operators.history import scd2_current, version_pairs
from ..operators.ordered import dense_rank_within, previous_row, running_total
from ..schemas import CHANNELS, CREDIT_LABEL, MONEY_SUM, VALID_FROM, VALID_TO
from ..session import work_root

ALERT_ABOVE = 50_000


def _money_sum(c: Column | str) -> Column:
    return F.sum(c).cast(MONEY_SUM)


# --- the seven reference analytics --------------------------------------------------------------


def monthly_moving_average(fact: DataFrame, periods: int = 3) -> DataFrame:
    """Monthly total per customer and its mean over the customer's last ``periods`` active months
    (a row frame: months without activity are skipped, not counted as zero)."""
    monthly = fact.groupBy("customer_id", utc_month("txn_ts").alias("month")).agg(
        _money_sum("amount").alias("month_total")
    )
    frame = Window.partitionBy("customer_id").orderBy("month").rowsBetween(-(periods - 1), 0)
    moving = mean_as_double(F.sum("month_total").over(frame), F.count("month_total").over(frame))
    return monthly.select("customer_id", "month", "month_total", moving.alias("moving_avg"))


def customer_amount_stats(fact: DataFrame, with_stddev: bool = False) -> DataFrame:
    """Per-customer exact total and count of amounts (and optionally the sample deviation)."""
    aggs = [F.sum("amount").alias("_total"), F.count("amount").alias("_n")]
    if with_stddev:
        aggs.append(F.stddev_samp(F.col("amount").cast("double")).alias("customer_stddev"))
    return fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*aggs)


def amount_anomalies(fact: DataFrame, factor: int = 3, with_stddev: bool = False) -> DataFrame:
    """Transactions above ``factor`` times their customer's mean amount, largest ratio first.

    The test ``amount > factor * mean`` is evaluated exactly as ``amount * n > factor * total``
    in decimals; the ratio is rounded half away from zero to 2 places and is NULL for a zero mean."""
    stats = customer_amount_stats(fact, with_stddev)
    rows = fact.where(F.col("customer_id").isNotNull()).join(stats, "customer_id")
    flagged = rows.where(F.col("amount") * F.col("_n") > F.lit(factor) * F.col("_total"))
    avg = mean_as_double(F.col("_total"), F.col("_n"))
    ratio = exact_ratio(F.col("amount") * F.col("_n"), F.col("_total"))
    cols = [
        "txn_id",
        "customer_id",
        "txn_ts",
        "amount",
        avg.alias("customer_avg"),
        ratio.alias("ratio"),
    ]
    if with_stddev:
        z = F.when(F.col("customer_stddev") != 0, (F.col("amount").cast("double") - avg) / F.col("customer_stddev"))
        cols += ["customer_stddev", z.alias("z_score")]
    return flagged.select(*cols).orderBy(F.col("ratio").desc_nulls_last())


def transaction_gaps(fact: DataFrame) -> DataFrame:
    """Minutes since the same customer's previous transaction (ordered by time, then id).

    Each timestamp is cut to whole seconds before subtracting; minutes are rounded to 2 places."""
    rows = fact.where(F.col("customer_id").isNotNull()).select("txn_id", "customer_id", "txn_ts")
    with_prev = previous_row(rows, ["customer_id"], ["txn_ts", "txn_id"], ["txn_ts"], prefix="_p_")
    gap = F.round((F.unix_seconds("txn_ts") - F.unix_seconds("_p_txn_ts")) / 60.0, 2)
    return with_prev.where("_has_prev").select(
        "txn_id", "customer_id", "txn_ts", F.col("_p_txn_ts").alias("prev_txn_ts"), gap.alias("gap_minutes")
    )


def customer_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_id").agg(_money_sum("amount").alias("total_amount"))


def segment_ranking(fact: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Dense rank of each customer's total amount within its current segment, largest first."""
    current = scd2_current(customer_history).select("customer_id", "customer_name", "segment")
    totals = customer_totals(fact).join(current, "customer_id")
    # The ranking reads the per-customer totals in several branches; checkpointing them (one row
    # per customer, to the shared checkpoint folder) saves re-aggregating the fact for each.
    work_root(fact.sparkSession)
    totals = totals.checkpoint()
    ranked = dense_rank_within(totals, ["segment"], "total_amount", "segment_rank", descending=True)
    return ranked.select("segment", "customer_id", "customer_name", "total_amount", "segment_rank")


def top_customers_per_segment(ranking: DataFrame, top: int = 10) -> DataFrame:
    """Rows of the segment ranking with rank at most ``top`` (ties all kept)."""
    return ranking.where(F.col("segment_rank") <= top)


def inactive_customers(fact: DataFrame, customer_history: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Current customers idle for more than ``days`` calendar days before ``as_of``, or never
    active.  The last transaction per customer is aggregated before the join."""
    current = scd2_current(customer_history).select("customer_id", "customer_name")
    last = fact.groupBy("customer_id").agg(F.max("txn_ts").alias("last_txn_ts"))
    idle = F.datediff(date_literal(as_of), utc_date("last_txn_ts"))
    joined = current.join(last, "customer_id", "left").withColumn("idle_days", idle)
    return joined.where((F.col("idle_days") > days) | F.col("last_txn_ts").isNull()).select(
        "customer_id", "customer_name", "last_txn_ts", "idle_days"
    )


def running_balance(fact: DataFrame, credit_label: str = CREDIT_LABEL) -> DataFrame:
    """Cumulative signed amount per account, from an opening of zero, in (time, id, amount, type)
    order; only the exact credit label adds."""
    rows = fact.select("account_id", "txn_id", "txn_ts", "txn_type", "amount")
    order = ["txn_ts", "txn_id", "amount", "txn_type"]
    out = running_total(rows, ["account_id"], order, signed_amount(credit_label=credit_label), "running_balance")
    return out.select("account_id", "txn_id", "txn_ts", "txn_type", "amount", "running_balance")


def monthly_risk_summary(fact: DataFrame, alert_above: int = ALERT_ABOVE) -> DataFrame:
    """Per month and segment: distinct transactions and customers, volume, mean ticket and the
    number of rows above the alert threshold; newest month first, then largest volume."""
    summary = fact.groupBy(utc_month("txn_ts").alias("month"), "segment").agg(
        F.count_distinct("txn_id").alias("txn_count"),
        F.count_distinct("customer_id").alias("active_customers"),
        _money_sum("amount").alias("total_amount"),
        F.count("amount").alias("_n"),
        F.count_if(F.col("amount") > alert_above).alias("alert_count"),
    )
    return summary.select(
        "month",
        "segment",
        "txn_count",
        "active_customers",
        "total_amount",
        mean_as_double(F.col("total_amount"), F.col("_n")).alias("avg_amount"),
        "alert_count",
    ).orderBy(F.col("month").desc(), F.col("total_amount").desc_nulls_last())


# --- further reports over the fact --------------------------------------------------------------


def high_value_alerts(fact: DataFrame, alert_above: int = ALERT_ABOVE) -> DataFrame:
    """Fact rows above the alert threshold with customer context and their month."""
    return fact.where(F.col("amount") > alert_above).select(
        "txn_id", "customer_id", "account_id", "txn_ts", "amount", "txn_type", "channel",
        "customer_name", "segment", utc_month("txn_ts").alias("month"),
    )


def daily_account_balances(fact: DataFrame, credit_label: str = CREDIT_LABEL) -> DataFrame:
    """End-of-day balance per account for every day it moved.

    Aggregating to (account, day) first bounds the window to the account's active days."""
    daily = fact.groupBy("account_id", utc_date("txn_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.coalesce(F.sum(signed_amount(credit_label=credit_label)), F.lit(0)).cast(MONEY_SUM).alias("day_net"),
    )
    upto = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "account_id", "day", "day_rows", "day_net", F.sum("day_net").over(upto).cast(MONEY_SUM).alias("closing_balance")
    )


def monthly_segment_rollup(fact: DataFrame) -> DataFrame:
    """Rows and volume by month, segment and channel, with subtotals per (month, segment), per
    month and overall; ``level`` names the grouping (NULL segment or channel stay values)."""
    rolled = fact.rollup(utc_month("txn_ts").alias("month"), "segment", "channel").agg(
        F.count(F.lit(1)).alias("txn_rows"),
        _money_sum("amount").alias("total_amount"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "month_segment_channel")
        .when(F.col("_gid") == 1, "month_segment")
        .when(F.col("_gid") == 3, "month")
        .otherwise("all")
    )
    return rolled.select(level.alias("level"), "month", "segment", "channel", "txn_rows", "total_amount")


def monthly_channel_pivot(fact: DataFrame, channels: list[str] = CHANNELS) -> DataFrame:
    """One row per month with the amount of each known channel side by side, and the rest."""
    known = [F.coalesce(_money_sum(F.when(F.col("channel") == ch, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias(ch.lower()) for ch in channels]
    other = F.coalesce(
        _money_sum(F.when(F.col("channel").isNull() | ~F.col("channel").isin(channels), F.col("amount"))), F.lit(0)
    ).cast(MONEY_SUM).alias("other_channel")
    return fact.groupBy(utc_month("txn_ts").alias("month")).agg(*known, other)


def account_balance_reconciliation(
    fact: DataFrame, account_history: DataFrame, credit_label: str = CREDIT_LABEL
) -> DataFrame:
    """Each current account's reported balance against the net of its fact rows."""
    current = scd2_current(account_history).select("account_id", "customer_id", F.col("balance").alias("reported_balance"))
    net = fact.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_rows"), F.sum(signed_amount(credit_label=credit_label)).alias("_net")
    )
    joined = current.join(net, "account_id", "left")
    txn_net = F.coalesce(F.col("_net"), F.lit(0)).cast(MONEY_SUM)
    return joined.select(
        "account_id",
        "customer_id",
        "reported_balance",
        F.coalesce(F.col("txn_rows"), F.lit(0)).cast("bigint").alias("txn_rows"),
        txn_net.alias("txn_net"),
        (F.col("reported_balance") - txn_net).cast("decimal(29,2)").alias("difference"),
    )


def fact_orphan_report(fact: DataFrame, customer_history: DataFrame, account_history: DataFrame) -> DataFrame:
    """Fact rows with no current customer, no current account, or an account owned by someone
    else; all three kinds are reported, zeros included.  One pass with conditional aggregates."""
    customers = scd2_current(customer_history).select("customer_id", F.lit(True).alias("_has_customer"))
    accounts = scd2_current(account_history).select("account_id", F.col("customer_id").alias("_owner"), F.lit(True).alias("_has_account"))
    rows = fact.select("customer_id", "account_id", "amount").join(customers, "customer_id", "left").join(accounts, "account_id", "left")
    kinds = {
        "no_customer": F.col("_has_customer").isNull(),
        "no_account": F.col("_has_account").isNull(),
        "other_owner": F.col("_owner").isNotNull() & ~F.col("_owner").eqNullSafe(F.col("customer_id")),
    }
    aggs = []
    for name, flag in kinds.items():
        aggs += [
            F.count_if(flag).alias(f"{name}__rows"),
            F.coalesce(_money_sum(F.when(flag, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias(f"{name}__amount"),
            F.count_distinct(F.when(flag, F.col("customer_id"))).alias(f"{name}__customers"),
        ]
    totals = rows.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("kind"),
                F.col(f"{name}__rows").alias("row_count"),
                F.col(f"{name}__amount").alias("amount"),
                F.col(f"{name}__customers").alias("customers"),
            )
            for name in kinds
        ]
    )
    return totals.select(F.inline(entries))


def customer_profile_snapshot(
    customer_history: DataFrame,
    account_history: DataFrame,
    features: DataFrame,
    ranking: DataFrame,
    as_of,
) -> DataFrame:
    """One row per current customer: attributes, features, segment rank, idle days, accounts."""
    current = scd2_current(customer_history).select("customer_id", "customer_name", "segment")
    feats = features.select("customer_id", "txn_count", "total_amount", "last_txn_ts")
    ranks = ranking.select("customer_id", "segment_rank")
    accounts = scd2_current(account_history).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts")
    )
    joined = current.join(feats, "customer_id", "left").join(ranks, "customer_id", "left").join(accounts, "customer_id", "left")
    return joined.select(
        "customer_id",
        "customer_name",
        "segment",
        F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint").alias("txn_count"),
        "total_amount",
        "last_txn_ts",
        "segment_rank",
        F.datediff(date_literal(as_of), utc_date("last_txn_ts")).alias("idle_days"),
        F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts"),
    )


def _report_flags(reports: DataFrame) -> DataFrame:
    """One row per reported txn_id: whether any report confirmed fraud."""
    return reports.groupBy("txn_id").agg(F.max(F.col("is_fraud").cast("int")).cast("boolean").alias("_confirmed"))


def fraud_rate_by_segment(fact: DataFrame, reports: DataFrame) -> DataFrame:
    """Monthly share of distinct transactions reported and confirmed as fraud, per segment."""
    flags = _report_flags(reports)
    rows = fact.select(utc_month("txn_ts").alias("month"), "segment", "txn_id").join(flags, "txn_id", "left")
    out = rows.groupBy("month", "segment").agg(
        F.count_distinct("txn_id").alias("transactions"),
        F.count_distinct(F.when(F.col("_confirmed").isNotNull(), F.col("txn_id"))).alias("reported"),
        F.count_distinct(F.when(F.col("_confirmed"), F.col("txn_id"))).alias("confirmed"),
    )
    return out.withColumn("confirmed_rate", mean_as_double(F.col("confirmed"), F.col("transactions")))


def anomaly_hit_rate(fact: DataFrame, reports: DataFrame, factor: int = 3) -> DataFrame:
    """Confirmed-fraud share among transactions flagged by the anomaly rule and among the rest."""
    flagged = amount_anomalies(fact, factor).select("txn_id").distinct().withColumn("_flagged", F.lit(True))
    ids = fact.where(F.col("txn_id").isNotNull()).select("txn_id").distinct()
    tagged = ids.join(flagged, "txn_id", "left").join(_report_flags(reports), "txn_id", "left")
    summary = tagged.groupBy(F.coalesce(F.col("_flagged"), F.lit(False)).alias("flagged")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("_confirmed")).alias("confirmed")
    )
    both = fact.sparkSession.createDataFrame([(True,), (False,)], "flagged boolean")
    out = both.join(summary, "flagged", "left")
    return out.select(
        "flagged",
        F.coalesce(F.col("transactions"), F.lit(0)).alias("transactions"),
        F.coalesce(F.col("confirmed"), F.lit(0)).alias("confirmed"),
        mean_as_double(F.col("confirmed"), F.col("transactions")).alias("hit_rate"),
    )


# --- reports over the dimension history ---------------------------------------------------------


def segment_migration_matrix(customer_history: DataFrame) -> DataFrame:
    """Moves between segments at each version change (segments as stored, NULL a value)."""
    pairs = version_pairs(customer_history, ["customer_id"], ["segment"])
    moved = pairs.where(~F.col("_prev_segment").eqNullSafe(F.col("segment")))
    return moved.groupBy(
        F.col(VALID_FROM).alias("changed_at"), F.col("_prev_segment").alias("from_segment"), F.col("segment").alias("to_segment")
    ).agg(F.count(F.lit(1)).alias("customers"))


def segment_population_monthly(customer_history: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Customers per segment at 00:00 UTC of the first day of each month in the range.

    Each version is expanded to the month starts it covers (at most the number of months in the
    range), so no cross join with the calendar is needed."""
    lo, hi = date_literal(first_month), date_literal(last_month)
    start_month = F.trunc(utc_date(VALID_FROM), "month")
    starts_exactly = utc_midnight(start_month) == F.col(VALID_FROM)
    first = F.when(starts_exactly, start_month).otherwise(F.add_months(start_month, 1))
    first = F.greatest(first, lo)
    end_month = F.trunc(utc_date(VALID_TO), "month")
    # last month start strictly before _valid_to
    last = F.when(F.col(VALID_TO).isNull(), hi).otherwise(
        F.when(utc_midnight(end_month) < F.col(VALID_TO), end_month).otherwise(F.add_months(end_month, -1))
    )
    last = F.least(last, hi)
    months = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month"))).otherwise(F.array())
    expanded = customer_history.select("segment", F.explode(months).alias("_month"))
    return expanded.groupBy(utc_midnight(F.col("_month")).alias("as_of"), "segment").agg(
        F.count(F.lit(1)).alias("customers")
    )



def status_durations(account_history: DataFrame, as_of) -> DataFrame:
    """Seconds each account spent in each status, from its history up to ``as_of`` (an open
    version counts until then; time after ``as_of`` is not counted)."""
    end = F.least(F.coalesce(F.col(VALID_TO), utc_timestamp(as_of)), utc_timestamp(as_of))
    seconds = F.greatest(F.unix_seconds(end) - F.unix_seconds(VALID_FROM), F.lit(0))
    return account_history.groupBy("account_id", "status").agg(
        F.count(F.lit(1)).alias("versions"), F.sum(seconds).alias("seconds_in_status")
    )
