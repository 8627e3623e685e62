"""Mergeable sketches for cheap distinct counts, quantiles and heavy hitters.

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``) kept per day and segment; a month
  is the union of its days' sketches (``hll_union_agg``), so new days only add sketches;
* quantiles use ``percentile_approx`` (a Greenwald-Khanna summary merged across partitions);
* heavy hitters use ``approx_top_k``, a frequent-items summary of fixed size per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeparts import utc_date
from ..schemas import MONEY_SUM

HLL_LG_K = 14  # 16,384 registers: about 0.8% relative standard error


def daily_sketches(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per (UTC day, segment): HLL sketches of transaction ids and customers, and exact sums."""
    return fact.groupBy(utc_date("txn_ts").alias("day"), "segment").agg(
        # Hashed first: the sketch passes over empty texts, which are ids like any other.
        F.hll_sketch_agg(F.when(F.col("txn_id").isNotNull(), F.xxhash64("txn_id")), lg_k).alias("txn_sketch"),
        F.hll_sketch_agg(F.col("customer_id"), lg_k).alias("customer_sketch"),
        F.sum("amount").alias("total_amount"),
    )


def monthly_active_sketch_summary(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per (month, segment): estimated distinct transactions and active customers (from the union
    of the days' sketches) and the exact total amount."""
    days = daily_sketches(fact, lg_k)
    months = days.groupBy(F.trunc("day", "month").alias("month"), "segment").agg(
        F.hll_union_agg("txn_sketch").alias("txn_sketch"),
        F.hll_union_agg("customer_sketch").alias("customer_sketch"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"),
    )
    return months.select(
        "month",
        "segment",
        F.hll_sketch_estimate("txn_sketch").alias("approx_txn_count"),
        F.hll_sketch_estimate("customer_sketch").alias("approx_active_customers"),
        "total_amount",
    )


def amount_quantiles_by_segment(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of non-NULL amounts per segment (rank error about
    ``n / accuracy``); every value returned is an amount of the group."""
    rows = fact.where(F.col("amount").isNotNull())
    q = rows.groupBy("segment").agg(
        F.count("amount").alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "segment",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitters(
    df: DataFrame, key: str, out: str = "approx_rows", support: float = 0.01, tracked: int = 32_768
) -> DataFrame:
    """Keys holding more than ``support`` of the rows, with approximate counts; NULL counts as a key.

    Spark's own frequent-items sketch tracks ``tracked`` keys and is merged across tasks.  Its counts are off
    by at most about ``3.5 / tracked`` of the rows, and keys are returned from that much below the support."""
    most = int(2 / support)
    found = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(key).isNull()).alias("_nulls"),
        F.expr(f"approx_top_k(`{key}`, {most}, {tracked})").alias("_top"),
    )
    none = F.struct(F.lit(None).cast(df.schema[key].dataType).alias("item"), F.col("_nulls").alias("count"))
    known = F.filter("_top", lambda t: t.item.isNotNull())
    rows = found.select("_n", F.explode(F.concat(known, F.array(none))).alias("_t"))
    least = (support - 3.5 / tracked) * F.col("_n")
    return rows.where((F.col("_t.count") > least) & (F.col("_t.count") > 0)).select(
        F.col("_t.item").alias(key), F.col("_t.count").alias(out)
    )
