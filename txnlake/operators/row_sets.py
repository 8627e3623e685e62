"""Quality rules that no single row can show: a key that occurs again later, and a key missing elsewhere.

Each rule is reduced to the keys that break it, which are few in a sound table, before the rows are met with
them.  Counting keys combines rows before the shuffle, so a key that holds a large share of the rows does no harm.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import REASONS, REJECTED


@dataclass(frozen=True)
class LatestOnly:
    """Only the latest row of each ``key`` passes, by ``order`` (NULL lowest); of fully equal rows, one does."""

    name: str
    key: str
    order: tuple[str, ...]


@dataclass(frozen=True)
class KnownKey:
    """The value of ``key`` must occur in the column of that name in ``known``; NULL passes if ``null_passes``."""

    name: str
    key: str
    known: DataFrame
    null_passes: bool = True


def _with_latest_only(rows: DataFrame, rule: LatestOnly, at: str, out: str) -> DataFrame:
    # Rows with a key are met with the repeated keys, then with the latest rows.  Both joins start from the same rows, so
    # these are shuffled once; rows without a key always pass and stay where they are.
    keyed, others = rows.where(F.col(rule.key).isNotNull()), rows.where(F.col(rule.key).isNull())
    counts = keyed.groupBy(rule.key).agg(F.count(F.lit(1)).alias("_n"))
    repeated = counts.where("_n > 1").select(rule.key)
    among = keyed.join(repeated, rule.key, "left_semi")
    latest = among.groupBy(F.col(rule.key).alias("_key")).agg(F.max(F.struct(*rule.order, at)).alias("_latest"))
    latest = latest.select("_key", F.col(f"_latest.{at}").alias("_kept"))
    joined = keyed.join(latest, F.col(rule.key) == F.col("_key"), "left")
    broken = F.col("_kept").isNotNull() & (F.col("_kept") != F.col(at))
    return joined.withColumn(out, broken).drop("_key", "_kept").unionByName(others.withColumn(out, F.lit(False)))


def _with_known_key(rows: DataFrame, keys: DataFrame, rule: KnownKey, out: str) -> DataFrame:
    used = keys.select(rule.key).where(F.col(rule.key).isNotNull()).distinct()
    unknown = used.join(rule.known.select(rule.key), rule.key, "left_anti").select(F.col(rule.key).alias("_key"))
    joined = rows.join(unknown, F.col(rule.key) == F.col("_key"), "left")
    missing = F.lit(False) if rule.null_passes else F.col(rule.key).isNull()
    return joined.withColumn(out, F.col("_key").isNotNull() | missing).drop("_key")


def validate_together(df: DataFrame, rules: list[LatestOnly | KnownKey], row_id: Column) -> DataFrame:
    """``df`` with ``_rejected`` and ``_rejection_reasons``, the names of the broken rules in the order given.

    Every rule looks at all rows, also at those that break another.  ``row_id`` tells equal rows apart: it must be
    unique and stay the same when ``df`` is read again, like the place of a row in its file."""
    rows = df.withColumn("_at", row_id)
    for i, rule in enumerate(rules):
        if isinstance(rule, LatestOnly):
            rows = _with_latest_only(rows, rule, "_at", f"_broken{i}")
        else:
            rows = _with_known_key(rows, df, rule, f"_broken{i}")
    names = [F.when(F.col(f"_broken{i}"), F.lit(rule.name)) for i, rule in enumerate(rules)]
    reasons = F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")
    return rows.withColumn(REASONS, reasons).select(*df.columns, (F.size(REASONS) > 0).alias(REJECTED), REASONS)
