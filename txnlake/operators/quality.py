"""Declarative quality rules with quarantine.

A rule is a Spark SQL boolean expression that is true when a row FAILS.  A row breaks a rule when
the predicate is true; a NULL result is not a break.  A row whose predicates are all NULL has an
undetermined outcome, handled by ``on_unknown``:

``"valid"``       the row passes (default);
``"quarantine"``  the row is rejected with the reason ``_undetermined``;
``"drop"``        the row is in neither output.

The rule set is configuration: it is read once on the driver (a handful of rows) and compiled into
one projection, so checking costs a single pass over the data with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import REASONS, REJECTED

UNDETERMINED_REASON = "_undetermined"
_ON_UNKNOWN = ("valid", "quarantine", "drop")


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    severity: str = "error"
    order: int = 0

    def failed(self) -> Column:
        return F.expr(self.predicate)


def load_rules(
    rules: DataFrame,
    target_table: str | None = None,
    *,
    active_only: bool = True,
    names: list[str] | None = None,
) -> list[Rule]:
    """Read a rule table (rule_name, target_table, predicate, severity, rule_order, active).

    Filters by target table, activity and names, and returns the rules in rule_order."""
    selected = rules
    if target_table is not None:
        selected = selected.where(F.col("target_table") == target_table)
    if active_only:
        selected = selected.where(F.col("active"))
    if names is not None:
        selected = selected.where(F.col("rule_name").isin(list(names)))
    rows = selected.select("rule_name", "predicate", "severity", "rule_order").collect()
    out = [Rule(r.rule_name, r.predicate, r.severity, r.rule_order) for r in rows]
    return sorted(out, key=lambda r: (r.order, r.name))


def _check(on_unknown: str) -> None:
    if on_unknown not in _ON_UNKNOWN:
        raise ValueError(f"on_unknown must be one of {_ON_UNKNOWN}, got {on_unknown!r}")


def undetermined(rules: list[Rule]) -> Column:
    """True when every predicate is NULL for the row (never true without rules)."""
    if not rules:
        return F.lit(False)
    return F.coalesce(*[r.failed() for r in rules]).isNull()


def reasons_column(rules: list[Rule], on_unknown: str = "valid") -> Column:
    """Names of the broken rules in rule order, without NULL entries."""
    _check(on_unknown)
    entries = [F.when(r.failed(), F.lit(r.name)) for r in rules]
    if on_unknown == "quarantine" and rules:
        entries.append(F.when(undetermined(rules), F.lit(UNDETERMINED_REASON)))
    if not entries:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*entries))


def rejection_reasons(df: DataFrame, rules: list[Rule], column: str = REASONS) -> DataFrame:
    """Append the list of broken rule names (empty when the row breaks none)."""
    return df.withColumn(column, reasons_column(rules))


def flag_violations(df: DataFrame, rules: list[Rule], on_unknown: str = "valid") -> DataFrame:
    """Append ``_rejected``: true when a rule is broken (or, with ``quarantine``, undetermined)."""
    _check(on_unknown)
    flag = F.size(reasons_column(rules)) > 0
    if on_unknown == "quarantine":
        flag = flag | undetermined(rules)
    return df.withColumn(REJECTED, flag)


def validate(df: DataFrame, rules: list[Rule], on_unknown: str = "valid") -> DataFrame:
    """Append ``_rejected`` and ``_rejection_reasons`` in one projection.

    With ``on_unknown="drop"`` undetermined rows are removed."""
    _check(on_unknown)
    checked = df.withColumn(REASONS, reasons_column(rules, on_unknown)).withColumn(
        REJECTED, F.size(F.col(REASONS)) > 0
    )
    if on_unknown == "drop":
        checked = checked.where(~undetermined(rules))
    return checked


def valid_rows(df: DataFrame, rules: list[Rule], on_unknown: str = "valid") -> DataFrame:
    """Rows that pass, under the original schema."""
    return validate(df, rules, on_unknown).where(~F.col(REJECTED)).select(*df.columns)


def quarantine_rows(df: DataFrame, rules: list[Rule], on_unknown: str = "valid") -> DataFrame:
    """Rows that are rejected, with their reasons."""
    return validate(df, rules, on_unknown).where(F.col(REJECTED)).select(*df.columns, REASONS)


def quality_counts(df: DataFrame, rules: list[Rule], by: list[str] | None = None) -> DataFrame:
    """accepted, quarantined and undetermined row counts (per ``by`` group, if given).

    Accepted includes undetermined rows, so accepted + quarantined is the row count."""
    broken = F.size(reasons_column(rules)) > 0
    aggs = [
        F.count_if(~broken).alias("accepted"),
        F.count_if(broken).alias("quarantined"),
        F.count_if(undetermined(rules)).alias("undetermined"),
    ]
    return df.groupBy(*(by or [])).agg(*aggs)
