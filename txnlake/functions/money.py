"""Money arithmetic: signed amounts, exact means and rounding half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import CREDIT_LABEL, MONEY_SUM


def signed_amount(amount: str = "amount", txn_type: str = "txn_type", credit_label: str = CREDIT_LABEL) -> Column:
    """+amount for the exact credit label, -amount for anything else (other case, blanks, NULL).

    A NULL amount contributes nothing (0)."""
    sign = F.when(F.col(txn_type).eqNullSafe(F.lit(credit_label)), F.col(amount)).otherwise(-F.col(amount))
    return F.coalesce(sign, F.lit(0))


def as_money_sum(c: Column) -> Column:
    return c.cast(MONEY_SUM)


def mean_as_double(total: Column, count: Column) -> Column:
    """total / count as a double; NULL when the count is zero."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def round_half_away(value: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's HALF_UP on decimals)."""
    return F.round(value, places)


def exact_ratio(part: Column, total: Column) -> Column:
    """part / total of two decimals with whole-number values or cents, rounded once, half away from zero, to 2
    places; NULL for a zero total.

    In hundredths that is (200 * |part| + |total|) / (2 * |total|), rounded down."""
    hundredths = F.call_function("div", F.abs(part) * 200 + F.abs(total), F.nullif(F.abs(total), F.lit(0)) * 2)
    return hundredths.cast("double") / 100 * F.signum(part.cast("double")) * F.signum(total.cast("double"))
