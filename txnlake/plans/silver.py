"""Silver layer: rule checks with quarantine, and type-2 history of the registers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.history import prepare_extracts, scd2_build
from ..operators.quality import Rule, validate
from ..schemas import REASONS, REJECTED
from ..sources import fs
from ..sources.tables import append_table, read_table


def validated(df: DataFrame, rules: list[Rule], on_unknown: str = "valid") -> DataFrame:
    """Every input row with ``_rejected`` and ``_rejection_reasons`` (see ``operators.quality``)."""
    return validate(df, rules, on_unknown)


def accepted(checked: DataFrame) -> DataFrame:
    """The valid rows of a checked table, under the original columns."""
    cols = [c for c in checked.columns if c not in (REJECTED, REASONS)]
    return checked.where(~F.col(REJECTED)).select(*cols)


def rejected(checked: DataFrame) -> DataFrame:
    """The rejected rows of a checked table, with their reasons."""
    cols = [c for c in checked.columns if c not in (REJECTED, REASONS)]
    return checked.where(F.col(REJECTED)).select(*cols, REASONS)


def history_input(checked_extracts: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows a history takes from checked extracts, and the rows to quarantine for key conflicts.

    Valid rows only; exact repeats once; a key with differing rows in one extract is taken from
    none of them (reason ``duplicate_key``)."""
    return prepare_extracts(accepted(checked_extracts), [key])


def history_from_extracts(
    checked_extracts: DataFrame,
    key: str,
    tracked: list[str],
    time_col: str = "extracted_at",
) -> tuple[DataFrame, DataFrame]:
    """(history, conflict rows): the type-2 history built from every extract in time order."""
    clean, conflicts = history_input(checked_extracts, key)
    return scd2_build(clean, [key], tracked, time_col), conflicts


def store_quarantined(rejected: DataFrame, table_dir: str) -> DataFrame:
    """Append rejected rows to a quarantine table, with any new columns, and return the table.

    Without rejected rows nothing is written, so a clean source never gets a quarantine table."""
    if not rejected.isEmpty():
        append_table(rejected, table_dir)
    return read_table(rejected.sparkSession, table_dir) if fs.exists(rejected.sparkSession, table_dir) else rejected
