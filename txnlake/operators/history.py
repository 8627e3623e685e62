"""Type-2 slowly changing dimensions on plain Parquet (no MERGE needed).

A history holds one row per (key, version) with the dimension columns and the validity columns
``_valid_from`` (inclusive), ``_valid_to`` (exclusive, NULL while open) and ``_is_current``.
A version's end equals its successor's start, so intervals are contiguous and never overlap.

Two ways to build it:

* ``scd2_build`` rebuilds the whole history from every prepared extract in one shuffle by key:
  a window over the key's appearances (ordered by extraction time) opens a version wherever the
  tracked values differ from the previous appearance.  This equals applying the extracts one by
  one in time order, because unchanged and absent keys never change the open version.
* ``scd2_apply`` merges one extract into an existing history with a single full outer join of the
  current versions and the batch; closed history passes through without a shuffle.

Each key holds at most one row per extract, so the windows here never meet a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import utc_timestamp
from ..schemas import IS_CURRENT, VALID_FROM, VALID_TO

DUPLICATE_KEY_REASON = "duplicate_key"
NULL_KEY_REASON = "null_key"


def _differs(left: list[Column], right: list[Column], null_safe: bool = True) -> Column:
    """True when any pair differs: NULL-safely, or (plain comparison) only between non-NULLs."""
    if not left:
        return F.lit(False)
    if null_safe:
        parts = [~a.eqNullSafe(b) for a, b in zip(left, right)]
    else:
        parts = [a.isNotNull() & b.isNotNull() & (a != b) for a, b in zip(left, right)]
    return reduce(lambda x, y: x | y, parts)


def scd2_init(batch: DataFrame, at, columns: list[str] | None = None) -> DataFrame:
    """First load: every row becomes an open, current version starting at ``at``.

    No de-duplication happens here; use ``prepare_extracts`` first for checked input."""
    cols = columns or batch.columns
    return batch.select(
        *cols,
        utc_timestamp(at).alias(VALID_FROM),
        F.lit(None).cast("timestamp").alias(VALID_TO),
        F.lit(True).alias(IS_CURRENT),
    )


def prepare_extracts(
    rows: DataFrame,
    keys: list[str],
    batch_col: str = "batch_id",
) -> tuple[DataFrame, DataFrame]:
    """Split extract rows into the rows a history takes and the rows it must quarantine.

    Exact repeats within a batch count once.  A key with differing rows within one batch is taken
    from none of them: all its rows in that batch go to the second result with the reason
    ``duplicate_key``.  Rows with a NULL key go there with ``null_key``.
    """
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    per_key = Window.partitionBy(batch_col, *keys)  # rows without a key never meet in one task
    counted = rows.where(has_key).dropDuplicates().withColumn("_variants", F.count(F.lit(1)).over(per_key))
    clean = counted.where(F.col("_variants") == 1).drop("_variants")
    conflict_keys = counted.where(F.col("_variants") > 1).select(batch_col, *keys).distinct()
    conflicts = rows.join(conflict_keys, [batch_col, *keys], "left_semi").withColumn(
        "_rejection_reasons", F.array(F.lit(DUPLICATE_KEY_REASON))
    )
    null_keyed = rows.where(~has_key).withColumn("_rejection_reasons", F.array(F.lit(NULL_KEY_REASON)))
    return clean, conflicts.unionByName(null_keyed)


def scd2_build(
    extracts: DataFrame,
    keys: list[str],
    tracked: list[str],
    time_col: str = "extracted_at",
) -> DataFrame:
    """Whole history from prepared extracts (one row per key and extract), in one pass.

    A version opens at a key's first appearance and wherever its tracked values differ
    (NULL-safely, exactly) from its previous appearance; it closes where the next one opens."""
    by_key = Window.partitionBy(*keys).orderBy(time_col)
    prev = [F.lag(c).over(by_key) for c in tracked]
    first = F.lag(F.lit(1)).over(by_key).isNull()
    opened = extracts.select(*keys, *tracked, time_col).withColumn(
        "_opens", first | _differs([F.col(c) for c in tracked], prev)
    )
    versions = opened.where("_opens").select(*keys, *tracked, F.col(time_col).alias(VALID_FROM))
    next_from = F.lead(VALID_FROM).over(Window.partitionBy(*keys).orderBy(VALID_FROM))
    return versions.withColumn(VALID_TO, next_from).withColumn(IS_CURRENT, F.col(VALID_TO).isNull())


def scd2_current(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.where(F.col(IS_CURRENT))


def scd2_as_of(history: DataFrame, at) -> DataFrame:
    """The versions valid at instant ``at``; at a boundary the newer version applies."""
    t = utc_timestamp(at)
    return history.where((F.col(VALID_FROM) <= t) & (F.col(VALID_TO).isNull() | (t < F.col(VALID_TO))))


def scd2_changes(
    history: DataFrame,
    batch: DataFrame,
    keys: list[str],
    tracked: list[str],
    null_safe: bool = True,
) -> DataFrame:
    """Batch rows whose key has a current version that differs in a tracked column."""
    cur = scd2_current(history).select(*keys, *[F.col(c).alias(f"_h_{c}") for c in tracked])
    cond = [batch[k] == cur[k] for k in keys]
    differs = _differs([cur[f"_h_{c}"] for c in tracked], [batch[c] for c in tracked], null_safe)
    return batch.join(cur, cond + [differs], "left_semi")


def check_batch(history: DataFrame | None, batch: DataFrame, keys: list[str], at) -> None:
    """Refuse NULL keys, keys repeated in the batch, and a run older than the newest version.

    One aggregate over the batch and one over the current versions; nothing is collected but
    three numbers."""
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    stats = batch.agg(
        F.count_if(has_null).alias("null_keys"),
        (F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in keys])).alias("repeats"),
    ).first()
    if stats.null_keys:
        raise ValueError(f"batch has {stats.null_keys} rows with a NULL key")
    if stats.repeats:
        raise ValueError(f"batch repeats keys ({stats.repeats} extra rows)")
    if history is not None:
        t = utc_timestamp(at)
        newer = history.where(F.col(VALID_FROM) > t).limit(1).count()
        if newer:
            raise ValueError("batch is older than the newest version already applied")


def scd2_apply(
    history: DataFrame,
    batch: DataFrame,
    keys: list[str],
    tracked: list[str],
    at,
    null_safe: bool = True,
    check: bool = True,
) -> DataFrame:
    """Merge one extract (taken at ``at``) into a history.

    * a new key opens a version at ``at``;
    * a key whose tracked values differ closes its open version at ``at`` and opens a new one with
      the batch's values;
    * unchanged keys, untracked-only changes and absent keys change nothing (no deletes).

    ``null_safe=False`` only counts a change between two non-NULL values, so changes to or from
    NULL are missed, as in a plain ``<>`` comparison.  Applying the latest batch again, or an
    empty batch, leaves the history unchanged.
    """
    if check:
        check_batch(history, batch, keys, at)
    t = utc_timestamp(at)
    closed = history.where(~F.col(IS_CURRENT))
    cur = scd2_current(history).select(
        *keys, *[F.col(c).alias(f"_h_{c}") for c in tracked], F.col(VALID_FROM).alias("_h_from"),
        F.lit(True).alias("_in_h"),
    )
    new = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in tracked], F.lit(True).alias("_in_b"))
    joined = cur.join(new, keys, "full_outer")
    in_h = F.col("_in_h").isNotNull()
    in_b = F.col("_in_b").isNotNull()
    changed = in_h & in_b & _differs(
        [F.col(f"_h_{c}") for c in tracked], [F.col(f"_b_{c}") for c in tracked], null_safe
    )

    def version(prefix: str, start: Column, end: Column, current: bool) -> Column:
        fields = [F.col(f"{prefix}{c}").alias(c) for c in tracked]
        return F.struct(*fields, start.alias(VALID_FROM), end.alias(VALID_TO), F.lit(current).alias(IS_CURRENT))

    no_end = F.lit(None).cast("timestamp")
    emitted = F.array_compact(
        F.array(
            F.when(in_h & ~changed, version("_h_", F.col("_h_from"), no_end, True)),
            F.when(changed, version("_h_", F.col("_h_from"), t, False)),
            F.when(in_b & (~in_h | changed), version("_b_", t, no_end, True)),
        )
    )
    merged = joined.select(*keys, F.inline(emitted))
    return closed.select(*merged.columns).unionByName(merged)


def scd2_backfill(
    history: DataFrame, extracts: DataFrame, late: DataFrame, keys: list[str], tracked: list[str],
    time_col: str = "extracted_at",
) -> DataFrame:
    """Fit a late extract into a history that newer extracts have already shaped.

    ``extracts`` holds the prepared rows of all extracts, the late one included, and ``late`` only its own.  A
    history does not tell in which extracts an unchanged key appeared, so the versions of the keys that ``late``
    holds are built again from their extract rows; all others stay.  Doing it twice changes nothing."""
    touched = late.select(*keys).distinct()
    rebuilt = scd2_build(extracts.join(touched, keys, "left_semi"), keys, tracked, time_col)
    return history.join(touched, keys, "left_anti").select(*rebuilt.columns).unionByName(rebuilt)


def history_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Versions that differ between two states of a history, as in ``after`` (or ``before`` if it lost them), with
    ``change``: added, removed or changed.  A version is known by its keys and start."""
    identity, columns = [*keys, VALID_FROM], before.columns
    others = [c for c in columns if c not in identity]
    old = before.select(*identity, F.struct(*others).alias("_old"))
    new = after.select(*identity, F.struct(*others).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
    )
    found = old.join(new, identity, "full_outer").withColumn("change", change).where("change IS NOT NULL")
    shown = found.withColumn("_shown", F.coalesce("_new", "_old"))
    return shown.select(*[F.col(c) if c in identity else F.col(f"_shown.{c}") for c in columns], "change")


def version_pairs(history: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Each version next to its predecessor: ``<c>`` and ``_prev_<c>`` for every column.

    A key's first version is left out."""
    by_key = Window.partitionBy(*keys).orderBy(VALID_FROM)
    prev = [F.lag(c).over(by_key).alias(f"_prev_{c}") for c in columns]
    marker = F.lag(F.lit(1)).over(by_key).alias("_has_prev")
    paired = history.select(*keys, *columns, VALID_FROM, *prev, marker)
    return paired.where(F.col("_has_prev").isNotNull()).drop("_has_prev")


def change_log(history: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """One row per changed tracked column between consecutive versions of a key:
    ``column_name, old_value, new_value, changed_at`` (values as text, NULL kept)."""
    pairs = version_pairs(history, keys, tracked)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_prev_{c}").cast("string").alias("old_value"),
                F.col(c).cast("string").alias("new_value"),
                (~F.col(f"_prev_{c}").eqNullSafe(F.col(c))).alias("_changed"),
            )
            for c in tracked
        ]
    )
    exploded = pairs.select(*keys, F.col(VALID_FROM).alias("changed_at"), F.inline(entries))
    return exploded.where("_changed").select(*keys, "column_name", "old_value", "new_value", "changed_at")


def audit_history(history: DataFrame, keys: list[str]) -> DataFrame:
    """Broken versioning per key: ``several_current``, ``no_current``, ``overlap``, ``gap`` and
    ``backward``, with the key's number of versions.  Keys with a NULL part are skipped.

    Overlaps are found without comparing all pairs: with versions sorted by start, a version
    overlaps an earlier one exactly when it starts before the latest end seen so far (an open end
    counting as infinity).  Empty or backward intervals intersect nothing."""
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    h = history.where(not_null).select(*keys, VALID_FROM, VALID_TO, IS_CURRENT)
    far = F.lit(253402300799).cast("timestamp")  # 9999-12-31 23:59:59 stands for an open end
    end = F.coalesce(F.col(VALID_TO), far)
    nonempty = F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.col(VALID_FROM))
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy(VALID_FROM, VALID_TO).rowsBetween(Window.unboundedPreceding, -1)
    proper = h.where(nonempty).withColumn("_end", end)
    overlap = (
        proper.withColumn("_max_end", F.max("_end").over(ordered))
        .where(F.col(VALID_FROM) < F.col("_max_end"))
        .select(*keys)
        .distinct()
        .withColumn("problem", F.lit("overlap"))
    )
    starts = h.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col(VALID_FROM).alias("_start")).distinct()
    ends = h.withColumn("_latest_from", F.max(VALID_FROM).over(by_key)).where(F.col(VALID_TO).isNotNull())
    gap = (
        ends.where(F.col("_latest_from") > F.col(VALID_FROM))
        .join(starts, [*[F.col(k) == F.col(f"_s_{k}") for k in keys], F.col(VALID_TO) == F.col("_start")], "left_anti")
        .select(*keys)
        .distinct()
        .withColumn("problem", F.lit("gap"))
    )
    per_key = h.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col(IS_CURRENT)).alias("_currents"),
        F.count_if(F.col(VALID_TO).isNotNull() & (F.col(VALID_TO) <= F.col(VALID_FROM))).alias("_backward"),
    )
    flags = per_key.select(
        *keys,
        F.inline(
            F.array_compact(
                F.array(
                    F.when(F.col("_currents") > 1, F.struct(F.lit("several_current").alias("problem"))),
                    F.when(F.col("_currents") == 0, F.struct(F.lit("no_current").alias("problem"))),
                    F.when(F.col("_backward") > 0, F.struct(F.lit("backward").alias("problem"))),
                )
            )
        ),
    )
    problems = flags.unionByName(overlap).unionByName(gap)
    return problems.join(per_key.select(*keys, "versions"), keys).select(*keys, "problem", "versions")
