"""Type-2 history maintained as extracts arrive, one merge per extract.

Each micro-batch may hold one or more extracts; they are applied in extraction order.  Every
merge checks the extract's rows against the rules, de-duplicates them (conflicting keys go to
quarantine), merges them into the latest history snapshot (``scd2_apply``) and writes the next
snapshot noting the extract's id and the micro-batch.  An extract may be spread over several files and
micro-batches: each part is merged at the extract's time.  A part seen again after a restart applies
nothing, and neither does a repeat of an extract that newer ones have followed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.history import prepare_extracts, scd2_apply, scd2_init
from ..operators.quality import Rule, validate
from ..plans import silver
from ..sources.tables import append_table, read_snapshot, snapshot_notes, write_snapshot
from .common import run, with_trigger


def apply_extract(extract_rows: DataFrame, batch_id: str, rules: list[Rule], key: str, tracked: list[str],
                  history_dir: str, quarantine_dir: str, time_col: str = "extracted_at", part: str = "") -> bool:
    """Merge one extract, or the named part of one, into the stored history; False if it was applied before."""
    spark = extract_rows.sparkSession
    note = f"{batch_id}\n{part}" if part else batch_id
    applied = snapshot_notes(spark, history_dir)
    extracts = [n.partition("\n")[0] for n in applied]
    if note in applied or batch_id in extracts and (not part or extracts[-1] != batch_id):
        return False
    checked = validate(extract_rows, rules)
    clean, conflicts = prepare_extracts(silver.accepted(checked), [key])
    rejects = silver.rejected(checked).unionByName(conflicts)
    if not rejects.isEmpty():
        append_table(rejects, quarantine_dir)
    micros = extract_rows.agg(F.min(F.unix_micros(time_col))).first()[0]
    at = F.timestamp_micros(F.lit(micros))
    batch = clean.select(key, *tracked)
    current = read_snapshot(spark, history_dir)
    history = scd2_init(batch, at) if current is None else scd2_apply(current, batch, [key], tracked, at)
    write_snapshot(history, history_dir, note=note)
    return True


def history_stream(extracts: DataFrame, rules: list[Rule], key: str, tracked: list[str], history_dir: str,
                   quarantine_dir: str, checkpoint_dir: str, batch_col: str = "batch_id",
                   time_col: str = "extracted_at", available_now: bool = True) -> StreamingQuery:
    """Apply arriving extracts to the history as they come (restartable, repeats are no-ops)."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        # The extract ids of one micro-batch: a handful of rows.
        order = batch.groupBy(batch_col).agg(F.min(time_col).alias("_t")).orderBy("_t").collect()
        for row in order:
            rows = batch.where(F.col(batch_col) == row[batch_col])
            apply_extract(rows, row[batch_col], rules, key, tracked, history_dir, quarantine_dir, time_col, str(epoch_id))
        batch.unpersist()

    writer = with_trigger(extracts.writeStream.option("checkpointLocation", checkpoint_dir), available_now)
    return run(writer.foreachBatch(merge).start(), available_now)


def read_history(spark, history_dir: str) -> DataFrame | None:
    return read_snapshot(spark, history_dir)
