"""Stored Parquet tables: checked appends, guarded overwrites and evolved reads.

Plain Parquet checks nothing on append and lets an overwrite delete the files it is reading, so
these helpers add the two checks a lakehouse table needs:

* ``append_table`` compares the incoming column types with the stored schema before writing;
  new columns are accepted (older rows read NULL for them), a conflicting type is refused and the
  table is left as it was;
* ``overwrite_table`` refuses a target that the input itself reads.

``write_snapshot`` / ``read_snapshot`` keep a table as numbered snapshot folders for jobs that
rewrite a table from its own previous contents (merges): the new snapshot is written next to the
old one and becomes visible only once complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import fs


class SchemaConflictError(ValueError):
    """An append whose column types conflict with the stored table."""


class SelfOverwriteError(ValueError):
    """An overwrite whose input reads the target."""


def _has_data(spark: SparkSession, path: str) -> bool:
    return any(not n.startswith((".", "_")) or "=" in n for n in fs.list_names(spark, path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored table under the union of the schemas its appends wrote."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def check_append_schema(stored: DataFrame, incoming: DataFrame) -> None:
    """Raise ``SchemaConflictError`` if a column exists in both with different types."""
    known = {f.name.lower(): f.dataType for f in stored.schema.fields}
    conflicts = [
        f"{f.name}: stored {known[f.name.lower()].simpleString()}, new {f.dataType.simpleString()}"
        for f in incoming.schema.fields
        if f.name.lower() in known and known[f.name.lower()].simpleString() != f.dataType.simpleString()
    ]
    if conflicts:
        raise SchemaConflictError("append refused, conflicting column types: " + "; ".join(conflicts))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows, accepting new columns and refusing conflicting types."""
    spark = df.sparkSession
    if _has_data(spark, path):
        check_append_schema(read_table(spark, path), df)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _input_roots(df: DataFrame) -> list[str] | None:
    """Root folders of the file relations the plan reads (plan metadata only, no file listing);
    None when the plan cannot be inspected."""
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves().iterator()
        roots = []
        while leaves.hasNext():
            leaf = leaves.next()
            if leaf.getClass().getSimpleName() != "LogicalRelation":
                continue
            relation = leaf.relation()
            if relation.getClass().getSimpleName() != "HadoopFsRelation":
                continue
            paths = relation.location().rootPaths().iterator()
            while paths.hasNext():
                roots.append(str(paths.next().toUri()).rstrip("/"))
        return roots
    except Exception:
        return None


def _reads_path(df: DataFrame, path: str) -> bool:
    """Whether ``df`` reads ``path``, a folder inside it, or a folder containing it."""
    spark = df.sparkSession
    target = fs.qualified(spark, path).rstrip("/")
    roots = _input_roots(df)
    if roots is None:
        roots = df.inputFiles()
    return any(r == target or r.startswith(target + "/") or target.startswith(r + "/") for r in roots)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table's contents; refuse when ``df`` reads the target itself."""
    if _reads_path(df, path):
        raise SelfOverwriteError(f"refusing to overwrite {path}: the input reads it")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


_SNAPSHOT_PREFIX = "snapshot="


def _snapshots(spark: SparkSession, table_dir: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, table_dir):
        digits = name[len(_SNAPSHOT_PREFIX):]
        if name.startswith(_SNAPSHOT_PREFIX) and digits.isdigit() and fs.exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            out.append(int(digits))
    return sorted(out)


def latest_snapshot_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = _snapshots(spark, table_dir)
    return f"{table_dir}/{_SNAPSHOT_PREFIX}{versions[-1]:08d}" if versions else None


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete snapshot of a table, or None if there is none."""
    path = latest_snapshot_path(spark, table_dir)
    return spark.read.parquet(path) if path else None


def write_snapshot(df: DataFrame, table_dir: str, note: str | None = None) -> str:
    """Write ``df`` as the next snapshot of the table and return its path.

    The previous snapshot stays readable until this one has committed, so ``df`` may be computed
    from it.  ``note`` (for example the batch the snapshot applied) is stored beside the snapshot
    and only counts once the snapshot has committed."""
    spark = df.sparkSession
    versions = _snapshots(spark, table_dir)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{table_dir}/{_SNAPSHOT_PREFIX}{nxt:08d}"
    if note is not None:
        fs.write_text(spark, f"{path}.note", note)
    df.write.mode("overwrite").parquet(path)
    return path


def snapshot_notes(spark: SparkSession, table_dir: str) -> list[str]:
    """Notes of the committed snapshots, oldest first."""
    notes = []
    for v in _snapshots(spark, table_dir):
        text = fs.read_text(spark, f"{table_dir}/{_SNAPSHOT_PREFIX}{v:08d}.note")
        if text is not None:
            notes.append(text)
    return notes
