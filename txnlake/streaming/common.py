"""Helpers shared by the streaming jobs: triggers, exactly-once batch writes and keyed result
tables kept as an append-only change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..operators.ordered import running_totals
from ..sources import fs

EPOCH = "_epoch"


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str = "10 seconds") -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def run(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    """Wait for an available-now run to finish (re-raising its error); return the query."""
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def write_epoch(df: DataFrame, table_dir: str, epoch_id: int) -> None:
    """Write one micro-batch's rows as the folder of that epoch, replacing it if the epoch is
    replayed after a failure, so each epoch lands exactly once."""
    df.write.mode("overwrite").parquet(f"{table_dir}/{EPOCH}={epoch_id:012d}")


def read_epochs(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All rows written by ``write_epoch`` (with the ``_epoch`` column), or None if none yet."""
    if not any(n.startswith(f"{EPOCH}=") for n in fs.list_names(spark, table_dir)):
        return None
    return spark.read.option("mergeSchema", "true").parquet(table_dir)


def read_appended(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame | None:
    df = read_epochs(spark, table_dir)
    return None if df is None else df.select(*columns)


def read_latest(spark: SparkSession, table_dir: str, keys: list[str], columns: list[str]) -> DataFrame | None:
    """A keyed table kept as a change log: per key, the row of the latest epoch.

    Each micro-batch appends only the keys it changed, so writes stay proportional to the batch;
    readers reduce the log with one aggregation (and compaction can rewrite it at any time)."""
    log = read_epochs(spark, table_dir)
    if log is None:
        return None
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in values]), F.col(EPOCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)


# Every so many micro-batches the running totals are stored for all keys, so that readers need no older ones.
FULL_EVERY = 50


def _totals_before(spark: SparkSession, table_dir: str, epoch_id: int, key: str, values: list[str]) -> DataFrame | None:
    """Each key's totals as they stood before a micro-batch, or None at the start."""
    stored = [int(n.partition("=")[2]) for n in fs.list_names(spark, table_dir) if n.startswith(f"{EPOCH}=")]
    earlier = [e for e in stored if e < epoch_id]
    if not earlier:
        return None
    first = max((e for e in earlier if e % FULL_EVERY == 0), default=min(earlier))
    paths = [f"{table_dir}/{EPOCH}={e:012d}" for e in earlier if e >= first]
    log = spark.read.option("basePath", table_dir).parquet(*paths)
    latest = log.groupBy(key).agg(F.max_by(F.struct(*values), EPOCH).alias("_totals"))
    return latest.select(key, "_totals.*")


def add_running_totals(
    batch: DataFrame, epoch_id: int, key: str, order: list[str], values: dict[str, Column], totals_dir: str
) -> DataFrame:
    """Append each value summed over all of the key's rows that arrived so far, this one included.

    The sums within the micro-batch are spread over several tasks where a key holds much of it; the totals
    of earlier micro-batches come from ``totals_dir``, where this one's are stored too.  A micro-batch that is
    replayed after a failure starts from the same totals and replaces what it left."""
    names = list(values)
    before = _totals_before(batch.sparkSession, totals_dir, epoch_id, key, names)
    rows = running_totals(batch, [key], order, values)
    totals = batch.groupBy(key).agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(out) for out, v in values.items()])
    if before is not None:
        known = before.select(F.col(key).alias("_known"), *[F.col(v).alias(f"_0_{v}") for v in names])

        def plus_known(df: DataFrame, how: str) -> DataFrame:
            joined = df.join(known, df[key].eqNullSafe(known["_known"]), how)
            sums = [(F.coalesce(v, F.lit(0)) + F.coalesce(f"_0_{v}", F.lit(0))).alias(v) for v in names]
            others = [F.col(c) for c in df.columns if c not in (key, *names)]
            return joined.select(F.coalesce(key, "_known").alias(key), *others, *sums)

        rows, totals = plus_known(rows, "left"), plus_known(totals, "left" if epoch_id % FULL_EVERY else "full")
    write_epoch(totals, totals_dir, epoch_id)
    return rows
