"""Incremental ingestion of landing files into bronze.

The file source keeps a durable log of the files it has taken, so a re-run adds only new files, a
file offered again under the same path adds nothing, and a file under a new name (a resend) is
ingested in full.  The Parquet sink commits each micro-batch atomically through its own log, so a
restart after a failure neither loses nor repeats a file.  Bronze written here must be read with
``spark.read.parquet`` on the folder (which honours the sink's log), and needs its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.lineage import add_lineage, add_row_hash, check_reserved_names, source_file_name
from ..functions.timeparts import utc_timestamp
from ..session import use_lake_conventions
from ..sources.files import READ_DEFAULTS
from .common import run, with_trigger


def landing_stream(
    spark: SparkSession, landing_dir: str, fmt: str, schema: StructType, options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of files arriving in ``landing_dir`` (declared schema, no inference).

    Spark skips new files that are much older than the newest one seen.  Copies keep their times and
    deliveries run late, so the limit is set beyond any delay."""
    opts = {"maxFileAge": "36500d", **READ_DEFAULTS.get(fmt, {}), **(options or {})}
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.format(fmt).schema(schema).options(**opts).load(landing_dir)


def stamp_stream(
    rows: DataFrame, source_columns: list[str], batch_id: str, run_ts, manifest: DataFrame | None = None
) -> DataFrame:
    """Lineage and fingerprint for streamed rows.

    Without a manifest every row gets the run's batch id and timestamp.  With one (file_name,
    batch_id, run_ts per file, a static table) each file gets its own run context through a
    stream-static join."""
    check_reserved_names(rows)
    with_file = rows.withColumn("_file", source_file_name())
    if manifest is None:
        stamped = add_lineage(with_file, batch_id, run_ts, source_file=F.col("_file"))
    else:
        runs = manifest.select(
            F.col("file_name").alias("_file"), F.col("batch_id").alias("_run_batch"), F.col("run_ts").alias("_run_ts")
        )
        joined = with_file.join(runs, "_file", "left")
        batch = F.coalesce(F.col("_run_batch"), F.lit(batch_id))
        ts = F.coalesce(F.col("_run_ts").cast("timestamp"), utc_timestamp(run_ts))
        stamped = add_lineage(joined, batch, ts, source_file=F.col("_file"))
        stamped = stamped.drop("_run_batch", "_run_ts")
    return add_row_hash(stamped.drop("_file"), source_columns)


def ingest_incremental(
    spark: SparkSession,
    landing_dir: str,
    fmt: str,
    schema: StructType,
    bronze_dir: str,
    checkpoint_dir: str,
    batch_id: str,
    run_ts,
    manifest: DataFrame | None = None,
    options: dict | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest the files not seen before into ``bronze_dir``; returns the (finished) query."""
    use_lake_conventions(spark)
    rows = landing_stream(spark, landing_dir, fmt, schema, options, max_files_per_trigger)
    stamped = stamp_stream(rows, list(schema.fieldNames()), batch_id, run_ts, manifest)
    writer = stamped.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return run(with_trigger(writer, available_now).start(bronze_dir), available_now)
