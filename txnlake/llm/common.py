"""Helpers shared by the corpus operators."""

from __future__ import annotations

import atexit
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.session import new_work_dir, use_lake_conventions
from txnlake.sources.fs import _fs_path

# Rows per Arrow batch: a few megabytes of ordinary documents, so that Python workers stay small.
TEXT_BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Session settings of the corpus jobs: adaptive execution, UTC and small Arrow batches."""
    use_lake_conventions(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_BATCH_ROWS))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remove(spark: SparkSession, path: str) -> None:
    try:
        fs, hpath = _fs_path(spark, path)
        fs.delete(hpath, True)
    except Exception:  # the session has ended: the folder stays for the cluster's own clean-up
        return


def save_table(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write ``df`` once to the shared work folder (with the Parquet writer's ``options``) and read it back.

    Used where a costly result is read several times: a lost executor then costs a re-read of
    files, not a second computation.  The folder is removed when the Python process ends."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.options(**options).parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def slices(texts: pa.Array, limit: int = 8 << 20) -> Iterator[tuple[int, list[str]]]:
    """Cut a text array into (first index, texts) pieces of at most about ``limit`` characters (at
    least one text each; NULL becomes the empty text), to bound the memory a step needs."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        value = text.as_py() or ""
        if held and size + len(value) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(value)
        size += len(value)
    if held:
        yield first, held


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns that an operator is about to add, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
