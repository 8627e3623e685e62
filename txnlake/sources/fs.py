"""Small file-system helpers over Hadoop's FileSystem API, so that paths on HDFS, S3 or local
disks behave the same.  Only metadata operations run here; data always moves through Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Name and modification time of the data files directly under ``path``."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    files = [(s.getPath().getName(), int(s.getModificationTime())) for s in fs.listStatus(hpath) if s.isFile()]
    return sorted(f for f in files if f[0][0] not in "_.")


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move a file to a name that is free; False if that fails."""
    fs, hpath = _fs_path(spark, source)
    return bool(fs.rename(hpath, _fs_path(spark, target)[1]))


def fingerprint(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of the file at ``path``, or of the files directly under it."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    files = [(s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(hpath)]
    return sorted(f"{name} {size} {time}" for name, size, time in files if name[0] not in "_.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or manifest file, replacing it if present."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as Spark reports input files."""
    fs, hpath = _fs_path(spark, path)
    return str(fs.makeQualified(hpath).toUri())
