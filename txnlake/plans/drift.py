"""Bronze ingestion of Parquet files whose columns change from delivery to delivery.

Each new file's columns are read from its footer.  Files with equal footers are read together, so a run costs one read
for each form that has arrived, however many files it has.  A file may lack columns, which then read NULL, or bring new
ones, which the table takes over.  A file with a column of another type than the table's is set aside whole, with the
column on record, and holds up no other file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import use_lake_conventions
from ..sources.store import Store
from .bronze import stamped_runs
from .pipeline import SCHEMAS, Landing, file_path, new_files

BRONZE = "bronze"
_LINEAGE = [f for f in SCHEMAS["bronze/txn_landing"].fields if f.name.startswith("_")]


def open_bronze(spark: SparkSession, table_dir: str, declared: T.StructType) -> Store:
    """The table's store: ``bronze``, ``files`` (taken or set aside) and ``set_aside``."""
    use_lake_conventions(spark)
    store = Store(spark, table_dir, {
        "files": SCHEMAS["files"],
        "set_aside": "file_name string, run_id string, column string, expected string, found string",
    })
    known = T.StructType.fromJson(json.loads(store.notes["columns"])) if "columns" in store.notes else declared
    store.schemas[BRONZE] = T.StructType(known.fields + _LINEAGE)
    return store


def read_bronze(spark: SparkSession, table_dir: str, declared: T.StructType) -> DataFrame:
    """All rows taken so far, under the declared columns and those that files have added."""
    return open_bronze(spark, table_dir, declared).read(BRONZE)


def _forms(files: DataFrame) -> DataFrame:
    """``form`` (a text that is equal for files with equal columns) of each file, from ``path`` and ``content``."""

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import parquet

        for batch in batches:
            schemas = [parquet.read_schema(pa.BufferReader(data.as_buffer())) for data in batch.column("content")]
            forms = [str(schema.remove_metadata()) for schema in schemas]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(forms)], ["path", "form"])

    return files.select("path", "content").mapInArrow(footers, "path string, form string")


def _conflicts(known: T.StructType, found: T.StructType) -> list[tuple[str, str, str]]:
    types = {f.name.lower(): f.dataType.simpleString() for f in known.fields}
    return [
        (f.name, types[f.name.lower()], f.dataType.simpleString())
        for f in found.fields
        if types.get(f.name.lower(), f.dataType.simpleString()) != f.dataType.simpleString()
    ]


def ingest_drifting_files(
    spark: SparkSession, landing: Landing, declared: T.StructType, table_dir: str, run_id: str, run_ts, until=None
) -> None:
    """Take the Parquet files not seen before; see the module's description.

    Everything a run takes becomes visible at once, so a run that stops is simply repeated, and one that finds nothing
    new changes nothing.  ``_row_hash`` covers the columns that the row's own file has, in the table's order.  Files are
    loaded whole to read their footers, so they should be of the size of ordinary deliveries."""
    store = open_bronze(spark, table_dir, declared)
    listed = store.write(new_files(store, "landing", landing, run_id, run_ts, until), "files")
    runs = store.read("files", listed)
    names = [row.file_name for row in runs.orderBy("run_ts", "file_name").select("file_name").collect()]
    if not names:
        return
    content = spark.read.format("binaryFile").load([file_path(landing.path, n) for n in names])
    by_form: dict[str, list[str]] = {}
    forms = {row.name: row.form for row in _forms(content).select(F.element_at(F.split("path", "/"), -1).alias("name"), "form").collect()}
    for name in names:  # forms in order of their first delivery
        by_form.setdefault(forms[name], []).append(name)

    known, aside = T.StructType(store.schemas[BRONZE].fields[: -len(_LINEAGE)]), []
    for same in by_form.values():
        paths = [file_path(landing.path, n) for n in same]
        own = spark.read.parquet(paths[0]).schema
        if conflicts := _conflicts(known, own):
            aside += [(name, run_id, *conflict) for name in same for conflict in conflicts]
            continue
        present = {f.name.lower() for f in own.fields}
        columns = [f.name for f in known.fields if f.name.lower() in present]
        added = [f for f in own.fields if f.name.lower() not in {k.name.lower() for k in known.fields}]
        known = T.StructType(known.fields + added)
        rows = spark.read.schema(own).parquet(*paths).select(*columns, *[f.name for f in added], "_metadata")
        stamped = stamped_runs(rows, [*columns, *[f.name for f in added]], runs).drop("_metadata")
        store.add(BRONZE, store.write(stamped, BRONZE))
    store.notes["columns"] = json.dumps(known.jsonValue())
    if aside:
        store.add("set_aside", store.write(spark.createDataFrame(aside, store.schemas["set_aside"]), "set_aside"))
    store.add("files", listed)
    store.commit()
