"""Typed landing files that change their columns, from files made up for the test."""

import os

from pyspark.sql import types as T

from txnlake.plans import drift

DECLARED = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
AT = "2025-01-01T00:00:00+00:00"


def test_new_columns_are_taken_and_other_types_set_aside(spark, tmp_path):
    landing, table = tmp_path / "landing", str(tmp_path / "table")
    landing.mkdir()

    def deliver(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"staging-{name}"))
        part = next(p for p in (tmp_path / f"staging-{name}").iterdir() if p.name.startswith("part-"))
        os.replace(part, landing / name)

    def run(number):
        drift.ingest_drifting_files(spark, drift.Landing(str(landing), "parquet"), DECLARED, table, f"r{number}", AT)
        return drift.open_bronze(spark, table, DECLARED)

    deliver("a.parquet", [(1, "x"), (1, "x")], "id long, note string")
    deliver("b.parquet", [("2", "y")], "id string, note string")
    deliver("c[1].parquet", [(3, 7)], "ID long, extra int")
    store = run(1)
    rows = drift.read_bronze(spark, table, DECLARED)
    assert sorted((r.id, r.note, r.extra, r._source_file) for r in rows.collect()) == [
        (1, "x", None, "a.parquet"), (1, "x", None, "a.parquet"), (3, None, 7, "c[1].parquet")]
    assert [tuple(r) for r in store.read("set_aside").collect()] == [("b.parquet", "r1", "id", "bigint", "string")]
    assert run(2).number == store.number  # nothing new
    deliver("d.parquet", [(4, "seven")], "id long, extra string")
    deliver("e.parquet", [(5,)], "id long")
    deliver("f.parquet", [(6,)], "id long")
    before = len(store.parts("bronze"))
    store = run(3)
    assert len(store.parts("bronze")) == before + 1  # files of one form are read together
    assert sorted(r.id for r in store.read("bronze").collect()) == [1, 1, 3, 5, 6]
    assert sorted(r.file_name for r in store.read("set_aside").collect()) == ["b.parquet", "d.parquet"]
