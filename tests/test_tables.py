import pytest
from pyspark.sql import functions as F

from txnlake.sources.tables import (
    SchemaConflictError,
    SelfOverwriteError,
    append_table,
    overwrite_table,
    read_snapshot,
    read_table,
    snapshot_notes,
    write_snapshot,
)


def test_append_accepts_new_columns_and_refuses_conflicts(spark, tmp_path):
    path = str(tmp_path / "t")
    append_table(spark.createDataFrame([(1, "a")], "id long, v string"), path)
    append_table(spark.createDataFrame([(2, "b", 3.5)], "id long, v string, extra double"), path)
    with pytest.raises(SchemaConflictError):
        append_table(spark.createDataFrame([("x", "c")], "id string, v string"), path)
    rows = sorted(read_table(spark, path).select("id", "v", "extra").collect())
    assert [tuple(r) for r in rows] == [(1, "a", None), (2, "b", 3.5)]


def test_overwrite_refuses_its_own_input(spark, tmp_path):
    path = str(tmp_path / "t")
    overwrite_table(spark.range(5), path)
    with pytest.raises(SelfOverwriteError):
        overwrite_table(read_table(spark, path).where(F.col("id") > 1), path)
    assert read_table(spark, path).count() == 5
    overwrite_table(spark.range(2), path)
    assert read_table(spark, path).count() == 2


def test_snapshots_chain_from_previous(spark, tmp_path):
    table = str(tmp_path / "snap")
    write_snapshot(spark.range(3), table, note="b1")
    write_snapshot(read_snapshot(spark, table).union(spark.range(10, 12)), table, note="b2")
    assert read_snapshot(spark, table).count() == 5
    assert snapshot_notes(spark, table) == ["b1", "b2"]
