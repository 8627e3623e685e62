"""Rules over sets of rows, on made-up rows with repeats and missing keys."""

from pyspark.sql import functions as F

from txnlake.operators.row_sets import KnownKey, LatestOnly, validate_together
from txnlake.plans.cross_checks import store_cross_checked


def test_latest_rows_and_known_keys(spark, tmp_path):
    rows = [(1, "a", 1, 10), (2, "a", 2, 10), (3, "a", 2, 10), (4, None, 1, 99), (5, None, 1, None), (6, "b", None, 99), (7, "b", None, 10)]
    df = spark.createDataFrame(rows, "n long, id string, at long, owner long")
    known = spark.createDataFrame([(10,), (10,), (None,)], "owner long")
    latest = LatestOnly("repeated", "id", ("at", "owner"))
    checked = validate_together(df, [latest, KnownKey("unknown", "owner", known)], F.col("n"))
    stored = store_cross_checked(checked, str(tmp_path))
    got = {r.n: r._rejection_reasons for r in stored.collect()}
    assert got == {1: ["repeated"], 2: ["repeated"], 3: [], 4: ["unknown"], 5: [], 6: ["unknown"], 7: ["repeated"]}
    assert {r.n for r in spark.read.parquet(str(tmp_path / "transactions")).collect()} == {3, 5}
    assert spark.read.parquet(str(tmp_path / "counts")).first() == (2, 5)
    strict = validate_together(df, [KnownKey("unknown", "owner", known, null_passes=False)], F.col("n"))
    assert {r.n for r in strict.where("_rejected").collect()} == {4, 5, 6}
    assert validate_together(df.limit(0), [latest], F.col("n")).count() == 0


def test_rows_are_shuffled_once_to_find_the_latest(spark, tmp_path):
    spark.range(50).select("id", F.concat("id", F.lit(" text")).alias("text")).write.parquet(str(tmp_path / "rows"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = spark.read.parquet(str(tmp_path / "rows"))
        at = F.struct("_metadata.file_path", "_metadata.row_index")
        checked = validate_together(rows, [LatestOnly("repeated", "id", ("text",))], at)
        plan = checked._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert plan.count("ReusedExchange") == 1
