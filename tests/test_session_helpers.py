"""Work-folder helpers: materializing shared results."""

from coursepulse.session import fresh_dir, materialize, work_dir


def test_materialize_reads_back_the_same_rows_from_the_work_folder(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    stored = materialize(df.groupBy("k").count())
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.groupBy("k").count().collect()))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and work_dir(spark).split(":")[-1] in plan


def test_fresh_folders_are_unique_and_below_the_work_folder(spark):
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(work_dir(spark)) and b.startswith(work_dir(spark))
