"""Royalties: each learner's monthly subscription shared among the courses they watched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.time import utc_month
from coursepulse.plans.activity import course_links
from coursepulse.session import fresh_dir, materialize
from coursepulse.sources.files import write_table
from coursepulse.sources.tables import Tables

#: Largest difference between a month's units and its paying learners, as a share, that rounding may cause.
TOLERANCE = 1e-6


def watched_by_month(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(user_id, month, course_id, seconds): what each known learner watched of each course in a calendar month."""
    counted = views.where("user_id IS NOT NULL AND seconds_watched > 0").distinct()
    per_chapter = counted.groupBy("user_id", utc_month("viewed_at").alias("month"), "chapter_id").agg(F.sum("seconds_watched").alias("seconds"))
    return per_chapter.join(course_links(chapters), "chapter_id").groupBy("user_id", "month", "course_id").agg(F.sum("seconds").alias("seconds"))


def shared_units(watched: DataFrame) -> DataFrame:
    """(month, course_id, learners, units): one unit per learner and month, split by seconds watched."""
    whole = F.sum("seconds").over(Window.partitionBy("user_id", "month"))
    parts = watched.withColumn("part", F.col("seconds") / whole)
    return parts.groupBy("month", "course_id").agg(F.count(F.lit(1)).alias("learners"), F.sum("part").alias("units"))


def check_statement(statement: DataFrame, watched: DataFrame) -> None:
    """Fail unless the units of every month add up to its paying learners."""
    paid = statement.groupBy("month").agg(F.sum("units").alias("units"))
    payers = watched.select("month", "user_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("payers"))
    differs = F.abs(F.coalesce("units", F.lit(0)) - F.coalesce("payers", F.lit(0))) > TOLERANCE * F.coalesce("payers", F.lit(0))
    wrong = paid.join(payers, "month", "full").where(differs).orderBy("month").first()
    if wrong:
        raise RuntimeError(f"royalties of {wrong['month']}: {wrong['units']} units for {wrong['payers']} paying learners")


def write_statement(views: DataFrame, chapters: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write the royalty statement as a table at ``path``, check it and return it."""
    watched = materialize(watched_by_month(views, chapters), "watched-by-month")
    write_table(shared_units(watched), path, replace=replace)
    statement = views.sparkSession.read.parquet(path)
    check_statement(statement, watched)
    return statement


def course_royalties(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return write_statement(t.chapter_views, t.chapters, fresh_dir(spark, "royalty-statement"))


# Reference SQL (DuckDB)
COURSE_ROYALTIES_SQL = """
WITH v AS (SELECT DISTINCT * FROM chapter_views WHERE user_id IS NOT NULL AND seconds_watched > 0),
w AS (
  SELECT user_id, date_trunc('month', viewed_at AT TIME ZONE 'UTC')::DATE AS month, course_id, sum(seconds_watched) AS seconds
  FROM v JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) USING (chapter_id) GROUP BY ALL),
t AS (SELECT user_id, month, sum(seconds) AS total FROM w GROUP BY ALL)
SELECT month, course_id, count(DISTINCT user_id) AS learners, sum(seconds / total)::DOUBLE AS units
FROM w JOIN t USING (user_id, month) GROUP BY month, course_id
"""
