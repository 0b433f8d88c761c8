"""Catalog and load checks: conflicting catalog rows, clashing titles, view validation.

``view_check`` labels every view row with the first problem that applies (or
none) so valid and quarantined rows can be loaded separately.  Exact copies are
counted per (row, input partition) by a partial aggregation, so even a row
repeated millions of times never gathers in one task; one copy stays valid and
the others are labelled duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.text import normalize_title
from coursepulse.sources.files import write_table
from coursepulse.sources.tables import Tables

VIEW_COLUMNS = ["user_id", "chapter_id", "viewed_at", "received_at", "seconds_watched", "device"]
REASONS = ["null_user", "null_chapter", "unknown_user", "unknown_chapter", "duplicate"]


def conflicts(courses: DataFrame, chapters: DataFrame) -> DataFrame:
    """(kind, id, n) findings: multi_title, multi_course and missing_course."""
    multi_title = (
        courses.select("course_id", "title").distinct().groupBy("course_id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("multi_title").alias("kind"), F.col("course_id").alias("id"), "n")
    )
    multi_course = (
        chapters.select("chapter_id", "course_id").distinct().groupBy("chapter_id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("multi_course").alias("kind"), F.col("chapter_id").alias("id"), "n")
    )
    missing = (
        chapters.select("course_id", "chapter_id").distinct()
        .join(courses.select("course_id").distinct(), "course_id", "left_anti")
        .groupBy("course_id").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("missing_course").alias("kind"), F.col("course_id").alias("id"), "n")
    )
    return multi_title.unionByName(multi_course).unionByName(missing)


def title_clashes(courses: DataFrame) -> DataFrame:
    """Normal title forms shared by two or more course ids."""
    titled = courses.select("course_id", "title").distinct().where(F.col("title").isNotNull())
    normal = titled.select("course_id", normalize_title("title").alias("normal_title")).where(F.col("normal_title") != "")
    grouped = normal.groupBy("normal_title").agg(F.sort_array(F.collect_set("course_id")).alias("courses"))
    return grouped.withColumn("n", F.size("courses").cast("bigint")).where(F.col("n") >= 2)


def view_check(views: DataFrame, learners: DataFrame, chapters: DataFrame) -> DataFrame:
    """Every view row with ``reason``: the first problem that applies, or null when valid."""
    copies = views.select(*VIEW_COLUMNS, F.spark_partition_id().alias("_part")).groupBy(*VIEW_COLUMNS, "_part").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    first_part = F.min("_part").over(Window.partitionBy(*VIEW_COLUMNS))
    copies = copies.withColumn("_keeper", F.col("_part") == first_part)
    users = learners.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    chaps = chapters.select("chapter_id").distinct().withColumn("_known_chapter", F.lit(True))
    flagged = copies.join(users, "user_id", "left").join(chaps, "chapter_id", "left")
    base = (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("chapter_id").isNull(), F.lit("null_chapter"))
        .when(F.col("_known_user").isNull(), F.lit("unknown_user"))
        .when(F.col("_known_chapter").isNull(), F.lit("unknown_chapter"))
    )
    rows = flagged.withColumn("_base", base).withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    reason = F.when(F.col("_base").isNotNull(), F.col("_base")).when(
        ~(F.col("_keeper") & (F.col("_i") == 1)), F.lit("duplicate")
    )
    return rows.select(*VIEW_COLUMNS, reason.alias("reason"))


def write_view_check(checked: DataFrame, valid_dir: str, quarantine_dir: str, replace: bool = False) -> DataFrame:
    """Write valid rows and quarantined rows (with reason); return counts per reason.

    The counts are taken from the written tables (a column-pruned scan), not by
    running the check a third time.
    """
    write_table(checked.where(F.col("reason").isNull()).drop("reason"), valid_dir, replace=replace)
    write_table(checked.where(F.col("reason").isNotNull()), quarantine_dir, replace=replace)
    spark = checked.sparkSession
    valid = spark.read.parquet(valid_dir).select(F.lit(None).cast("string").alias("reason"))
    quarantined = spark.read.parquet(quarantine_dir).select("reason")
    return valid.unionByName(quarantined).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def square_roots(chapters: DataFrame) -> DataFrame:
    return chapters.select("chapter_id", "duration_seconds", F.sqrt("duration_seconds").alias("square_root"))


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------


def catalog_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return conflicts(t.courses, t.chapters)


def normalized_title_clashes(spark: SparkSession, tables: str) -> DataFrame:
    return title_clashes(Tables(spark, tables).courses)


def view_reference_check(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return view_check(t.chapter_views, t.learners, t.chapters)


def duration_square_roots(spark: SparkSession, tables: str) -> DataFrame:
    return square_roots(Tables(spark, tables).chapters)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

CATALOG_CONFLICTS_SQL = """
SELECT 'multi_title' AS kind, course_id AS id, count(*) AS n
FROM (SELECT DISTINCT course_id, title FROM courses) GROUP BY course_id HAVING count(*) > 1
UNION ALL
SELECT 'multi_course', chapter_id, count(*) FROM (SELECT DISTINCT chapter_id, course_id FROM chapters)
GROUP BY chapter_id HAVING count(*) > 1
UNION ALL
SELECT 'missing_course', course_id, count(DISTINCT chapter_id) FROM chapters
WHERE course_id NOT IN (SELECT course_id FROM courses) GROUP BY course_id
"""

NORMALIZED_TITLE_CLASHES_SQL = r"""
WITH t AS (
  SELECT DISTINCT course_id,
         lower(regexp_replace(regexp_replace(nfc_normalize(title), '\s+', ' ', 'g'), '^ | $', '', 'g')) AS normal_title
  FROM courses WHERE title IS NOT NULL)
SELECT normal_title, list_sort(list(DISTINCT course_id)) AS courses, count(DISTINCT course_id) AS n
FROM t WHERE normal_title <> '' GROUP BY normal_title HAVING count(DISTINCT course_id) >= 2
"""

VIEW_REFERENCE_CHECK_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, chapter_id, viewed_at, received_at, seconds_watched, device) AS copy
  FROM chapter_views)
SELECT user_id, chapter_id, viewed_at, received_at, seconds_watched, device,
  CASE WHEN user_id IS NULL THEN 'null_user'
       WHEN chapter_id IS NULL THEN 'null_chapter'
       WHEN user_id NOT IN (SELECT user_id FROM learners) THEN 'unknown_user'
       WHEN chapter_id NOT IN (SELECT chapter_id FROM chapters) THEN 'unknown_chapter'
       WHEN copy > 1 THEN 'duplicate' END AS reason
FROM v
"""

DURATION_SQUARE_ROOTS_SQL = "SELECT chapter_id, duration_seconds, sqrt(duration_seconds) AS square_root FROM chapters"
