"""Co-viewing of courses: shared learners per course pair and clusters of linked courses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.components import connected_components
from coursepulse.operators.cooccurrence import pair_counts
from coursepulse.plans.activity import course_links
from coursepulse.session import materialize
from coursepulse.sources.tables import Tables

MIN_SHARED = 20


def course_viewers(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct (user_id, course_id): the learner watched some chapter of the course."""
    v = views.where(F.col("user_id").isNotNull()).select("user_id", "chapter_id").distinct()
    return v.join(course_links(chapters), "chapter_id").select("user_id", "course_id").distinct()


def coview_pairs(views: DataFrame, chapters: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """Pairs of courses with at least ``min_shared`` common learners; courses with fewer viewers cannot be in one."""
    watchers = materialize(course_viewers(views, chapters), "course-watchers")
    watched = watchers.groupBy("course_id").count().where(F.col("count") >= min_shared)
    counts = pair_counts(watchers.join(watched, "course_id", "left_semi"), "user_id", "course_id", least=min_shared)
    return counts.select(
        F.col("course_id_a").alias("course_a"), F.col("course_id_b").alias("course_b"), "shared"
    )


def most_active_user(views: DataFrame):
    """Scalar subquery: the user id with the most view rows (smallest id on ties)."""
    per_user = views.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.agg(F.min_by("user_id", F.struct(-F.col("n"), F.col("user_id")))).scalar()


def coview_components(views: DataFrame, chapters: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """(course_id, component) over courses with a viewer, linked by strong co-viewing.

    The single most active account is left out of the links, so a load-test user
    who watches everything does not tie all courses together.
    """
    watchers = materialize(course_viewers(views, chapters), "course-watchers")
    nodes = watchers.select("course_id").distinct()
    top = most_active_user(views)
    pairs = pair_counts(watchers.where(F.col("user_id") != top), "user_id", "course_id", least=min_shared)
    edges = pairs.select(
        F.col("course_id_a").alias("src"), F.col("course_id_b").alias("dst")
    )
    return connected_components(nodes, edges, node="course_id")


def course_coview_pairs(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return coview_pairs(t.chapter_views, t.chapters)


def course_coview_components(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return coview_components(t.chapter_views, t.chapters)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

COURSE_COVIEW_PAIRS_SQL = """
WITH w AS (
  SELECT DISTINCT v.user_id, l.course_id FROM chapter_views v
  JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) l USING (chapter_id) WHERE v.user_id IS NOT NULL)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared
FROM w a JOIN w b ON a.user_id = b.user_id AND a.course_id < b.course_id
GROUP BY ALL HAVING count(*) >= 20
"""

COURSE_COVIEW_COMPONENTS_SQL = """
WITH RECURSIVE w AS (
  SELECT DISTINCT v.user_id, l.course_id FROM chapter_views v
  JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) l USING (chapter_id) WHERE v.user_id IS NOT NULL),
top AS (SELECT user_id FROM chapter_views WHERE user_id IS NOT NULL GROUP BY user_id
        ORDER BY count(*) DESC, user_id LIMIT 1),
e AS (
  SELECT a.course_id AS src, b.course_id AS dst FROM w a JOIN w b ON a.user_id = b.user_id AND a.course_id < b.course_id
  WHERE a.user_id NOT IN (SELECT user_id FROM top) GROUP BY ALL HAVING count(*) >= 20),
und AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
reach(node, r) USING KEY (node, r) AS (
  SELECT DISTINCT course_id, course_id FROM w
  UNION
  SELECT reach.node, und.dst FROM reach JOIN und ON reach.r = und.src)
SELECT node AS course_id, min(r) AS component FROM reach GROUP BY node
"""
