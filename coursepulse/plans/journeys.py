"""Where learners stand in their courses: certificates, resume points and skipped chapters.

Views are reduced to one row per learner and chapter before anything else.  Windows and
lists are then held per learner and course, so none outgrows the chapters of a course.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.scoring import completion_ratio
from coursepulse.functions.time import utc_date
from coursepulse.plans.courses import chapter_links, distinct_view_pairs
from coursepulse.sources.tables import Tables

CERTIFICATE_RATIO = 0.9


def chapter_positions(chapters: DataFrame) -> DataFrame:
    """(course_id, chapter_id, position): one row per chapter of a course, at its smallest position."""
    return chapters.groupBy("course_id", "chapter_id").agg(F.min("position").alias("position"))


def certificates(views: DataFrame, chapters: DataFrame, courses: DataFrame, learners: DataFrame) -> DataFrame:
    """(user_id, course_id, learner_name, title, completed_at) for each completed course.

    A course is complete at the first view after which more than nine tenths of its
    chapters are seen.
    """
    known = views.where("user_id IS NOT NULL AND chapter_id IS NOT NULL")
    first = known.groupBy("user_id", "chapter_id").agg(F.min("viewed_at").alias("at"))
    so_far = Window.partitionBy("user_id", "course_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = first.join(chapter_links(chapters), "chapter_id").withColumn("seen", F.sum("multiplicity").over(so_far))
    done = (
        seen.where(completion_ratio("seen", "chapter_count") > CERTIFICATE_RATIO)
        .groupBy("user_id", "course_id").agg(F.min("at").alias("completed_at"))
    )
    names = learners.groupBy("user_id").agg(F.min("name").alias("learner_name"))
    titles = courses.groupBy("course_id").agg(F.min("title").alias("title"))
    return done.join(names, "user_id", "left").join(titles, "course_id", "left").select(
        "user_id", "course_id", "learner_name", "title", "completed_at"
    )


def resume_points(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """The first unwatched chapter of each course that a learner has started but not finished.

    The chapters of a course are numbered in order, so the chapter to go on with is the first
    number that is missing among those watched, and no list of chapters is held per learner.
    """
    of_course = Window.partitionBy("course_id")
    numbered = chapter_positions(chapters).select(
        "*", F.row_number().over(of_course.orderBy("position", "chapter_id")).alias("number"), F.count(F.lit(1)).over(of_course).alias("size")
    )
    latest = views.where("user_id IS NOT NULL").groupBy("user_id", "chapter_id").agg(F.max("viewed_at").alias("at"))
    watched = latest.join(numbered.drop("position"), "chapter_id").withColumn(
        "turn", F.row_number().over(Window.partitionBy("user_id", "course_id").orderBy("number"))
    )
    skipped = F.min(F.when(F.col("number") > F.col("turn"), F.col("turn")))
    started = watched.groupBy("user_id", "course_id").agg(
        F.coalesce(skipped, F.max("turn") + 1).alias("number"), (F.max("size") - F.count(F.lit(1))).alias("chapters_left"), F.max("at").alias("last_viewed_at")
    )
    return started.where("chapters_left > 0").join(numbered.drop("size"), ["course_id", "number"]).select(
        "user_id", "course_id", F.col("chapter_id").alias("next_chapter_id"), F.col("position").alias("next_position"), "chapters_left", "last_viewed_at"
    )


def skip_rates(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per chapter, learners of the following position and how many of them never watched the chapter.

    Those who watched both are counted and subtracted, so learners are never paired
    with chapters that they did not watch.
    """
    level = F.dense_rank().over(Window.partitionBy("course_id").orderBy("position"))
    levels = chapter_positions(chapters).withColumn("level", level)
    of_learner = Window.partitionBy("user_id", "course_id")
    goes_on = F.max("level").over(of_learner.orderBy("level").rangeBetween(1, 1)).isNotNull()
    once = F.min("chapter_id").over(Window.partitionBy("user_id", "course_id", "level")) == F.col("chapter_id")
    counted = (
        distinct_view_pairs(views).join(levels, "chapter_id")
        .select("course_id", "chapter_id", "level", goes_on.cast("bigint").alias("goes_on"), once.cast("bigint").alias("once"))
        .groupBy("course_id", "chapter_id", "level").agg(F.sum("goes_on").alias("both"), F.sum("once").alias("once"))
    )
    viewers = counted.groupBy("course_id", (F.col("level") - 1).alias("level")).agg(F.sum("once").alias("viewers"))
    last = levels.groupBy("course_id").agg(F.max("level").alias("last"))
    followed = levels.join(last, "course_id").where("level < last")
    return (
        followed.join(viewers, ["course_id", "level"], "left")
        .join(counted.select("course_id", "chapter_id", "both"), ["course_id", "chapter_id"], "left")
        .select("course_id", "chapter_id", F.coalesce("viewers", F.lit(0)).alias("next_viewers"), F.coalesce("both", F.lit(0)).alias("both"))
        .select("course_id", "chapter_id", "next_viewers", (F.col("next_viewers") - F.col("both")).alias("skipped"))
        .withColumn("skip_rate", F.try_divide("skipped", "next_viewers"))
    )


def start_referrers(views: DataFrame, chapters: DataFrame, site_visits: DataFrame) -> DataFrame:
    """Per course and referrer, the learners whose latest visit before their first view came from it.

    Visits are ordered within a learner's day, and the last visit of each day is carried to
    later ones, so no task orders all visits of a busy account.
    """
    first = (
        views.where("user_id IS NOT NULL").groupBy("user_id", "chapter_id").agg(F.min("viewed_at").alias("at"))
        .join(chapter_positions(chapters), "chapter_id").groupBy("user_id", "course_id").agg(F.min("at").alias("at"))
    )
    visit = F.struct("started_at", "visit_id", "referrer")
    arrivals = site_visits.where("user_id IS NOT NULL").select("user_id", F.col("started_at").alias("at"), visit.alias("visit"))
    events = arrivals.unionByName(first, allowMissingColumns=True).withColumn("day", utc_date("at"))
    so_far = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.when(F.col("course_id").isNotNull(), F.struct("course_id", "latest"))
    days = events.withColumn("latest", F.max("visit").over(so_far)).groupBy("user_id", "day").agg(
        F.max("visit").alias("newest"), F.collect_list(start).alias("starts")
    )
    earlier = F.max("newest").over(Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    credited = days.withColumn("earlier", earlier).select("earlier", F.inline("starts")).select("course_id", F.coalesce("latest", "earlier").alias("visit"))
    return credited.groupBy("course_id", F.col("visit").isNotNull().alias("has_visit"), F.col("visit.referrer").alias("referrer")).agg(
        F.count(F.lit(1)).alias("starts")
    )


def course_certificates(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return certificates(t.chapter_views, t.chapters, t.courses, t.learners)


def course_resume_points(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return resume_points(t.chapter_views, t.chapters)


def chapter_skip_rate(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return skip_rates(t.chapter_views, t.chapters)


def course_start_referrers(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return start_referrers(t.chapter_views, t.chapters, t.site_visits)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

COURSE_CERTIFICATES_SQL = """
WITH f AS (
  SELECT user_id, chapter_id, min(viewed_at) AS at FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL GROUP BY ALL),
sizes AS (SELECT course_id, count(*) AS chapter_count FROM chapters GROUP BY ALL),
r AS (
  SELECT f.user_id, c.course_id, f.at, count(*) OVER (PARTITION BY f.user_id, c.course_id ORDER BY f.at) AS seen
  FROM f JOIN chapters c USING (chapter_id)),
d AS (
  SELECT r.user_id, r.course_id, min(r.at) AS completed_at FROM r JOIN sizes z USING (course_id)
  WHERE r.seen::DOUBLE / z.chapter_count > 0.9 GROUP BY ALL)
SELECT d.user_id, d.course_id, l.name AS learner_name, t.title, d.completed_at
FROM d LEFT JOIN (SELECT DISTINCT user_id, name FROM learners) l USING (user_id)
LEFT JOIN (SELECT course_id, min(title) AS title FROM courses GROUP BY ALL) t USING (course_id)
"""

COURSE_RESUME_POINTS_SQL = """
WITH p AS (SELECT course_id, chapter_id, min(position) AS position FROM chapters GROUP BY ALL),
s AS (
  SELECT v.user_id, p.course_id, max(v.viewed_at) AS last_viewed_at FROM chapter_views v JOIN p USING (chapter_id)
  WHERE v.user_id IS NOT NULL GROUP BY ALL),
u AS (
  SELECT s.*, p.chapter_id, p.position,
         row_number() OVER (PARTITION BY s.user_id, s.course_id ORDER BY p.position, p.chapter_id) AS place,
         count(*) OVER (PARTITION BY s.user_id, s.course_id) AS chapters_left
  FROM s JOIN p USING (course_id)
  ANTI JOIN chapter_views v ON v.user_id = s.user_id AND v.chapter_id = p.chapter_id)
SELECT user_id, course_id, chapter_id AS next_chapter_id, position AS next_position, chapters_left, last_viewed_at
FROM u WHERE place = 1
"""

CHAPTER_SKIP_RATE_SQL = """
WITH p AS (SELECT course_id, chapter_id, min(position) AS position FROM chapters GROUP BY ALL),
w AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE user_id IS NOT NULL),
n AS (
  SELECT a.course_id, a.chapter_id, min(b.position) AS following
  FROM p a JOIN p b ON a.course_id = b.course_id AND b.position > a.position GROUP BY ALL),
u AS (
  SELECT DISTINCT n.course_id, n.chapter_id, w.user_id
  FROM n JOIN p ON p.course_id = n.course_id AND p.position = n.following JOIN w ON w.chapter_id = p.chapter_id),
c AS (
  SELECT u.course_id, u.chapter_id, count(*) AS viewers, count(*) FILTER (WHERE w.user_id IS NULL) AS skipped
  FROM u LEFT JOIN w ON w.user_id = u.user_id AND w.chapter_id = u.chapter_id GROUP BY ALL)
SELECT n.course_id, n.chapter_id, coalesce(c.viewers, 0) AS next_viewers, coalesce(c.skipped, 0) AS skipped,
       c.skipped / c.viewers AS skip_rate
FROM n LEFT JOIN c USING (course_id, chapter_id)
"""

COURSE_START_REFERRERS_SQL = """
WITH s AS (
  SELECT v.user_id, c.course_id, min(v.viewed_at) AS at FROM chapter_views v JOIN chapters c USING (chapter_id)
  WHERE v.user_id IS NOT NULL GROUP BY ALL),
m AS (
  SELECT s.course_id, v.visit_id, v.referrer,
         row_number() OVER (PARTITION BY s.user_id, s.course_id ORDER BY v.started_at DESC NULLS LAST, v.visit_id DESC) AS place
  FROM s LEFT JOIN site_visits v ON v.user_id = s.user_id AND v.started_at <= s.at)
SELECT course_id, visit_id IS NOT NULL AS has_visit, referrer, count(*) AS starts FROM m WHERE place = 1 GROUP BY ALL
"""
