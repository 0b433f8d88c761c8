"""Course activity over time: watch time, devices, monthly viewers, a dense month grid.

Views are attributed to courses through the distinct (chapter, course) links of
the catalog; a chapter shared by two courses counts for both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, MICROS_PER_SECOND, utc_date, utc_month
from coursepulse.sources.tables import Tables

GRID_FIRST_MONTH = dt.date(2015, 1, 1)
GRID_LAST_MONTH = dt.date(2018, 12, 1)


def course_links(chapters: DataFrame) -> DataFrame:
    """Distinct (chapter_id, course_id) pairs of the catalog."""
    return chapters.select("chapter_id", "course_id").distinct()


def attributed_views(views: DataFrame, chapters: DataFrame, distinct_rows: bool = True) -> DataFrame:
    """View rows with the course_id of each course their chapter belongs to."""
    v = views.distinct() if distinct_rows else views
    return v.join(course_links(chapters), "chapter_id")


def watch_time(views: DataFrame, chapters: DataFrame) -> DataFrame:
    return attributed_views(views, chapters).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.coalesce(F.sum("seconds_watched"), F.lit(0)).cast("bigint").alias("seconds"),
        F.countDistinct("user_id").alias("viewers"),
    )


def device_mix(views: DataFrame, chapters: DataFrame) -> DataFrame:
    per = attributed_views(views, chapters).groupBy("course_id", "device").agg(F.count(F.lit(1)).alias("views"))
    totals = per.groupBy("course_id").agg(F.sum("views").alias("course_views"))
    return per.join(totals, "course_id").select(
        "course_id", "device", "views", (F.col("views") / F.col("course_views")).alias("share")
    )


def monthly_viewers(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, month, viewers) for every month with at least one viewer."""
    v = views.where(F.col("user_id").isNotNull()).select("user_id", "chapter_id", utc_month("viewed_at").alias("month"))
    return v.distinct().join(course_links(chapters), "chapter_id").groupBy("course_id", "month").agg(
        F.countDistinct("user_id").alias("viewers")
    )


def popularity_trend(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Monthly viewers per course in the reporting range, with those of the previous month, in range or not, and the change."""
    current = monthly_viewers(views, chapters)
    prior = current.select(
        "course_id", F.add_months("month", 1).alias("month"), F.col("viewers").alias("previous")
    )
    current = current.where(F.col("month").between(F.lit(GRID_FIRST_MONTH), F.lit(GRID_LAST_MONTH)))
    out = current.join(prior, ["course_id", "month"], "left").withColumn(
        "previous", F.coalesce("previous", F.lit(0)).cast("bigint")
    )
    return out.select("course_id", "month", "viewers", "previous", (F.col("viewers") - F.col("previous")).alias("change"))


def month_grid(courses: DataFrame, chapters: DataFrame, views: DataFrame) -> DataFrame:
    """Dense (course, month) grid of view rows over the reporting range, zero-filled.

    The 48 months are generated on each course row, so the grid needs no cross join.
    """
    months = F.sequence(F.lit(GRID_FIRST_MONTH), F.lit(GRID_LAST_MONTH), F.expr("INTERVAL 1 MONTH"))
    grid = courses.select("course_id").distinct().select("course_id", F.explode(months).alias("month"))
    counts = (
        views.select("chapter_id", utc_month("viewed_at").alias("month"))
        .join(course_links(chapters), "chapter_id")
        .groupBy("course_id", "month")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    return grid.join(counts, ["course_id", "month"], "left").select(
        "course_id", "month", F.coalesce("views", F.lit(0)).cast("bigint").alias("views")
    )


def watch_completion(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per chapter with a known length: views and views watching at least 90% of it."""
    lengths = (
        chapters.groupBy("chapter_id")
        .agg(F.max("duration_seconds").alias("length"))
        .where(F.col("length").isNotNull())
    )
    v = views.distinct().where(F.col("seconds_watched").isNotNull()).select("chapter_id", "seconds_watched")
    full = F.col("seconds_watched").cast("bigint") * 10 >= F.col("length").cast("bigint") * 9
    out = v.join(lengths, "chapter_id").groupBy("chapter_id").agg(
        F.count(F.lit(1)).alias("views"), F.count(F.when(full, 1)).alias("full_views")
    )
    return out.withColumn("share", F.col("full_views") / F.col("views"))


def rewatch_rates(views: DataFrame) -> DataFrame:
    """Per chapter: learners, learners who viewed it on two or more UTC days, and their share.

    Views are first reduced to distinct (chapter, learner, day), so a hot chapter
    or learner is spread over days and learners before any per-chapter step.
    """
    days = (
        views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
        .select("chapter_id", "user_id", utc_date("viewed_at").alias("day"))
        .distinct()
    )
    per_learner = days.groupBy("chapter_id", "user_id").agg(F.count(F.lit(1)).alias("days"))
    out = per_learner.groupBy("chapter_id").agg(
        F.count(F.lit(1)).alias("learners"), F.count(F.when(F.col("days") >= 2, 1)).alias("rewatchers")
    )
    return out.withColumn("rate", F.col("rewatchers") / F.col("learners"))


def concurrent_peaks(views: DataFrame) -> DataFrame:
    """(day, peak, peak_at): the most views running at one moment of each UTC day, and the first such moment.

    Starts and ends are summed per moment and added up within each minute; a day then
    only orders its 1,440 minutes, however many views it holds.
    """
    def floor(micros: Column, unit: int) -> Column:
        return micros - F.pmod(micros, F.lit(unit))

    start, end, day = F.col("start"), F.col("end"), F.col("day")
    runs = views.where("seconds_watched > 0").distinct().select(
        F.unix_micros("viewed_at").alias("start"),
        (F.unix_micros("viewed_at") + F.col("seconds_watched").cast("bigint") * MICROS_PER_SECOND).alias("end"),
    )
    days = F.sequence(floor(start, MICROS_PER_DAY), floor(end - 1, MICROS_PER_DAY), F.lit(MICROS_PER_DAY))
    change = F.array(
        F.struct(F.greatest(start, day).alias("at"), F.lit(1).alias("step")), F.struct(end.alias("at"), F.lit(-1).alias("step"))
    )
    changes = (
        runs.select("start", "end", F.explode(days).alias("day")).select("day", F.inline(change))
        .where(F.col("at") < day + MICROS_PER_DAY)
        .groupBy("day", "at").agg(F.sum("step").alias("step"))
        .withColumn("minute", floor(F.col("at"), MICROS_PER_MINUTE))
    )
    inside = Window.partitionBy("day", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minutes = changes.withColumn("running", F.sum("step").over(inside)).groupBy("day", "minute").agg(
        F.max(F.struct("running", (-F.col("at")).alias("at"))).alias("top"), F.sum("step").alias("step")
    )
    before = F.sum("step").over(Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    peak = minutes.select("day", F.struct((F.coalesce(before, F.lit(0)) + F.col("top.running")).alias("running"), "top.at").alias("top"))
    return peak.groupBy("day").agg(F.max("top").alias("top")).select(
        utc_date(F.timestamp_micros("day")).alias("day"), F.col("top.running").alias("peak"), F.timestamp_micros(-F.col("top.at")).alias("peak_at")
    )


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------


def course_watch_time(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return watch_time(t.chapter_views, t.chapters)


def device_mix_by_course(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return device_mix(t.chapter_views, t.chapters)


def course_popularity_trend(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return popularity_trend(t.chapter_views, t.chapters)


def course_month_view_grid(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return month_grid(t.courses, t.chapters, t.chapter_views)


def chapter_rewatch_rate(spark: SparkSession, tables: str) -> DataFrame:
    return rewatch_rates(Tables(spark, tables).chapter_views)


def chapter_watch_completion(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return watch_completion(t.chapter_views, t.chapters)


def peak_concurrent_views(spark: SparkSession, tables: str) -> DataFrame:
    return concurrent_peaks(Tables(spark, tables).chapter_views)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_ATTRIBUTED_CTE = """
links AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
av AS (SELECT v.*, l.course_id FROM (SELECT DISTINCT * FROM chapter_views) v JOIN links l USING (chapter_id))
"""

COURSE_WATCH_TIME_SQL = f"""
WITH {_ATTRIBUTED_CTE}
SELECT course_id, count(*) AS views, coalesce(sum(seconds_watched), 0)::BIGINT AS seconds,
       count(DISTINCT user_id) AS viewers
FROM av GROUP BY course_id
"""

DEVICE_MIX_BY_COURSE_SQL = f"""
WITH {_ATTRIBUTED_CTE},
per AS (SELECT course_id, device, count(*) AS views FROM av GROUP BY ALL)
SELECT course_id, device, views, views / sum(views) OVER (PARTITION BY course_id) AS share FROM per
"""

COURSE_POPULARITY_TREND_SQL = """
WITH links AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
m AS (
  SELECT l.course_id, date_trunc('month', v.viewed_at AT TIME ZONE 'UTC')::DATE AS month,
         count(DISTINCT v.user_id) AS viewers
  FROM chapter_views v JOIN links l USING (chapter_id)
  WHERE v.user_id IS NOT NULL GROUP BY ALL)
SELECT a.course_id, a.month, a.viewers, coalesce(b.viewers, 0) AS previous, a.viewers - coalesce(b.viewers, 0) AS change
FROM m a LEFT JOIN m b ON a.course_id = b.course_id AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
WHERE a.month BETWEEN DATE '2015-01-01' AND DATE '2018-12-01'
"""

COURSE_MONTH_VIEW_GRID_SQL = """
WITH links AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
months AS (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2018-12-01', INTERVAL 1 MONTH))::DATE AS month),
c AS (
  SELECT l.course_id, date_trunc('month', v.viewed_at AT TIME ZONE 'UTC')::DATE AS month, count(*) AS views
  FROM chapter_views v JOIN links l USING (chapter_id) GROUP BY ALL)
SELECT k.course_id, m.month, coalesce(c.views, 0) AS views
FROM (SELECT DISTINCT course_id FROM courses) k CROSS JOIN months m
LEFT JOIN c ON c.course_id = k.course_id AND c.month = m.month
"""

CHAPTER_WATCH_COMPLETION_SQL = """
WITH len AS (SELECT chapter_id, max(duration_seconds) AS length FROM chapters GROUP BY chapter_id
             HAVING max(duration_seconds) IS NOT NULL),
v AS (SELECT DISTINCT * FROM chapter_views WHERE seconds_watched IS NOT NULL)
SELECT chapter_id, count(*) AS views, count(*) FILTER (WHERE v.seconds_watched >= 0.9 * len.length) AS full_views,
       full_views / views AS share
FROM v JOIN len USING (chapter_id) GROUP BY chapter_id
"""

CHAPTER_REWATCH_RATE_SQL = """
WITH d AS (
  SELECT DISTINCT chapter_id, user_id, (viewed_at AT TIME ZONE 'UTC')::DATE AS day FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL),
u AS (SELECT chapter_id, user_id, count(*) AS days FROM d GROUP BY ALL)
SELECT chapter_id, count(*) AS learners, count(*) FILTER (WHERE days >= 2) AS rewatchers,
       count(*) FILTER (WHERE days >= 2) / count(*) AS rate
FROM u GROUP BY chapter_id
"""

PEAK_CONCURRENT_VIEWS_SQL = """
WITH s AS (
  SELECT epoch_us(viewed_at) AS a, epoch_us(viewed_at) + seconds_watched::BIGINT * 1000000 AS b
  FROM (SELECT DISTINCT * FROM chapter_views WHERE seconds_watched > 0)),
d AS (SELECT a, b, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS day FROM s),
e AS (
  SELECT day, greatest(a, day * 86400000000) AS moment, 1 AS step FROM d
  UNION ALL SELECT day, b, -1 FROM d WHERE b < (day + 1) * 86400000000),
r AS (SELECT day, moment, sum(step) OVER (PARTITION BY day ORDER BY moment) AS running FROM e),
p AS (SELECT day, moment, running, row_number() OVER (PARTITION BY day ORDER BY running DESC, moment) AS place FROM r)
SELECT DATE '1970-01-01' + day::INTEGER AS day, running::BIGINT AS peak,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(moment) AS peak_at
FROM p WHERE place = 1
"""
