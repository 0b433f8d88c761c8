"""Course ranking and its steps: who watched how much of which course.

A learner scores a course by the share of its chapters they watched (10, 4, 2 or
0 points by tier); a course's score is the sum over learners.

Plan shape at scale: ``chapter_views`` is the only large table.  It is reduced
to distinct (user, chapter) pairs first (partial aggregation absorbs re-watches
and repeated deliveries before the shuffle), joined once to a chapter->course
link table that already carries each course's size, and then aggregated twice
(per learner and course, then per course).  The catalog tables are dimension
sized; Spark broadcasts them when their measured size allows and otherwise
shuffles, with adaptive execution splitting the partition of a hot chapter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.scoring import completion_ratio, tier_points
from coursepulse.functions.time import utc_year
from coursepulse.operators.topk import top_k_per_group
from coursepulse.sources.tables import Tables

# ---------------------------------------------------------------------------
# Steps
# ---------------------------------------------------------------------------


def distinct_view_pairs(views: DataFrame, extra: tuple[str, ...] = (), require_ids: bool = True) -> DataFrame:
    """Distinct (extra..., user_id, chapter_id) of chapter views.

    With ``require_ids`` rows lacking a user or chapter are dropped; otherwise null
    is kept as its own value.
    """
    cols = [*extra, "user_id", "chapter_id"]
    out = views.select(*cols)
    if require_ids:
        out = out.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
    return out.distinct()


def count_chapters(chapters: DataFrame) -> DataFrame:
    """(course_id, chapter_count): chapter rows per course, repeated rows included."""
    return chapters.groupBy("course_id").agg(F.count(F.lit(1)).alias("chapter_count"))


def chapter_links(chapters: DataFrame) -> DataFrame:
    """(chapter_id, course_id, multiplicity, chapter_count): one row per chapter and course.

    ``multiplicity`` counts repeated chapter rows, which add to both sides of the ratio.
    """
    links = chapters.groupBy("chapter_id", "course_id").agg(F.count(F.lit(1)).alias("multiplicity"))
    return links.join(count_chapters(chapters), "course_id")


def seen_per_user_course(pairs: DataFrame, chapters: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(extra..., user_id, course_id, chapter_count, seen) from distinct view pairs."""
    return (
        pairs.join(chapter_links(chapters), "chapter_id")
        .groupBy(*extra, "user_id", "course_id", "chapter_count")
        .agg(F.sum("multiplicity").alias("seen"))
    )


def score_pairs(seen: DataFrame) -> DataFrame:
    """Add ratio and tier score to per-learner seen counts."""
    return seen.withColumn("ratio", completion_ratio("seen", "chapter_count")).withColumn(
        "score", tier_points("seen", "chapter_count")
    )


def completion(views: DataFrame, chapters: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Scored (extra..., user_id, course_id, seen, chapter_count, ratio, score)."""
    return score_pairs(seen_per_user_course(distinct_view_pairs(views, extra), chapters, extra))


def score_totals(scored: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(extra..., course_id, total, viewers): summed tier points per course."""
    return scored.groupBy(*extra, "course_id").agg(
        F.sum("score").cast("bigint").alias("total"), F.count(F.lit(1)).alias("viewers")
    )


def titled(totals: DataFrame, courses: DataFrame) -> DataFrame:
    """Attach every distinct title of the course; courses missing from the catalog drop out."""
    return totals.join(courses.select("course_id", "title").distinct(), "course_id")


def rank_courses(views: DataFrame, chapters: DataFrame, courses: DataFrame) -> DataFrame:
    """(course_id, title, score) ordered by score descending, then course_id and title."""
    totals = score_totals(completion(views, chapters))
    return (
        titled(totals, courses)
        .select("course_id", "title", F.col("total").alias("score"))
        .orderBy(F.desc("score"), "course_id", "title")
    )


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------


def course_ranking(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return rank_courses(t.chapter_views, t.chapters, t.courses)


def distinct_views(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_view_pairs(Tables(spark, tables).chapter_views, require_ids=False)


def chapters_per_course(spark: SparkSession, tables: str) -> DataFrame:
    return count_chapters(Tables(spark, tables).chapters)


def chapters_seen_per_user_course(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    seen = seen_per_user_course(distinct_view_pairs(t.chapter_views), t.chapters)
    return seen.select("user_id", "course_id", "seen")


def user_course_completion(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return completion(t.chapter_views, t.chapters).select(
        "user_id", "course_id", "seen", "chapter_count", "ratio", "score"
    )


def course_score_totals(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return score_totals(completion(t.chapter_views, t.chapters))


def course_chapter_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Sorted chapter ids per course; a course's list is bounded by its chapter count."""
    lists = Tables(spark, tables).chapters.groupBy("course_id").agg(
        F.sort_array(F.collect_list("chapter_id")).alias("chapter_ids")
    )
    return lists.withColumn("n", F.size("chapter_ids").cast("bigint"))


def top_chapters_by_viewers(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The k chapters with most distinct viewers; ranks are assigned after the top-k cut."""
    views = Tables(spark, tables).chapter_views
    viewers = (
        views.where(F.col("chapter_id").isNotNull())
        .groupBy("chapter_id")
        .agg(F.countDistinct("user_id").alias("viewers"))
    )
    top = viewers.orderBy(F.desc("viewers"), "chapter_id").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("viewers"), "chapter_id")))
    return ranked.select("rank", "chapter_id", "viewers")


def course_ranking_by_year(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    views = t.chapter_views.withColumn("year", utc_year("viewed_at"))
    totals = score_totals(completion(views, t.chapters, ("year",)), ("year",))
    return (
        titled(totals, t.courses)
        .select("year", "course_id", "title", F.col("total").alias("score"))
        .orderBy("year", F.desc("score"), "course_id", "title")
    )


def course_ranking_by_country(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    countries = t.learners.select("user_id", "country").where(F.col("country").isNotNull()).distinct()
    views = distinct_view_pairs(t.chapter_views).join(countries, "user_id")
    totals = score_totals(score_pairs(seen_per_user_course(views, t.chapters, ("country",))), ("country",))
    return (
        titled(totals, t.courses)
        .select("country", "course_id", "title", F.col("total").alias("score"))
        .orderBy("country", F.desc("score"), "course_id", "title")
    )


def course_completion_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct viewers per (course, position) and their share of the first position's viewers."""
    t = Tables(spark, tables)
    return funnel(t.chapter_views, t.chapters)


def funnel(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, position, viewers, retained) for every position of the catalog.

    Chapters sharing a position pool their viewers; retained is null when the
    course's first position has no viewer.
    """
    slots = chapters.select("course_id", "position", "chapter_id").distinct()
    viewers = (
        views.where(F.col("user_id").isNotNull())
        .select("user_id", "chapter_id")
        .distinct()
        .join(slots, "chapter_id")
        .groupBy("course_id", "position")
        .agg(F.countDistinct("user_id").alias("viewers"))
    )
    grid = (
        slots.select("course_id", "position")
        .distinct()
        .join(viewers, ["course_id", "position"], "left")
        .withColumn("viewers", F.coalesce("viewers", F.lit(0)).cast("bigint"))
    )
    first = F.first("viewers").over(Window.partitionBy("course_id").orderBy("position"))
    return grid.withColumn(
        "retained", F.when(first > 0, F.col("viewers") / first)
    ).select("course_id", "position", "viewers", "retained")


def chapter_dropoff(spark: SparkSession, tables: str) -> DataFrame:
    """Share of a chapter's learners who also watched the next chapter of the course."""
    t = Tables(spark, tables)
    return dropoff(t.chapter_views, t.chapters)


def dropoff(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, position, from_viewers, both, kept) for consecutive single-chapter positions."""
    slots = (
        chapters.select("course_id", "position", "chapter_id")
        .distinct()
        .groupBy("course_id", "position")
        .agg(F.count(F.lit(1)).alias("n"), F.min("chapter_id").alias("chapter_id"))
        .where(F.col("n") == 1)
        .drop("n")
    )
    nxt = slots.select(
        "course_id", (F.col("position") - 1).alias("position"), F.col("chapter_id").alias("next_chapter")
    )
    steps = slots.join(nxt, ["course_id", "position"])
    seen = views.where(F.col("user_id").isNotNull()).select("user_id", "chapter_id").distinct()
    from_viewers = seen.groupBy("chapter_id").agg(F.count(F.lit(1)).alias("from_viewers"))
    both = (
        seen.join(steps, "chapter_id")
        .join(
            seen.select("user_id", F.col("chapter_id").alias("next_chapter")),
            ["user_id", "next_chapter"],
            "left_semi",
        )
        .groupBy("course_id", "position")
        .agg(F.count(F.lit(1)).alias("both"))
    )
    out = (
        steps.join(from_viewers, "chapter_id", "left")
        .join(both, ["course_id", "position"], "left")
        .select(
            "course_id",
            "position",
            F.coalesce("from_viewers", F.lit(0)).cast("bigint").alias("from_viewers"),
            F.coalesce("both", F.lit(0)).cast("bigint").alias("both"),
        )
    )
    return out.withColumn("kept", F.when(F.col("from_viewers") > 0, F.col("both") / F.col("from_viewers")))


def course_rank_within_category(spark: SparkSession, tables: str) -> DataFrame:
    """Competition rank of each course's score within each of its categories."""
    t = Tables(spark, tables)
    totals = score_totals(completion(t.chapter_views, t.chapters)).select("course_id", F.col("total").alias("score"))
    return rank_in_categories(totals, t.courses)


def rank_in_categories(totals: DataFrame, courses: DataFrame) -> DataFrame:
    """(category, course_id, score, rank) from (course_id, score).

    A course is ranked in each of its named categories; a course with no named
    category is ranked in the null category.  Ties share a rank.
    """
    cats = courses.select("course_id", "category").distinct()
    has_named = cats.groupBy("course_id").agg(F.max(F.col("category").isNotNull()).alias("named"))
    cats = cats.join(has_named, "course_id").where(F.col("category").isNotNull() | ~F.col("named"))
    ranked = totals.join(cats.select("course_id", "category"), "course_id")
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc("score")))
    return ranked.select("category", "course_id", "score", rank.cast("int").alias("rank"))


def course_completion_rate(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    scored = completion(t.chapter_views, t.chapters)
    rates = scored.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("starters"),
        F.count(F.when(F.col("score") == 10, 1)).alias("completers"),
    )
    titles = t.courses.groupBy("course_id").agg(F.min("title").alias("title"))
    return (
        rates.join(titles, "course_id", "left")
        .select("course_id", "title", "starters", "completers", (F.col("completers") / F.col("starters")).alias("rate"))
    )


def courses_without_views(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    watched_chapters = t.chapter_views.where(F.col("user_id").isNotNull()).select("chapter_id").distinct()
    watched = t.chapters.join(watched_chapters, "chapter_id", "left_semi").select("course_id").distinct()
    catalog = t.courses.select("course_id").distinct().join(watched, "course_id", "left_anti")
    counts = count_chapters(t.chapters)
    return catalog.join(counts, "course_id", "left").select(
        "course_id", F.coalesce("chapter_count", F.lit(0)).cast("bigint").alias("chapter_count")
    )


def first_course_per_learner(spark: SparkSession, tables: str) -> DataFrame:
    """Earliest view of each learner and the smallest course id at that time.

    ``min`` over a (time, course) struct is a partial aggregate, so a very active
    learner never gathers in one place.
    """
    t = Tables(spark, tables)
    courses_of = t.chapters.select("chapter_id", "course_id").distinct()
    firsts = (
        t.chapter_views.where(F.col("user_id").isNotNull())
        .select("user_id", "chapter_id", "viewed_at")
        .join(courses_of, "chapter_id")
        .groupBy("user_id")
        .agg(F.min(F.struct("viewed_at", "course_id")).alias("first"))
    )
    return firsts.select("user_id", F.col("first.course_id").alias("course_id"), F.col("first.viewed_at").alias("first_viewed_at"))


def completion_times(views: DataFrame, chapters: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(course_id, completers, median_days, avg_days): how long completing learners took.

    For each learner who completed a course (more than 9/10 of its chapter rows
    seen), the span in days from their first to their last view of the course's
    chapters.  The median is a bounded quantile summary (rank error at most
    completers / ``accuracy``), so a very popular course never gathers its
    learners' spans in one place; the mean is exact.
    """
    links = chapters.select("chapter_id", "course_id").distinct()
    spans = (
        views.where(F.col("user_id").isNotNull())
        .select("user_id", "chapter_id", "viewed_at")
        .join(links, "chapter_id")
        .groupBy("user_id", "course_id")
        .agg(F.min("viewed_at").alias("first"), F.max("viewed_at").alias("last"))
    )
    done = completion(views, chapters).where(F.col("score") == 10).select("user_id", "course_id")
    days = (F.unix_micros("last") - F.unix_micros("first")) / F.lit(86_400_000_000.0)
    timed = spans.join(done, ["user_id", "course_id"]).select("course_id", days.alias("days"))
    return timed.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("completers"),
        F.percentile_approx("days", 0.5, accuracy).alias("median_days"),
        F.avg("days").alias("avg_days"),
    )


def course_completion_time(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return completion_times(t.chapter_views, t.chapters)


def next_courses(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, next_course_id, learners, share): the course learners most often start next.

    Each learner's courses are ordered by their first view (then course id); a
    step goes from one course to the following one.  Per course, the next course
    taken by the most learners is kept (smallest id on ties), with its share of
    all steps out of the course.  Ordering happens per learner over that
    learner's courses only, which the catalog size bounds.
    """
    links = chapters.select("chapter_id", "course_id").distinct()
    starts = (
        views.where(F.col("user_id").isNotNull())
        .select("user_id", "chapter_id", "viewed_at")
        .join(links, "chapter_id")
        .groupBy("user_id", "course_id")
        .agg(F.min("viewed_at").alias("first"))
    )
    following = F.lead("course_id").over(Window.partitionBy("user_id").orderBy("first", "course_id"))
    steps = starts.withColumn("next_course_id", following).where(F.col("next_course_id").isNotNull())
    counts = steps.groupBy("course_id", "next_course_id").agg(F.count(F.lit(1)).alias("learners"))
    totals = counts.groupBy("course_id").agg(F.sum("learners").alias("steps"))
    best = top_k_per_group(counts, ["course_id"], [F.desc("learners"), "next_course_id"], 1)
    return best.join(totals, "course_id").select(
        "course_id", "next_course_id", "learners", (F.col("learners") / F.col("steps")).alias("share")
    )


def learner_course_path(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return next_courses(t.chapter_views, t.chapters)


def course_rank_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Each catalog course's competition rank per viewing year and its move since the year before.

    rank = 1 + courses of the year with a higher score; previous_rank is the
    course's rank in the calendar year before (null if it was not ranked then);
    change = previous_rank - rank, positive when the course moved up.
    """
    t = Tables(spark, tables)
    views = t.chapter_views.withColumn("year", utc_year("viewed_at"))
    totals = score_totals(completion(views, t.chapters, ("year",)), ("year",))
    catalog = t.courses.select("course_id").distinct()
    ranked = totals.join(catalog, "course_id", "left_semi").select(
        "year",
        "course_id",
        F.col("total").alias("score"),
        F.rank().over(Window.partitionBy("year").orderBy(F.desc("total"))).cast("int").alias("rank"),
    )
    before = ranked.select((F.col("year") + 1).alias("year"), "course_id", F.col("rank").alias("previous_rank"))
    return ranked.join(before, ["year", "course_id"], "left").select(
        "year", "course_id", "score", "rank", "previous_rank", (F.col("previous_rank") - F.col("rank")).alias("change")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above, over tables named as in the catalog
# ---------------------------------------------------------------------------

_COMPLETION_CTE = """
pairs AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL),
sizes AS (SELECT course_id, count(*) AS chapter_count FROM chapters GROUP BY course_id),
seen AS (
  SELECT p.user_id, c.course_id, count(*) AS seen
  FROM pairs p JOIN chapters c ON p.chapter_id = c.chapter_id
  GROUP BY p.user_id, c.course_id),
scored AS (
  SELECT s.user_id, s.course_id, s.seen, z.chapter_count,
         s.seen::DOUBLE / z.chapter_count AS ratio,
         (CASE WHEN s.seen::DOUBLE / z.chapter_count > 0.9 THEN 10
               WHEN s.seen::DOUBLE / z.chapter_count > 0.5 THEN 4
               WHEN s.seen::DOUBLE / z.chapter_count > 0.25 THEN 2 ELSE 0 END)::INTEGER AS score
  FROM seen s JOIN sizes z ON s.course_id = z.course_id)
"""

COURSE_RANKING_SQL = f"""
WITH {_COMPLETION_CTE},
totals AS (SELECT course_id, sum(score)::BIGINT AS score FROM scored GROUP BY course_id)
SELECT t.course_id, c.title, t.score
FROM totals t JOIN (SELECT DISTINCT course_id, title FROM courses) c ON t.course_id = c.course_id
ORDER BY t.score DESC, t.course_id, c.title
"""

DISTINCT_VIEWS_SQL = "SELECT DISTINCT user_id, chapter_id FROM chapter_views"

CHAPTERS_PER_COURSE_SQL = "SELECT course_id, count(*) AS chapter_count FROM chapters GROUP BY course_id"

CHAPTERS_SEEN_PER_USER_COURSE_SQL = f"WITH {_COMPLETION_CTE} SELECT user_id, course_id, seen FROM seen"

USER_COURSE_COMPLETION_SQL = (
    f"WITH {_COMPLETION_CTE} SELECT user_id, course_id, seen, chapter_count, ratio, score FROM scored"
)

COURSE_SCORE_TOTALS_SQL = f"""
WITH {_COMPLETION_CTE}
SELECT course_id, sum(score)::BIGINT AS total, count(*) AS viewers FROM scored GROUP BY course_id
"""

COURSE_CHAPTER_LISTS_SQL = """
SELECT course_id, list_sort(list(chapter_id)) AS chapter_ids, count(*) AS n FROM chapters GROUP BY course_id
"""

TOP_CHAPTERS_BY_VIEWERS_SQL = """
SELECT (row_number() OVER (ORDER BY viewers DESC, chapter_id))::INTEGER AS rank, chapter_id, viewers
FROM (SELECT chapter_id, count(DISTINCT user_id) AS viewers FROM chapter_views
      WHERE chapter_id IS NOT NULL GROUP BY chapter_id)
ORDER BY viewers DESC, chapter_id LIMIT 100
"""

COURSE_RANKING_BY_YEAR_SQL = """
WITH pairs AS (
  SELECT DISTINCT year(viewed_at AT TIME ZONE 'UTC')::INTEGER AS year, user_id, chapter_id FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL),
sizes AS (SELECT course_id, count(*) AS chapter_count FROM chapters GROUP BY course_id),
seen AS (
  SELECT p.year, p.user_id, c.course_id, count(*) AS seen
  FROM pairs p JOIN chapters c ON p.chapter_id = c.chapter_id GROUP BY ALL),
scored AS (
  SELECT s.year, s.course_id,
         CASE WHEN s.seen::DOUBLE / z.chapter_count > 0.9 THEN 10
              WHEN s.seen::DOUBLE / z.chapter_count > 0.5 THEN 4
              WHEN s.seen::DOUBLE / z.chapter_count > 0.25 THEN 2 ELSE 0 END AS score
  FROM seen s JOIN sizes z ON s.course_id = z.course_id),
totals AS (SELECT year, course_id, sum(score)::BIGINT AS score FROM scored GROUP BY year, course_id)
SELECT t.year, t.course_id, c.title, t.score
FROM totals t JOIN (SELECT DISTINCT course_id, title FROM courses) c ON t.course_id = c.course_id
ORDER BY t.year, t.score DESC, t.course_id, c.title
"""

COURSE_RANKING_BY_COUNTRY_SQL = """
WITH countries AS (SELECT DISTINCT user_id, country FROM learners WHERE country IS NOT NULL),
pairs AS (
  SELECT DISTINCT l.country, v.user_id, v.chapter_id FROM chapter_views v JOIN countries l ON v.user_id = l.user_id
  WHERE v.chapter_id IS NOT NULL),
sizes AS (SELECT course_id, count(*) AS chapter_count FROM chapters GROUP BY course_id),
seen AS (
  SELECT p.country, p.user_id, c.course_id, count(*) AS seen
  FROM pairs p JOIN chapters c ON p.chapter_id = c.chapter_id GROUP BY ALL),
scored AS (
  SELECT s.country, s.course_id,
         CASE WHEN s.seen::DOUBLE / z.chapter_count > 0.9 THEN 10
              WHEN s.seen::DOUBLE / z.chapter_count > 0.5 THEN 4
              WHEN s.seen::DOUBLE / z.chapter_count > 0.25 THEN 2 ELSE 0 END AS score
  FROM seen s JOIN sizes z ON s.course_id = z.course_id),
totals AS (SELECT country, course_id, sum(score)::BIGINT AS score FROM scored GROUP BY country, course_id)
SELECT t.country, t.course_id, c.title, t.score
FROM totals t JOIN (SELECT DISTINCT course_id, title FROM courses) c ON t.course_id = c.course_id
"""

COURSE_COMPLETION_FUNNEL_SQL = """
WITH slots AS (SELECT DISTINCT course_id, position, chapter_id FROM chapters),
viewers AS (
  SELECT s.course_id, s.position, count(DISTINCT v.user_id) AS viewers
  FROM slots s JOIN chapter_views v ON v.chapter_id = s.chapter_id WHERE v.user_id IS NOT NULL
  GROUP BY s.course_id, s.position),
grid AS (
  SELECT g.course_id, g.position, coalesce(v.viewers, 0)::BIGINT AS viewers
  FROM (SELECT DISTINCT course_id, position FROM slots) g
  LEFT JOIN viewers v ON g.course_id = v.course_id AND g.position = v.position)
SELECT course_id, position, viewers,
  CASE WHEN first_value(viewers) OVER w > 0 THEN viewers / first_value(viewers) OVER w END AS retained
FROM grid WINDOW w AS (PARTITION BY course_id ORDER BY position)
"""

CHAPTER_DROPOFF_SQL = """
WITH slots AS (
  SELECT course_id, position, min(chapter_id) AS chapter_id
  FROM (SELECT DISTINCT course_id, position, chapter_id FROM chapters)
  GROUP BY course_id, position HAVING count(*) = 1),
steps AS (
  SELECT a.course_id, a.position, a.chapter_id, b.chapter_id AS next_chapter
  FROM slots a JOIN slots b ON a.course_id = b.course_id AND b.position = a.position + 1),
seen AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE user_id IS NOT NULL),
counted AS (
  SELECT s.course_id, s.position,
    (SELECT count(*) FROM seen x WHERE x.chapter_id = s.chapter_id) AS from_viewers,
    (SELECT count(*) FROM seen x JOIN seen y ON x.user_id = y.user_id
      WHERE x.chapter_id = s.chapter_id AND y.chapter_id = s.next_chapter) AS "both"
  FROM steps s)
SELECT course_id, position, from_viewers, "both", CASE WHEN from_viewers > 0 THEN "both" / from_viewers END AS kept
FROM counted
"""

COURSE_RANK_WITHIN_CATEGORY_SQL = f"""
WITH {_COMPLETION_CTE},
totals AS (SELECT course_id, sum(score)::BIGINT AS score FROM scored GROUP BY course_id),
cats AS (
  SELECT DISTINCT course_id, category FROM courses c
  WHERE category IS NOT NULL
     OR NOT EXISTS (SELECT 1 FROM courses d WHERE d.course_id = c.course_id AND d.category IS NOT NULL))
SELECT c.category, t.course_id, t.score,
       (rank() OVER (PARTITION BY c.category ORDER BY t.score DESC))::INTEGER AS rank
FROM totals t JOIN cats c ON t.course_id = c.course_id
"""

COURSE_COMPLETION_RATE_SQL = f"""
WITH {_COMPLETION_CTE},
rates AS (
  SELECT course_id, count(*) AS starters, count(*) FILTER (WHERE ratio > 0.9) AS completers
  FROM scored GROUP BY course_id)
SELECT r.course_id, t.title, r.starters, r.completers, r.completers / r.starters AS rate
FROM rates r LEFT JOIN (SELECT course_id, min(title) AS title FROM courses GROUP BY course_id) t
  ON r.course_id = t.course_id
"""

COURSES_WITHOUT_VIEWS_SQL = """
WITH watched AS (
  SELECT DISTINCT c.course_id FROM chapters c JOIN chapter_views v ON v.chapter_id = c.chapter_id
  WHERE v.user_id IS NOT NULL)
SELECT k.course_id, (SELECT count(*) FROM chapters c WHERE c.course_id = k.course_id) AS chapter_count
FROM (SELECT DISTINCT course_id FROM courses) k
WHERE k.course_id NOT IN (SELECT course_id FROM watched)
"""

FIRST_COURSE_PER_LEARNER_SQL = """
WITH rows AS (
  SELECT v.user_id, c.course_id, v.viewed_at FROM chapter_views v
  JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c ON v.chapter_id = c.chapter_id
  WHERE v.user_id IS NOT NULL)
SELECT user_id, arg_min(course_id, (viewed_at, course_id)) AS course_id, min(viewed_at) AS first_viewed_at
FROM rows GROUP BY user_id
"""

COURSE_RANK_DRIFT_SQL = """
WITH pairs AS (
  SELECT DISTINCT year(viewed_at AT TIME ZONE 'UTC')::INTEGER AS year, user_id, chapter_id FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL),
sizes AS (SELECT course_id, count(*) AS chapter_count FROM chapters GROUP BY course_id),
seen AS (SELECT p.year, p.user_id, c.course_id, count(*) AS seen FROM pairs p JOIN chapters c USING (chapter_id) GROUP BY ALL),
scored AS (
  SELECT s.year, s.course_id,
         CASE WHEN s.seen::DOUBLE / z.chapter_count > 0.9 THEN 10 WHEN s.seen::DOUBLE / z.chapter_count > 0.5 THEN 4
              WHEN s.seen::DOUBLE / z.chapter_count > 0.25 THEN 2 ELSE 0 END AS score
  FROM seen s JOIN sizes z USING (course_id)),
ranked AS (
  SELECT year, course_id, sum(score)::BIGINT AS score,
         (rank() OVER (PARTITION BY year ORDER BY sum(score) DESC))::INTEGER AS rank
  FROM scored WHERE course_id IN (SELECT course_id FROM courses) GROUP BY year, course_id)
SELECT a.year, a.course_id, a.score, a.rank, b.rank AS previous_rank, b.rank - a.rank AS change
FROM ranked a LEFT JOIN ranked b ON b.course_id = a.course_id AND b.year = a.year - 1
"""

LEARNER_COURSE_PATH_SQL = """
WITH starts AS (
  SELECT v.user_id, l.course_id, min(v.viewed_at) AS first FROM chapter_views v
  JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) l USING (chapter_id)
  WHERE v.user_id IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT course_id, lead(course_id) OVER (PARTITION BY user_id ORDER BY first, course_id) AS next_course_id FROM starts),
counts AS (SELECT course_id, next_course_id, count(*) AS learners FROM steps WHERE next_course_id IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY learners DESC, next_course_id) AS r,
         sum(learners) OVER (PARTITION BY course_id) AS total
  FROM counts)
SELECT course_id, next_course_id, learners, learners / total AS share FROM ranked WHERE r = 1
"""
