"""Course ranking on small hand-made inputs with hand-derived results."""

from pyspark.sql import functions as F
from coursepulse.plans.courses import completion, rank_courses

VIEWS = "user_id BIGINT, chapter_id BIGINT"
CHAPTERS = "chapter_id BIGINT, course_id BIGINT"
COURSES = "course_id BIGINT, title STRING"


def _rank(spark, views, chapters, courses):
    v = spark.createDataFrame(views, VIEWS)
    c = spark.createDataFrame(chapters, CHAPTERS)
    t = spark.createDataFrame(courses, COURSES)
    return [tuple(r) for r in rank_courses(v, c, t).collect()]


def test_one_learner_in_each_tier(spark):
    """Glazing: 4 of 4 chapters and 1 of 4; kilns: 1 of 3 and 2 of 3; throwing: 3 of 5, one of them watched twice."""
    views = [(501, c) for c in (31, 32, 33, 34)] + [(502, 41), (502, 51), (502, 52), (502, 55), (502, 52)] + [(503, 34), (503, 42), (503, 43)]
    chapters = [(c, 7) for c in range(31, 35)] + [(c, 8) for c in range(41, 44)] + [(c, 9) for c in range(51, 56)]
    courses = [(9, "Throwing on the wheel"), (8, "Firing a kiln"), (7, "Glazing, step by step")]
    assert _rank(spark, views, chapters, courses) == [
        (7, "Glazing, step by step", 10 + 0),
        (8, "Firing a kiln", 2 + 4),
        (9, "Throwing on the wheel", 4),
    ]


def test_dirty_catalog(spark):
    views = [(1, 10), (1, 20), (1, 40), (1, 999)]
    chapters = [(10, 1), (10, 1), (11, 1), (20, 2), (20, 3), (21, 3), (40, 4), (50, 5)]
    courses = [(1, "A"), (2, "B"), (2, "B2"), (3, "C"), (5, "E")]
    assert _rank(spark, views, chapters, courses) == [(2, "B", 10), (2, "B2", 10), (1, "A", 4), (3, "C", 2)]


def test_null_title_kept_and_null_ids_dropped(spark):
    views = [(1, 10), (None, 10), (1, None)]
    chapters = [(10, 1)]
    courses = [(1, None)]
    assert _rank(spark, views, chapters, courses) == [(1, None, 10)]


def test_repeated_views_do_not_change_scores(spark):
    views = [(1, 10), (1, 11), (2, 10)]
    chapters = [(10, 1), (11, 1), (12, 1)]
    v = spark.createDataFrame(views, VIEWS)
    c = spark.createDataFrame(chapters, CHAPTERS)
    once = sorted(tuple(r) for r in completion(v, c).collect())
    thrice = sorted(tuple(r) for r in completion(v.unionByName(v).unionByName(v), c).collect())
    assert once == thrice


def test_ratio_can_exceed_one_with_repeated_chapter_rows(spark):
    v = spark.createDataFrame([(1, 10)], VIEWS)
    c = spark.createDataFrame([(10, 1), (10, 1)], CHAPTERS)
    row = completion(v, c).select("seen", "chapter_count", "ratio", "score").first()
    assert tuple(row) == (2, 2, 1.0, 10)
    v2 = spark.createDataFrame([(1, 10)], VIEWS)
    c2 = spark.createDataFrame([(10, 1), (10, 1), (11, 1)], CHAPTERS)
    assert completion(v2, c2).select(F.col("score")).first()[0] == 4
