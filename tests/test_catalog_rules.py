"""Catalog rules on small made-up catalogs: categories, conflicting titles, shared positions."""

from coursepulse.plans.catalog import conflicts
from coursepulse.plans.courses import rank_in_categories

COURSES = "course_id BIGINT, title STRING, category STRING, published_at TIMESTAMP"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_category_ranks_with_null_and_several_categories(spark):
    courses = spark.createDataFrame(
        [(1, "A", "data", None), (1, "A", None, None), (2, "B", "data", None), (2, "B", "web", None),
         (3, "C", None, None), (4, "D", "data", None)],
        COURSES,
    )
    totals = spark.createDataFrame([(1, 10), (2, 10), (3, 4), (4, 2)], "course_id BIGINT, score BIGINT")
    got = _rows(rank_in_categories(totals, courses))
    assert got == _rows(spark.createDataFrame(
        [("data", 1, 10, 1), ("data", 2, 10, 1), ("data", 4, 2, 3), ("web", 2, 10, 1), (None, 3, 4, 1)],
        "category STRING, course_id BIGINT, score BIGINT, rank INT",
    ))


def test_conflicts_count_null_titles_and_ignore_exact_repeats(spark):
    courses = spark.createDataFrame(
        [(1, "A", None, None), (1, None, None, None), (2, "B", None, None), (2, "B", None, None)], COURSES
    )
    chapters = spark.createDataFrame(
        [(10, 1, 1, None, "x"), (10, 1, 1, None, "x"), (11, 2, 1, None, "y"), (11, 9, 1, None, "y"), (12, 9, 2, None, "z")],
        "chapter_id BIGINT, course_id BIGINT, position INT, duration_seconds INT, chapter_title STRING",
    )
    got = _rows(conflicts(courses, chapters))
    assert got == sorted([("multi_title", 1, 2), ("multi_course", 11, 2), ("missing_course", 9, 2)], key=repr)


CHAPTERS = "chapter_id BIGINT, course_id BIGINT, position INT, duration_seconds INT, chapter_title STRING"
VIEWS = "user_id BIGINT, chapter_id BIGINT"


def test_funnel_pools_shared_positions_and_keeps_empty_ones(spark):
    from coursepulse.plans.courses import funnel

    chapters = spark.createDataFrame(
        [(1, 1, 1, None, "a"), (2, 1, 2, None, "b"), (3, 1, 2, None, "c"), (4, 1, 3, None, "d"), (5, 2, 1, None, "e"),
         (6, 2, 2, None, "f")],
        CHAPTERS,
    )
    views = spark.createDataFrame([(10, 1), (11, 1), (10, 2), (11, 3), (12, 3), (10, 6), (None, 5)], VIEWS)
    got = _rows(funnel(views, chapters))
    assert got == sorted([(1, 1, 2, 1.0), (1, 2, 3, 1.5), (1, 3, 0, 0.0), (2, 1, 0, None), (2, 2, 1, None)], key=repr)


def test_dropoff_skips_positions_with_several_chapters(spark):
    from coursepulse.plans.courses import dropoff

    chapters = spark.createDataFrame(
        [(1, 1, 1, None, "a"), (2, 1, 2, None, "b"), (3, 1, 3, None, "c"), (4, 1, 3, None, "d"), (5, 1, 4, None, "e")],
        CHAPTERS,
    )
    views = spark.createDataFrame([(10, 1), (11, 1), (10, 2), (12, 2), (10, 5)], VIEWS)
    got = _rows(dropoff(views, chapters))
    assert got == [(1, 1, 2, 1, 0.5)]


def test_view_check_keeps_one_copy_across_partitions(spark):
    import datetime as dt

    from coursepulse.plans.catalog import view_check

    t = dt.datetime(2017, 1, 1, 12)
    schema = "user_id BIGINT, chapter_id BIGINT, viewed_at TIMESTAMP, received_at TIMESTAMP, seconds_watched INT, device STRING"
    copy = (1, 10, t, t, 30, None)
    rows = [copy] * 7 + [(None, 10, t, t, 1, "web"), (2, 10, t, t, 1, "web"), (1, 99, t, t, 1, "web"), (None, None, t, t, 1, None)]
    views = spark.createDataFrame(rows, schema).repartition(3)
    learners = spark.createDataFrame([(1,)], "user_id BIGINT")
    chapters = spark.createDataFrame([(10,)], "chapter_id BIGINT")
    got = sorted((r.reason or "valid") for r in view_check(views, learners, chapters).collect())
    assert got == sorted(["valid"] + ["duplicate"] * 6 + ["null_user", "unknown_user", "unknown_chapter", "null_user"])
