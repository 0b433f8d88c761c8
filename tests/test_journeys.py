"""Certificates, resume points, skipped chapters and referrers on a small course worked out by hand."""

from datetime import datetime

import pytest

from coursepulse.plans.journeys import certificates, resume_points, skip_rates, start_referrers


def day(n):
    return datetime(2018, 1, n)


@pytest.fixture(scope="module")
def chapters(spark):
    # Course 1 has positions 1, 2, 4 (two chapters at 4); the first chapter is listed twice.
    rows = [(10, 1, 1), (10, 1, 1), (11, 1, 2), (12, 1, 4), (13, 1, 4), (20, 2, 1)]
    return spark.createDataFrame(rows, "chapter_id long, course_id long, position int")


@pytest.fixture(scope="module")
def views(spark):
    rows = [(1, 10, day(1)), (1, 13, day(3)), (1, 13, day(5)), (2, 12, day(2)), (2, 13, day(4))]
    rows += [(3, c, day(i)) for i, c in enumerate((13, 12, 11, 10, 10), 1)] + [(None, 11, day(1)), (3, None, day(9)), (3, 99, day(9))]
    return spark.createDataFrame(rows, "user_id long, chapter_id long, viewed_at timestamp")


def test_certificates(spark, views, chapters):
    courses = spark.createDataFrame([(1, "b"), (1, "a"), (1, None)], "course_id long, title string")
    learners = spark.createDataFrame([(1, "Ann")], "user_id long, name string")
    found = certificates(views, chapters, courses, learners)
    assert [tuple(r) for r in found.collect()] == [(3, 1, None, "a", day(4))]


def test_resume_points(views, chapters):
    found = {tuple(r) for r in resume_points(views, chapters).collect()}
    assert found == {(1, 1, 11, 2, 2, day(5)), (2, 1, 10, 1, 2, day(4))}


def test_resume_points_hold_no_chapter_lists(spark, chapters):
    """Lists of a course's chapters for every learner would make the job grow with their product."""
    views = spark.createDataFrame([(4, 10, day(1)), (4, 11, day(2)), (5, 20, day(1))], "user_id long, chapter_id long, viewed_at timestamp")
    found = resume_points(views, chapters)
    assert "collect_list" not in found._jdf.queryExecution().toString()
    assert [tuple(r) for r in found.collect()] == [(4, 1, 12, 4, 2, day(2))]


def test_skip_rates(views, chapters):
    found = {tuple(r) for r in skip_rates(views, chapters).collect()}
    assert found == {(1, 10, 1, 0, 0.0), (1, 11, 3, 2, 2 / 3)}


def test_start_referrers(spark, views, chapters):
    # Learner 1 has two visits at the moment of the start, learner 2 one on an earlier day, learner 3 only a later one.
    rows = [(1, 1, day(1), "ad"), (2, 1, day(1), None), (2, 1, day(1), None), (3, 2, day(1), "mail"), (4, 3, day(2), "ad"), (5, None, day(1), "ad")]
    visits = spark.createDataFrame(rows, "visit_id long, user_id long, started_at timestamp, referrer string")
    found = {tuple(r) for r in start_referrers(views, chapters, visits).collect()}
    assert found == {(1, True, None, 1), (1, True, "mail", 1), (1, False, None, 1)}
