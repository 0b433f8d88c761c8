"""Royalty statements and view forecasts on small tables worked out by hand."""

import datetime as dt

import pytest

from coursepulse.plans.forecast import course_view_forecast, forecast_views
from coursepulse.plans.royalties import check_statement, shared_units, watched_by_month, write_statement
from coursepulse.sources.tables import Tables

VIEWS = "user_id long, chapter_id long, viewed_at timestamp, seconds_watched int"
MAY, JUNE = dt.datetime(2018, 5, 3), dt.datetime(2018, 6, 3)


@pytest.fixture(scope="module")
def chapters(spark):
    # Chapter 12 belongs to both courses; its row for course 1 is repeated.
    return spark.createDataFrame([(11, 1), (12, 1), (12, 1), (12, 2), (13, 3)], "chapter_id long, course_id long")


@pytest.fixture(scope="module")
def views(spark):
    rows = [(1, 11, MAY, 30), (1, 11, MAY, 30), (1, 12, MAY, 10), (2, 11, MAY, 5), (1, 12, JUNE, 7)]
    rows += [(None, 11, MAY, 9), (3, 99, MAY, 9), (3, 11, MAY, 0), (3, 11, MAY, None), (3, None, MAY, 9)]
    return spark.createDataFrame(rows, VIEWS)


def test_statement_splits_one_unit_for_each_learner_and_month(views, chapters, tmp_folder):
    found = {(r.month.month, r.course_id): (r.learners, round(r.units, 9)) for r in write_statement(views, chapters, f"{tmp_folder}/s").collect()}
    assert found == {(5, 1): (2, 1.8), (5, 2): (1, 0.2), (6, 1): (1, 0.5), (6, 2): (1, 0.5)}


def test_statement_that_misses_a_course_is_refused(views, chapters):
    watched = watched_by_month(views, chapters)
    with pytest.raises(RuntimeError, match="2018-05-01"):
        check_statement(shared_units(watched).where("course_id <> 2"), watched)


def test_statement_without_views(views, chapters, tmp_folder):
    assert write_statement(views.where("false"), chapters, f"{tmp_folder}/s").isEmpty()


def test_forecast_covers_every_course_and_ignores_later_views(spark, chapters):
    steady = [(1, 11, dt.datetime(2016 + m // 12, m % 12 + 1, 2, h), 5) for m in range(33) for h in range(4)]
    later = [(1, 13, dt.datetime(2018, 10, 1), 5)]
    found = [{(r.course_id, r.month.month): r.expected_views for r in forecast_views(spark.createDataFrame(v, VIEWS), chapters).collect()} for v in (steady, steady + later)]
    assert found[0] == found[1] == {(c, m): 4.0 if c == 1 else 0.0 for c in (1, 2, 3) for m in (10, 11, 12)}


def test_forecast_is_about_as_good_as_the_better_plain_one(spark, data_dir):
    """Plain forecasts repeat the last month, or the mean of the last twelve."""
    from oracle import duck_rows

    tables = f"{data_dir}/sf0.1"
    _, counts = duck_rows(
        """SELECT course_id, date_diff('month', DATE '2018-10-01', (viewed_at AT TIME ZONE 'UTC')::DATE) AS m, count(*)
        FROM (SELECT DISTINCT * FROM chapter_views) JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) USING (chapter_id) GROUP BY ALL""", tables,
    )
    seen = {(c, m): n for c, m, n in counts}
    rows = [(r.course_id, r.month.month - 10, r.expected_views) for r in course_view_forecast(spark, tables).collect()]
    assert len(rows) == 3 * Tables(spark, tables).chapters.select("course_id").distinct().count()
    error = sum(abs(seen.get((c, m), 0) - x) for c, m, x in rows)
    last = sum(abs(seen.get((c, m), 0) - seen.get((c, -1), 0)) for c, m, _ in rows)
    mean = sum(abs(seen.get((c, m), 0) - sum(seen.get((c, -b), 0) for b in range(1, 13)) / 12) for c, m, _ in rows)
    assert error <= 1.05 * min(last, mean), (error, last, mean)
