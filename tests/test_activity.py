"""Views running at the same time, and the subtitle search, on rows worked out by hand."""

from datetime import date, datetime

from coursepulse.plans.activity import concurrent_peaks, popularity_trend
from coursepulse.plans.text import search_lines


def test_peak_of_views_that_touch_and_run_past_midnight(spark):
    at = lambda d, h, m=0, s=0: datetime(2018, 5, d, h, m, s)
    rows = [(1, at(1, 10), 60), (1, at(1, 10), 60), (2, at(1, 10, 1), 60), (3, at(1, 23, 59), 120), (None, at(1, 23, 59, 30), 90), (4, at(2, 12), 10)]
    rows += [(5, at(1, 10), 0), (6, at(1, 10), None), (7, at(3, 23), 3600)]
    views = spark.createDataFrame(rows, "user_id long, viewed_at timestamp, seconds_watched int")
    found = sorted(tuple(r) for r in concurrent_peaks(views).collect())
    assert found == [(date(2018, 5, 1), 2, at(1, 23, 59, 30)), (date(2018, 5, 2), 2, at(2, 0)), (date(2018, 5, 3), 1, at(3, 23))]


def test_search_counts_whole_words_once_per_line(spark):
    rows = [(1, 1, 50, "Shuffle, shuffle!"), (1, 1, 50, "Shuffle, shuffle!"), (2, 1, 9, "a driver"), (2, 2, 5, "the SHUFFLE"), (3, 1, 0, "shuffled"), (4, 1, 0, None)]
    lines = spark.createDataFrame(rows, "chapter_id long, line_no int, start_ms long, text string")
    assert [tuple(r) for r in search_lines(lines, "driver? Shuffle driver").collect()] == [(1, 2, 2, 2, 5), (2, 1, 1, 2, 50)]
    assert search_lines(lines, "driver shuffle", 1).count() == 1
    assert search_lines(lines, " 12 ").count() == 0


def test_first_reported_month_is_compared_with_the_month_before(spark):
    views = spark.createDataFrame([(1, 5, datetime(2014, 12, 9)), (2, 5, datetime(2014, 12, 9)), (1, 5, datetime(2015, 1, 9))], "user_id long, chapter_id long, viewed_at timestamp")
    chapters = spark.createDataFrame([(5, 3)], "chapter_id long, course_id long")
    assert [tuple(r) for r in popularity_trend(views, chapters).collect()] == [(3, date(2015, 1, 1), 1, 2, -1)]
