"""Every query with reference SQL must equal it (as a multiset) on the sf0.01 tables."""

import pytest

from coursepulse.plans import  catalog, courses, logs, skew, text
from oracle import assert_matches_sql


ORDERED = [
    (courses.course_ranking, courses.COURSE_RANKING_SQL),
    (logs.monthly_log_report, logs.MONTHLY_LOG_REPORT_SQL),
    (logs.yearly_log_report, logs.YEARLY_LOG_REPORT_SQL),
    (skew.chapter_view_skew_profile, skew.CHAPTER_VIEW_SKEW_PROFILE_SQL),
    (courses.course_ranking_by_year, courses.COURSE_RANKING_BY_YEAR_SQL),
]


@pytest.mark.parametrize("query, sql", ORDERED, ids=[q.__name__ for q, _ in ORDERED])
def test_row_order(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables, ordered=True)
