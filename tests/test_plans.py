"""Physical plan shape: JVM-side expressions, single tokenization, pushed-down filters."""

import pytest

from coursepulse.plans import courses, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keywords_tokenize_once(spark, tables):
    """The word counts are materialized once; the keyword plan itself never tokenizes."""
    df = text.course_keywords(spark, tables)
    df.collect()
    assert "Generate " not in df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, tables):
    plan = _plan(courses.top_chapters_by_viewers(spark, tables))
    assert "PushedFilters: [IsNotNull(chapter_id)]" in plan
    assert "ReadSchema: struct<user_id:bigint,chapter_id:bigint>" in plan


def test_search_index_counts_words_within_their_line(spark):
    rows = [(1, 7, 1, 0, "To be or not to BE"), (1, 7, 1, 0, "To be or not to BE"), (1, 7, 2, 9, None)]
    lines = spark.createDataFrame(rows, "course_id long, chapter_id long, line_no int, start_ms long, text string")
    index = text.search_index(lines)
    assert _plan(index).count("Exchange") == 1
    assert {tuple(r) for r in index.collect()} == {("to", 1, 7, 1, 2), ("be", 1, 7, 1, 2), ("or", 1, 7, 1, 1), ("not", 1, 7, 1, 1)}
