"""Properties over generated inputs: invariances and partitions the reports must respect."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursepulse.operators.skew import salted_count
from coursepulse.plans.courses import rank_courses
from coursepulse.plans.logs import month_report
from coursepulse.plans.text import count_words, split_by_list

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.integers(min_value=1, max_value=6)
view_rows = st.lists(st.tuples(st.one_of(st.none(), ids), st.one_of(st.none(), ids)), min_size=1, max_size=25)


@SLOW
@given(views=view_rows, salts=st.integers(min_value=1, max_value=50))
def test_salted_count_equals_plain_count_for_any_salts(spark, views, salts):
    df = spark.createDataFrame(views, "user_id BIGINT, chapter_id BIGINT")
    plain = {r[0]: r[1] for r in df.groupBy("chapter_id").count().collect()}
    assert {r[0]: r[1] for r in salted_count(df, "chapter_id", salts).collect()} == plain


@SLOW
@given(views=view_rows, repeats=st.integers(min_value=2, max_value=4))
def test_repeating_views_leaves_ranking_unchanged(spark, views, repeats):
    chapters = spark.createDataFrame([(c, 1 + c % 3) for c in range(1, 7)] + [(2, 3)], "chapter_id BIGINT, course_id BIGINT")
    courses = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "course_id BIGINT, title STRING")
    once = spark.createDataFrame(views, "user_id BIGINT, chapter_id BIGINT")
    many = spark.createDataFrame(views * repeats, "user_id BIGINT, chapter_id BIGINT")
    assert rank_courses(once, chapters, courses).collect() == rank_courses(many, chapters, courses).collect()


texts = st.lists(st.one_of(st.none(), st.text(alphabet="ab AB,.é\t", max_size=20)), min_size=1, max_size=10)
entries = st.lists(st.sampled_from(["a", "b", "A", "ab", "", " a", "é"]), max_size=6)


@SLOW
@given(lines=texts, listed=entries)
def test_list_hits_and_rest_partition_the_word_counts(spark, lines, listed):
    corpus = spark.createDataFrame([(t,) for t in lines], "text STRING")
    boring = spark.createDataFrame([(w,) for w in listed], "word STRING")
    counts = {r[0]: r[1] for r in count_words(corpus).collect()}
    hits, rest = split_by_list(count_words(corpus), boring)
    h = {r[0]: r[1] for r in hits.collect()}
    r = {r[0]: r[1] for r in rest.collect()}
    assert not set(h) & set(r)
    assert {**h, **r} == counts
    assert set(h) == set(counts) & set(listed)


log_times = st.one_of(
    st.none(),
    st.sampled_from(["junk", "", "2017-02-30", " 2016-1-5 3:4:5 ", "2017-12-31 23:59:59.999"]),
    st.datetimes(min_value=dt.datetime(2015, 1, 1), max_value=dt.datetime(2019, 1, 1)).map(str),
)


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from(["INFO", "WARN", " warn", None]), log_times), min_size=1, max_size=20))
def test_month_report_totals_sum_to_input_size(spark, rows):
    df = spark.createDataFrame(rows, "level STRING, datetime STRING")
    total = month_report(df).agg(F.sum("total")).first()[0]
    assert total == len(rows)
