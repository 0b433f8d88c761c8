"""Column expressions: log times, calendar parts, words, levels and titles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coursepulse.functions.text import normalize_level, normalize_title, word_ngrams, words
from coursepulse.functions.time import parse_log_time, utc_date, utc_hour, utc_month
from coursepulse.plans.logs import month_report, query_logs

LOG_TIMES = [
    ("2016-10-01 08:00:00", dt.datetime(2016, 10, 1, 8, 0, 0)),
    ("2016-02-29 23:59:59", dt.datetime(2016, 2, 29, 23, 59, 59)),
    ("2017-2-3 1:02:03", dt.datetime(2017, 2, 3, 1, 2, 3)),
    (" 2017-02-10 12:00:00.5 ", dt.datetime(2017, 2, 10, 12, 0, 0, 500000)),
    ("2017-02-10", dt.datetime(2017, 2, 10)),
    ("2017-02-30", None),
    ("2017-02-10 24:00:00", None),
    ("2017-02-10 12:60:00", None),
    ("2017-13-01", None),
    ("junk", None),
    ("", None),
    (None, None),
    ("2017-02-10T12:00:00", None),
]


@pytest.mark.parametrize("text, expected", LOG_TIMES)
def test_parse_log_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d STRING")
    assert df.select(parse_log_time("d")).first()[0] == expected


def test_month_report_merges_years_and_orders_by_calendar(spark):
    rows = [("WARN", "2016-10-01 08:00:00"), ("WARN", "2016-02-29 23:59:59"), ("WARN", "2017-2-3 1:02:03"),
            ("ERROR", "2017-02-10 12:00:00"), ("INFO", "junk")]
    df = spark.createDataFrame(rows, "level STRING, datetime STRING")
    got = [tuple(r) for r in month_report(df).collect()]
    assert got == [("INFO", None, 1), ("ERROR", "February", 1), ("WARN", "February", 2), ("WARN", "October", 1)]


def test_calendar_parts_ignore_session_time_zone(spark):
    instant = dt.datetime(2018, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(instant,)], "t TIMESTAMP")
        day, month = df.select(utc_date("t"), utc_month("t")).first()
        hour = df.select(F.unix_micros(utc_hour("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (day, month) == (dt.date(2018, 3, 31), dt.date(2018, 3, 1))
    assert hour == int(dt.datetime(2018, 3, 31, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_words_are_lower_cased_letter_runs(spark):
    df = spark.createDataFrame([("The join, the JOIN key été 42x",), (None,), ("",)], "t STRING")
    got = [r[0] for r in df.select(words("t")).collect()]
    assert got == [["the", "join", "the", "join", "key", "été", "x"], None, []]


def test_trigrams_stay_within_a_line(spark):
    df = spark.createDataFrame([("a b c d",), ("a b",)], "t STRING")
    got = [r[0] for r in df.select(word_ngrams(words("t"), 3)).collect()]
    assert got == [["a b c", "b c d"], []]


def test_levels_and_titles(spark):
    df = spark.createDataFrame([(" Warning ", "  Café   Deluxe "), ("warn", "CAFÉ DELUXE"), (None, None)], "l STRING, t STRING")
    got = [tuple(r) for r in df.select(normalize_level("l"), normalize_title("t")).collect()]
    assert got == [("WARN", "café deluxe"), ("WARN", "café deluxe"), (None, None)]


def test_title_normal_form_composes_accents(spark):
    decomposed = "Cafe\u0301 Basics"  # made up for the test: an accent written as a combining mark
    df = spark.createDataFrame([(decomposed,), ("Café basics",)], "t STRING")
    got = {r[0] for r in df.select(normalize_title("t")).collect()}
    assert got == {"café basics"}


def test_sql_month_report_equals_dataframe_version(spark, tables):
    from coursepulse.sources.tables import read_table

    logs = read_table(spark, tables, "app_logs")
    assert [tuple(r) for r in query_logs(logs).collect()] == [tuple(r) for r in month_report(logs).collect()]
    assert not spark.catalog.tableExists("logging_table")


def test_sql_month_report_on_odd_times(spark):
    # Times made up for the test: padded, unpadded, without a clock, and several that do not exist.
    times = [" 2017-2-3 1:02:03.5 ", "2017-02-30", "2017-11-05", "2017-01-01 24:00:00", "2017-01-01 10:60:00", "0000-01-01", "2017-13-01", "", None]
    logs = spark.createDataFrame([("INFO", t) for t in times], "level string, datetime string")
    assert [tuple(r) for r in query_logs(logs).collect()] == [tuple(r) for r in month_report(logs).collect()]
