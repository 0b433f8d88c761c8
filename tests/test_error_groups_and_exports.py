"""Grouped error messages, and export files held against reported views."""

from datetime import datetime
from coursepulse.plans.logs import grouped_errors


def test_messages_that_differ_in_numbers_are_one_group(spark):
    long = "x" * 200_000
    rows = [
        ("ERROR", "2018-01-02 00:00:00", "a", "db", "timeout after 30s  on\tnode-7"),
        ("ERROR", "2018-01-02 00:00:00", "a", "db", "timeout after 30s  on\tnode-7"),
        (" fatal", "2018-01-01 00:00:00", "b", "db", " timeout after 9 on\nn1\r\n"),
        ("Error", "junk", "b", "db", "Timeout after 9 on n1"),
        ("FATAL", None, "b", "db", " \t"),
        ("INFO", None, "b", "db", "timeout after 1 on 1"),
        ("ERROR", None, "b", "db", f"{long} {long}1"),
    ]
    found = {tuple(r) for r in grouped_errors(spark.createDataFrame(rows, "level string, datetime string, host string, logger string, message string")).collect()}
    assert found == {
        ("db", "timeout after # on #", 2, 2, datetime(2018, 1, 1), datetime(2018, 1, 2)),
        ("db", "Timeout after # on #", 1, 1, None, None),
        ("db", "", 1, 1, None, None),
        ("db", f"{long} #", 1, 1, None, None),
    }
