"""Shared accounts and erased learners on small tables worked out by hand."""

import re
from datetime import datetime, timedelta

import pytest

from coursepulse.plans import accounts
from coursepulse.plans.accounts import device_overlaps, erase_learners, inactive_learners, line_owner

VIEWS = "user_id long, chapter_id long, viewed_at timestamp, seconds_watched int, device string"
NEW_YEAR = datetime(2018, 1, 1)


def at(seconds):
    return NEW_YEAR + timedelta(seconds=seconds)


def overlaps(spark, rows):
    views = spark.createDataFrame([(u, 1, at(start), length, device) for u, start, length, device in rows], VIEWS)
    return {tuple(r) for r in device_overlaps(views).collect()}


def test_moments_count_once_however_many_devices_play(spark):
    rows = [(1, 0, 100, "web"), (1, 50, 100, "tv"), (1, 60, 20, "ios"), (1, 60, 20, "ios")]
    assert overlaps(spark, rows) == {(1, at(50), 50.0, 1)}


def test_one_device_or_touching_views_are_no_overlap(spark):
    assert overlaps(spark, [(1, 0, 100, "web"), (1, 50, 100, "web"), (2, 0, 10, "web"), (2, 10, 10, "tv")]) == set()


def test_overlap_across_midnight_has_two_days(spark):
    assert overlaps(spark, [(1, -30, 100, "web"), (1, -20, 50, "tv")]) == {(1, at(-20), 50.0, 2)}


def test_incomplete_views_do_not_count(spark):
    rows = [(None, 0, 9, "web"), (None, 0, 9, "tv"), (1, 0, 9, None), (1, 0, 9, "tv"), (1, 0, 0, "web"), (1, 0, None, "web"), (1, 0, -5, "web")]
    assert overlaps(spark, rows) == set()


def test_more_views_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(accounts, "TASK_VIEWS", 2)
    views = spark.createDataFrame([(u, 1, at(0), 100, device) for u in range(5) for device in ("web", "tv")], VIEWS)
    found = device_overlaps(views)
    assert re.search(r"hashpartitioning\(user_id#\d+L, day#\d+L, 5\)", found._jdf.queryExecution().toString())
    assert {tuple(r) for r in found.collect()} == {(u, at(0), 100.0, 1) for u in range(5)}


@pytest.fixture()
def stored(spark):
    """Learner 1 left in 2017; 2 viewed and 3 visited later; 4 signed up later; -5 never did anything."""
    old, new = datetime(2017, 5, 1), datetime(2018, 5, 1)
    learners = [(1, "Ann", old), (1, "Ann", old), (2, "Ben", old), (3, None, old), (4, "Dee", new), (-5, "Eve", old)]
    views = [(1, 7, old, 5, "web"), (1, 7, old, 5, "web"), (2, 7, new, 5, "web"), (None, 7, new, 5, "web"), (9, 7, old, 5, "web")]
    visits = [(1, 1, old), (2, 3, new), (3, None, new)]
    lines = ["1,7", "﻿ +001 ,7", "11,7", "no comma 5", "userId,chapterId", "", None, "99999999999999999999999,7"]
    return (
        spark.createDataFrame(learners, "user_id long, name string, signed_up_at timestamp"),
        spark.createDataFrame(views, VIEWS),
        spark.createDataFrame(visits, "visit_id long, user_id long, started_at timestamp"),
        spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"),
    )


def test_erasure_keeps_totals_and_leaves_no_id(spark, stored, tmp_folder):
    learners, views, visits, lines = stored
    report = erase_learners(learners, views, visits, lines, f"{tmp_folder}/kept")
    assert {tuple(r) for r in report.collect()} == {(1, 2, 1, 2), (-5, 0, 0, 1)}

    def written(name):
        return spark.read.parquet(f"{tmp_folder}/kept/{name}.parquet")

    assert {r.user_id for r in written("learners").collect()} == {2, 3, 4}
    assert sorted(r.user_id or 0 for r in written("chapter_views").collect()) == [0, 0, 0, 2, 9]
    assert sorted(r.user_id or 0 for r in written("site_visits").collect()) == [0, 0, 3]
    assert sorted(r.line_no for r in written("view_export_lines").collect()) == [2, 4, 5, 6, 7]
    assert written("chapter_views").columns == views.columns
    again = inactive_learners(written("learners"), written("chapter_views"), written("site_visits"), NEW_YEAR)
    assert again.isEmpty()


def test_erasure_does_not_replace_an_existing_folder(stored, tmp_folder):
    erase_learners(*stored, f"{tmp_folder}/kept")
    with pytest.raises(Exception, match="(?i)already exists"):
        erase_learners(*stored, f"{tmp_folder}/kept")


def test_line_owner(spark):
    lines = spark.createDataFrame([("007,1",), ("-4 2",), ("0,1",), ("x,5",)], "line string")
    assert [r[0] for r in lines.select(line_owner("line")).collect()] == ["7", "42", "0", ""]
