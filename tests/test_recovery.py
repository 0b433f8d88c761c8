"""State that survives failed writes, growing catalogs and long chains."""

import os

import pytest

from coursepulse.operators.components import connected_components
from coursepulse.operators.merge import KeyedTable
from coursepulse.operators.progress import ProgressTracker
from coursepulse.plans.logs import anomalous_hours, read_log_files


def test_long_chain_is_one_component(spark):
    nodes = spark.range(1, 301)
    edges = nodes.where("id < 300").selectExpr("id AS src", "id + 1 AS dst")
    assert {r.component for r in connected_components(nodes, edges).collect()} == {1}


def test_keyed_table_ignores_a_version_that_was_never_finished(spark, tmp_folder):
    table = KeyedTable(spark, f"{tmp_folder}/dim", ["id"], "id INT, name STRING")
    table.merge(spark.createDataFrame([(1, "a"), (2, "b")], "id INT, name STRING"))
    os.makedirs(f"{tmp_folder}/dim/v000000000002-unfinished/rows-abc/bucket=1")
    assert table.current().count() == 2
    table.merge(spark.createDataFrame([(3, "c")], "id INT, name STRING"))
    assert sorted(map(tuple, table.current().collect())) == [(1, "a"), (2, "b"), (3, "c")]


CHAPTERS = "chapter_id BIGINT, course_id BIGINT, position INT, duration_seconds INT, chapter_title STRING"


def test_progress_keeps_earlier_chapters_when_a_course_grows(spark, tmp_folder):
    chapters = [(c, 1, c, 60, "t") for c in range(1, 5)]
    views = lambda *ids: spark.createDataFrame([(7, i) for i in ids], "user_id BIGINT, chapter_id BIGINT")
    path = f"{tmp_folder}/progress"
    ProgressTracker(spark, path, spark.createDataFrame(chapters, CHAPTERS)).apply(views(1, 2, 3), 0)
    os.makedirs(f"{path}/v000000000001-unfinished/changed")
    grown = ProgressTracker(spark, path, spark.createDataFrame([*chapters, (5, 1, 5, 60, "t")], CHAPTERS))
    assert [(r.seen, r.chapter_count) for r in grown.progress().collect()] == [(3, 5)]
    assert grown.apply(views(3, 5), 1) and not grown.apply(views(4), 1)
    assert [(r.seen, r.chapter_count, r.ratio) for r in grown.progress().collect()] == [(4, 5, 0.8)]


def test_reordered_log_columns_fail_instead_of_swapping(spark, tmp_folder):
    with open(f"{tmp_folder}/log.csv", "w") as f:
        f.write("datetime,level,host,logger,message\n2017-02-03 01:02:03,INFO,h,l,m\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_log_files(spark, f"{tmp_folder}/log.csv").collect()


def test_warning_and_warn_are_levels_of_their_own_in_anomalies(spark):
    """Twelve quiet Mondays and a loud one for WARN; as many lines of Warning must not blur it."""
    days = [f"2017-{m:02d}-{d:02d}" for m, d in [(1, 2), (1, 9), (1, 16), (1, 23), (1, 30), (2, 6), (2, 13), (2, 20), (2, 27), (3, 6), (3, 13), (3, 20), (3, 27)]]
    rows = [(level, f"{day} 10:{i:02d}:00", "h", "l", "m") for k, day in enumerate(days)
            for level, n in ((" warn", 50 if k == 12 else 2), ("Warning", 2 if k == 12 else 50)) for i in range(n)]
    logs = spark.createDataFrame(rows, "level STRING, datetime STRING, host STRING, logger STRING, message STRING")
    assert sorted((r.level, r.lines) for r in anomalous_hours(logs).collect()) == [("WARN", 50), ("WARNING", 2)]
