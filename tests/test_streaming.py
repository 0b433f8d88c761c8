"""Streaming and incremental jobs equal their batch results, across batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from coursepulse.operators.progress import ProgressTracker
from coursepulse.operators.versions import BucketStore
from coursepulse.plans.courses import completion, rank_courses
from coursepulse.plans.logs import error_bursts, month_report
from coursepulse.sources.tables import SCHEMAS, read_table
from coursepulse.streaming import jobs
from coursepulse.streaming.replay import streaming_hourly_views_watermarked


def _split_views(spark, tables, folder, parts):
    """Write the views table as several Parquet files, to arrive as separate micro-batches."""
    views = read_table(spark, tables, "chapter_views")
    bucket = F.pmod(F.xxhash64("user_id", "chapter_id", "viewed_at"), F.lit(parts))
    for i in range(parts):
        views.where(bucket == i).coalesce(1).write.parquet(f"{folder}/part-{i}")
    return views


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streaming_ranking_survives_restart(spark, tables, tmp_folder):
    views = _split_views(spark, tables, f"{tmp_folder}/src", 3)
    chapters, courses = read_table(spark, tables, "chapters"), read_table(spark, tables, "courses")
    incoming = f"{tmp_folder}/incoming"
    os.makedirs(incoming)
    state = f"{tmp_folder}/state"
    for i in range(3):
        os.rename(f"{tmp_folder}/src/part-{i}", f"{incoming}/part-{i}")
        stream = spark.readStream.schema(SCHEMAS["chapter_views"]).option("maxFilesPerTrigger", 1).parquet(f"{incoming}/*")
        jobs.stream_course_ranking(spark, stream, chapters, courses, state)
    got = [tuple(r) for r in jobs.published_ranking(spark, chapters, state).collect()]
    want = [tuple(r) for r in rank_courses(views, chapters, courses).collect()]
    assert got == want


@pytest.mark.parametrize("most_folders", [2, 20])
def test_progress_batches_and_replays(spark, tables, tmp_folder, monkeypatch, most_folders):
    views = read_table(spark, tables, "chapter_views")
    chapters = read_table(spark, tables, "chapters")
    monkeypatch.setattr(BucketStore, "MOST_FOLDERS", most_folders)
    tracker = ProgressTracker(spark, f"{tmp_folder}/progress", chapters, buckets=8)
    by_year = F.year(F.to_date("received_at"))
    years = [2015, 2016, 2017, 2018, 2019]
    for batch, year in enumerate(years):
        assert tracker.apply(views.where(by_year == year), batch)
    assert not tracker.apply(views.where(by_year == 2016), 1)
    tracker.apply(views.where(by_year.isNull() | (by_year < 2015) | (by_year > 2019)), len(years))
    cols = ["user_id", "course_id", "seen", "chapter_count", "ratio", "score"]
    assert _rows(tracker.progress().select(*cols)) == _rows(completion(views, chapters).select(*cols))
    assert tracker.seen_pairs().count() == views.where("user_id IS NOT NULL AND chapter_id IS NOT NULL").select(
        "user_id", "chapter_id").distinct().count()


def test_view_dedup_stream_writes_each_row_once(spark, tables, tmp_folder):
    views = _split_views(spark, tables, f"{tmp_folder}/src", 2)
    out, ck = f"{tmp_folder}/out", f"{tmp_folder}/ck"
    for _ in range(2):
        stream = spark.readStream.schema(SCHEMAS["chapter_views"]).parquet(f"{tmp_folder}/src/*")
        jobs.stream_view_dedup(spark, stream, out, ck)
    stored = spark.read.schema(SCHEMAS["chapter_views"]).parquet(out)
    assert stored.count() == views.distinct().count() == stored.distinct().count()


def test_export_stream_ignores_redelivered_files(spark, tables, tmp_folder):
    lines = read_table(spark, tables, "view_export_lines")
    lines.write.parquet(f"{tmp_folder}/in/batch-1")
    lines.write.parquet(f"{tmp_folder}/in/batch-2")
    stream = spark.readStream.schema(SCHEMAS["view_export_lines"]).option("maxFilesPerTrigger", 1).parquet(f"{tmp_folder}/in/*")
    jobs.stream_view_exports(spark, stream, f"{tmp_folder}/views", f"{tmp_folder}/bad", f"{tmp_folder}/ck")
    views = spark.read.parquet(f"{tmp_folder}/views")
    assert views.count() == views.select("file_name", "line_no").distinct().count() > 0


def test_log_streams_equal_batch_reports(spark, tables, tmp_folder):
    logs = read_table(spark, tables, "app_logs")
    (logs.repartition(3).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{tmp_folder}/logs"))
    stream = jobs.csv_log_stream(spark, f"{tmp_folder}/logs", max_files=1)
    jobs.stream_month_report(spark, stream, f"{tmp_folder}/report")
    assert [tuple(r) for r in jobs.latest_month_report(spark, f"{tmp_folder}/report").collect()] == [
        tuple(r) for r in month_report(logs).collect()
    ]
    stream = jobs.csv_log_stream(spark, f"{tmp_folder}/logs", max_files=1)
    jobs.stream_error_bursts(spark, stream, f"{tmp_folder}/bursts")
    schema = "host STRING, window_start TIMESTAMP, window_end TIMESTAMP, errors BIGINT"
    assert _rows(jobs.latest_version(spark, f"{tmp_folder}/bursts/bursts", schema)) == _rows(error_bursts(logs))


def test_hourly_views_drop_only_late_reports(spark, tmp_folder):
    import datetime as dt

    t = dt.datetime(2017, 5, 1, 10, 15)
    schema = SCHEMAS["chapter_views"]
    batches = [
        [(1, 7, t, t, 10, "web"), (2, 7, t + dt.timedelta(minutes=10), t, 10, "web")],
        [(3, 7, t + dt.timedelta(hours=5), t, 10, "web")],
        [(4, 7, t, t, 10, "web")],  # made up for the test: a report hours later than the allowance
        [(5, 7, t + dt.timedelta(hours=10), t, 10, "web")],
    ]
    out, ck = f"{tmp_folder}/out", f"{tmp_folder}/ck"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_folder}/in/b{i}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_folder}/in/*")
        jobs.stream_hourly_views(spark, stream, out, ck)
    got = sorted((r.hour_start, r.views) for r in spark.read.parquet(out).collect())
    assert got[0] == (dt.datetime(2017, 5, 1, 10), 2)
    assert (dt.datetime(2017, 5, 1, 15), 1) in got
    waiting = [(r.hour_start, r.views) for r in jobs.open_hours(spark, ck).collect()]
    assert waiting == [(dt.datetime(2017, 5, 1, 20), 1)]
    assert sum(views for _, views in got + waiting) == 4


def test_finished_and_open_hours_hold_every_view(spark, small_tables):
    found = streaming_hourly_views_watermarked(spark, small_tables)
    views = read_table(spark, small_tables, "chapter_views").where("chapter_id is not null")
    expected = views.groupBy("chapter_id", F.date_trunc("hour", "viewed_at").alias("hour_start")).count()
    assert _rows(found.select("chapter_id", "hour_start", "views")) == _rows(expected)
    assert found.where("not final").count() > 0


def test_bounded_dedup_drops_copies_within_the_allowance(spark, tmp_folder):
    import datetime as dt

    t = dt.datetime(2017, 5, 1, 10)
    schema = SCHEMAS["chapter_views"]
    first = (1, 7, t, t, 10, "web")
    batches = [[first, (2, 7, t, t, 5, "tv")], [first], [(3, 7, t, t + dt.timedelta(days=5), 1, None)], [first]]
    out, ck = f"{tmp_folder}/out", f"{tmp_folder}/ck"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_folder}/in/b{i}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_folder}/in/*")
        jobs.stream_view_dedup(spark, stream, out, ck, redelivery_within="1 day")
    users = sorted(r.user_id for r in spark.read.schema(schema).parquet(out).collect())
    assert users == [1, 2, 3]
