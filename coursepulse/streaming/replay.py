"""Streaming and incremental jobs run over a folder of tables, start to finish.

Each function streams (or batches) a table through its job with a fresh state
folder below the shared work folder, runs until the available input is
consumed, and returns the job's output table.  They are how the incremental
jobs are exercised against the same tables as the batch reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.merge import KeyedTable
from coursepulse.operators.progress import PROGRESS_SCHEMA, ProgressTracker
from coursepulse.session import fresh_dir
from coursepulse.sources.tables import SCHEMAS, Tables
from coursepulse.plans.courses import COURSE_RANKING_SQL, USER_COURSE_COMPLETION_SQL
from coursepulse.plans.exports import INGEST_VIEW_EXPORTS_SQL
from coursepulse.streaming import jobs


def streaming_course_ranking(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    state = fresh_dir(spark, "stream-ranking")
    jobs.stream_course_ranking(spark, jobs.table_stream(spark, tables, "chapter_views"), t.chapters, t.courses, state)
    return jobs.published_ranking(spark, t.chapters, state)


def streaming_view_dedup(spark: SparkSession, tables: str) -> DataFrame:
    state = fresh_dir(spark, "stream-dedup")
    jobs.stream_view_dedup(spark, jobs.table_stream(spark, tables, "chapter_views"), f"{state}/out", f"{state}/checkpoint")
    return spark.read.schema(SCHEMAS["chapter_views"]).parquet(f"{state}/out")


def streaming_ingest_view_exports(spark: SparkSession, tables: str) -> DataFrame:
    state = fresh_dir(spark, "stream-exports")
    lines = jobs.table_stream(spark, tables, "view_export_lines")
    jobs.stream_view_exports(spark, lines, f"{state}/views", f"{state}/quarantine", f"{state}/checkpoint")
    return spark.read.schema("file_name STRING, line_no BIGINT, user_id BIGINT, chapter_id BIGINT").parquet(
        f"{state}/views"
    ).drop("bucket")


def streaming_hourly_views_watermarked(spark: SparkSession, tables: str) -> DataFrame:
    """Views per chapter and hour; ``final`` is false for the last hours, which later reports may still change."""
    state = fresh_dir(spark, "stream-hourly")
    jobs.stream_hourly_views(spark, jobs.table_stream(spark, tables, "chapter_views"), f"{state}/out", f"{state}/checkpoint")
    emitted = spark.read.schema("chapter_id BIGINT, hour_start TIMESTAMP, hour_end TIMESTAMP, views BIGINT").parquet(f"{state}/out")
    waiting = jobs.open_hours(spark, f"{state}/checkpoint")
    return emitted.withColumn("final", F.lit(True)).unionByName(waiting.withColumn("final", F.lit(False)))


def incremental_user_course_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the views table as one batch into a fresh progress table and return it."""
    t = Tables(spark, tables)
    tracker = ProgressTracker(spark, fresh_dir(spark, "progress"), t.chapters)
    tracker.apply(t.chapter_views, 0)
    return tracker.progress().select(*[c.split()[0] for c in PROGRESS_SCHEMA.split(", ")])


def upsert_learner_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the learners table into a fresh dimension table, twice (the second merge changes nothing)."""
    t = Tables(spark, tables)
    dim = KeyedTable(spark, fresh_dir(spark, "learner-dimension"), ["user_id"], SCHEMAS["learners"])
    dim.merge(t.learners)
    dim.merge(t.learners)
    return dim.current()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

UPSERT_LEARNER_DIMENSION_SQL = "SELECT DISTINCT user_id, name, email, country, signed_up_at FROM learners"

STREAMING_VIEW_DEDUP_SQL = (
    "SELECT DISTINCT user_id, chapter_id, viewed_at, received_at, seconds_watched, device FROM chapter_views"
)

# The incremental and streaming jobs must end where their batch counterparts are.
STREAMING_COURSE_RANKING_SQL = COURSE_RANKING_SQL
STREAMING_INGEST_VIEW_EXPORTS_SQL = INGEST_VIEW_EXPORTS_SQL
INCREMENTAL_USER_COURSE_PROGRESS_SQL = USER_COURSE_COMPLETION_SQL
