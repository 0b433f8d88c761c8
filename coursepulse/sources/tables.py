"""Declared schemas of the platform's tables and a loader for a folder of Parquet tables.

Reading with a declared schema avoids schema inference (a listing and footer pass
over every file) and pins the types the jobs rely on.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "chapter_views": (
        "user_id BIGINT, chapter_id BIGINT, viewed_at TIMESTAMP, received_at TIMESTAMP, "
        "seconds_watched INT, device STRING"
    ),
    "chapters": "chapter_id BIGINT, course_id BIGINT, position INT, duration_seconds INT, chapter_title STRING",
    "courses": "course_id BIGINT, title STRING, category STRING, published_at TIMESTAMP",
    "subtitle_lines": "course_id BIGINT, chapter_id BIGINT, line_no INT, start_ms BIGINT, text STRING",
    "boring_words": "word STRING",
    "learners": "user_id BIGINT, name STRING, email STRING, country STRING, signed_up_at TIMESTAMP",
    "site_visits": (
        "visit_id BIGINT, user_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, "
        "pages_viewed INT, referrer STRING"
    ),
    "app_logs": "level STRING, datetime STRING, host STRING, logger STRING, message STRING",
    "view_export_lines": "file_name STRING, line_no BIGINT, line STRING",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazily opened tables of one folder, e.g. ``Tables(spark, path).chapter_views``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def chapter_views(self) -> DataFrame:
        return self._read("chapter_views")

    @cached_property
    def chapters(self) -> DataFrame:
        return self._read("chapters")

    @cached_property
    def courses(self) -> DataFrame:
        return self._read("courses")

    @cached_property
    def subtitle_lines(self) -> DataFrame:
        return self._read("subtitle_lines")

    @cached_property
    def boring_words(self) -> DataFrame:
        return self._read("boring_words")

    @cached_property
    def learners(self) -> DataFrame:
        return self._read("learners")

    @cached_property
    def site_visits(self) -> DataFrame:
        return self._read("site_visits")

    @cached_property
    def app_logs(self) -> DataFrame:
        return self._read("app_logs")

    @cached_property
    def view_export_lines(self) -> DataFrame:
        return self._read("view_export_lines")
