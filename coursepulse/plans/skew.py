"""Key skew of chapter views: profile, salted counting and heavy-hitter detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.skew import heavy_hitters, key_skew_profile, salted_count
from coursepulse.sources.tables import Tables


def chapter_view_skew_profile(spark: SparkSession, tables: str) -> DataFrame:
    return key_skew_profile(Tables(spark, tables).chapter_views.select("chapter_id"), "chapter_id")


def salted_chapter_view_counts(spark: SparkSession, tables: str, salts: int = 6) -> DataFrame:
    return salted_count(Tables(spark, tables).chapter_views, "chapter_id", salts, name="views")


def approx_heavy_hitter_chapters(spark: SparkSession, tables: str, min_share: float = 0.01) -> DataFrame:
    hot = heavy_hitters(Tables(spark, tables).chapter_views, "chapter_id", min_share)
    return hot.select("chapter_id", F.col("n").alias("views_estimate"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

CHAPTER_VIEW_SKEW_PROFILE_SQL = """
SELECT chapter_id, count(*) AS n, count(*) / (SELECT count(*) FROM chapter_views) AS share
FROM chapter_views GROUP BY chapter_id ORDER BY n DESC, chapter_id NULLS FIRST
"""

SALTED_CHAPTER_VIEW_COUNTS_SQL = "SELECT chapter_id, count(*) AS views FROM chapter_views GROUP BY chapter_id"

APPROX_HEAVY_HITTER_CHAPTERS_SQL = """
SELECT chapter_id, count(*) AS views_estimate FROM chapter_views WHERE chapter_id IS NOT NULL
GROUP BY chapter_id HAVING count(*) > 0.01 * (SELECT count(*) FROM chapter_views)
"""
