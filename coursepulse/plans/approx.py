"""Cheap estimates for dashboards: distinct viewers, watch-time quantiles, stratified samples.

All three are single aggregations (or a filter) with bounded per-group state:
HyperLogLog sketches for distinct counts, quantile summaries for
percentiles, and a per-row hash test for sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.time import utc_month
from coursepulse.plans.activity import attributed_views, course_links
from coursepulse.sources.tables import Tables

# Log2 of the buckets of the distinct-count sketch: 13 gives a standard error of about 1%,
# well inside 5%.  Sketches of small groups stay small and nearly exact.
SKETCH_BITS = 13
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HASH_SPACE = 1 << 53


def viewers_estimate(views: DataFrame, chapters: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    v = views.where(F.col("user_id").isNotNull()).select("user_id", "chapter_id", utc_month("viewed_at").alias("month"))
    return v.join(course_links(chapters), "chapter_id").groupBy("course_id", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).alias("viewers_estimate")
    )


def watch_time_quantiles(views: DataFrame, chapters: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    v = attributed_views(views, chapters).where(F.col("seconds_watched").isNotNull())
    return v.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("seconds_watched", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("seconds_watched", 0.9, accuracy).cast("int").alias("p90"),
    )


def sample_per_course(views: DataFrame, chapters: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each (view, course) independently with probability ``fraction``.

    The draw is a hash of the row, its course and the seed, so it is the same on
    every run and task retry, and independent of partitioning.  Copies of a row draw
    alike, so they are collapsed after the draw, when few are left.
    """
    v = views.join(course_links(chapters), "chapter_id")
    h = F.xxhash64(*[F.col(c) for c in ["course_id", *views.columns]], F.lit(seed))
    u = F.pmod(h, F.lit(HASH_SPACE)) / F.lit(float(HASH_SPACE))
    drawn = v.where(u < fraction).distinct()
    return drawn.select("course_id", "user_id", "chapter_id", "viewed_at", "seconds_watched", "device")


def approx_viewers_per_course(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return viewers_estimate(t.chapter_views, t.chapters)


def approx_watch_time_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return watch_time_quantiles(t.chapter_views, t.chapters)


def sample_views_per_course(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return sample_per_course(t.chapter_views, t.chapters)
