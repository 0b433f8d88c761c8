"""Forecast of each course's views, to plan promotion and support.

The forecast is a mean over the latest months.  How many months is decided by the
past: each candidate forecasts earlier quarters from what came before them, and
the one with the smallest total error wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.time import months_apart, utc_month
from coursepulse.plans.activity import attributed_views
from coursepulse.session import materialize
from coursepulse.sources.tables import Tables

CUTOFF = dt.date(2018, 10, 1)
#: Months that are forecast.
AHEAD = 3
#: Lengths of the candidate means, in months.
SPANS = (1, 2, 3, 6, 12)
#: How many months before the cutoff the forecast quarters of the trial start.
TRIALS = range(AHEAD, 13)
HISTORY = max(TRIALS) + max(SPANS)


def monthly_history(views: DataFrame, chapters: DataFrame, cutoff: dt.date) -> DataFrame:
    """(course_id, history): views of each course of the catalog in the months before ``cutoff``, latest first."""
    end = dt.datetime(cutoff.year, cutoff.month, 1, tzinfo=dt.timezone.utc)
    back = months_apart(utc_month("viewed_at"), F.lit(cutoff))
    counts = attributed_views(views.where(F.col("viewed_at") < F.lit(end)), chapters).groupBy("course_id", back.alias("back")).agg(
        F.count(F.lit(1)).alias("views")
    ).where(F.col("back") <= HISTORY)
    found = counts.groupBy("course_id").agg(F.map_from_entries(F.collect_list(F.struct("back", "views"))).alias("views"))
    filled = F.transform(F.sequence(F.lit(1), F.lit(HISTORY)), lambda m: F.coalesce(F.try_element_at("views", m), F.lit(0)).cast("double"))
    return chapters.select("course_id").distinct().join(found, "course_id", "left").select("course_id", filled.alias("history"))


def recent_mean(span: int, before: int = 0) -> Column:
    """Mean of ``span`` months of ``history``, leaving out the ``before`` latest ones."""
    return F.aggregate(F.slice("history", before + 1, span), F.lit(0.0), lambda total, x: total + x) / span


def trial_error(span: int) -> Column:
    """How far a mean over ``span`` months was off in the trial quarters."""
    def missed(before: int) -> Column:
        quarter = F.slice("history", before - AHEAD + 1, AHEAD)
        return F.aggregate(quarter, F.lit(0.0), lambda total, x: total + F.abs(x - recent_mean(span, before)))

    return sum((missed(before) for before in TRIALS), F.lit(0.0))


def forecast_views(views: DataFrame, chapters: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """(course_id, month, expected_views) for each course and the three months from ``cutoff``, the first of a month."""
    history = materialize(monthly_history(views, chapters, cutoff), "monthly-history")
    errors = history.agg(*[F.coalesce(F.sum(trial_error(span)), F.lit(0.0)) for span in SPANS]).first()
    # Ties go to the longest span, the steadiest one.
    span = min(zip(errors, (-s for s in SPANS)))[1] * -1
    months = F.array(*[F.add_months(F.lit(cutoff), ahead) for ahead in range(AHEAD)])
    return history.select("course_id", F.explode(months).alias("month"), recent_mean(span).alias("expected_views"))


def course_view_forecast(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return forecast_views(t.chapter_views, t.chapters)
