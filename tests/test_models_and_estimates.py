"""Laws of the recommendations, segments and topics; error bounds of the estimates."""

import math
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from pyspark.sql import functions as F

from coursepulse.functions.text import words
from coursepulse.plans import approx
from coursepulse.plans.activity import course_links
from coursepulse.sources.tables import Tables


def test_estimates_within_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    t = Tables(spark, tables)
    links = course_links(t.chapters)
    v = t.chapter_views.where(F.col("user_id").isNotNull()).join(links, "chapter_id")
    exact = {
        (r[0], r[1]): r[2]
        for r in v.groupBy("course_id", F.trunc(F.to_date("viewed_at"), "month").alias("m"))
        .agg(F.countDistinct("user_id")).collect()
    }
    est = {(r[0], r[1]): r[2] for r in approx.approx_viewers_per_course(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (0.05 * n if n > 100 else 2)

    values = {}
    for r in t.chapter_views.distinct().join(links, "chapter_id").where(F.col("seconds_watched").isNotNull()).select("course_id", "seconds_watched").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_watch_time_quantiles(spark, tables).collect():
        vals = sorted(values[r.course_id])
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            k = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == got]
            assert ranks and min(abs(i - k) for i in ranks) <= max(1, 0.01 * len(vals))

    sizes = {r[0]: r[1] for r in t.chapter_views.distinct().join(links, "chapter_id").groupBy("course_id").count().collect()}
    sample = approx.sample_views_per_course(spark, tables)
    kept = {r[0]: r[1] for r in sample.groupBy("course_id").count().collect()}
    for c, m in sizes.items():
        assert abs(kept.get(c, 0) - 0.01 * m) <= 4 * math.sqrt(m * 0.01 * 0.99) + 1
    again = approx.sample_views_per_course(spark, tables).collect()
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, again))


def test_completion_times_against_brute_force(spark, tables):
    from coursepulse.plans.courses import completion, completion_times

    t = Tables(spark, tables)
    links = {}
    for r in t.chapters.select("chapter_id", "course_id").distinct().collect():
        links.setdefault(r[0], set()).add(r[1])
    done = {(r.user_id, r.course_id) for r in completion(t.chapter_views, t.chapters).where("score = 10").collect()}
    spans = {}
    for r in t.chapter_views.where("user_id IS NOT NULL").select("user_id", "chapter_id", "viewed_at").collect():
        for c in links.get(r.chapter_id, ()):
            if (r.user_id, c) in done:
                lo, hi = spans.get((r.user_id, c), (r.viewed_at, r.viewed_at))
                spans[(r.user_id, c)] = (min(lo, r.viewed_at), max(hi, r.viewed_at))
    per_course = {}
    for (u, c), (lo, hi) in spans.items():
        per_course.setdefault(c, []).append((hi - lo).total_seconds() / 86400)
    got = {r.course_id: r for r in completion_times(t.chapter_views, t.chapters).collect()}
    assert set(got) == set(per_course)
    for c, values in per_course.items():
        values.sort()
        row = got[c]
        assert row.completers == len(values)
        assert abs(row.avg_days - sum(values) / len(values)) < 1e-6
        assert row.median_days == pytest.approx(values[math.ceil(0.5 * len(values)) - 1], abs=1e-6)
