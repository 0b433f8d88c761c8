"""Learner accounts: signs of shared logins, and erasure of the data of inactive learners."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND
from coursepulse.session import fresh_dir, materialize
from coursepulse.sources.files import write_table
from coursepulse.sources.tables import Tables

ACTIVE_SINCE = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
#: Views that one task compares, on average.
TASK_VIEWS = 200_000


def device_overlaps(views: DataFrame) -> DataFrame:
    """(user_id, first_at, overlap_seconds, overlap_days) for accounts that play on several devices at once.

    Views are cut at midnight (UTC), so a busy account is many small groups, one a
    day.  Within a day the views of each device are merged into stretches; a running
    count of open stretches is then the number of devices playing.  The days are dealt to
    as many tasks as there are views for, so a task's memory doesn't grow with the table.
    """
    start, end, day = F.col("start"), F.col("end"), F.col("day")
    began = F.unix_micros("viewed_at")
    runs = views.where("user_id IS NOT NULL AND device IS NOT NULL AND seconds_watched > 0").select(
        "user_id", "device", began.alias("start"), (began + F.col("seconds_watched").cast("bigint") * MICROS_PER_SECOND).alias("end")
    )
    days = F.sequence(F.floor(start / MICROS_PER_DAY), F.floor((end - 1) / MICROS_PER_DAY))
    tasks = math.ceil(views.count() / TASK_VIEWS) or 1
    # One shuffle by account and day serves every step up to the daily sums.
    cut = runs.select("*", F.explode(days).alias("day")).repartition(tasks, "user_id", "day").select(
        "user_id", "day", "device",
        F.greatest(start, day * MICROS_PER_DAY).alias("start"), F.least(end, (day + 1) * MICROS_PER_DAY).alias("end"),
    )
    device = Window.partitionBy("user_id", "day", "device").orderBy("start", "end")
    reached = F.max("end").over(device.rowsBetween(Window.unboundedPreceding, -1))
    apart = cut.withColumn("gap", F.when(start <= reached, 0).otherwise(1))
    stretches = apart.withColumn("stretch", F.sum("gap").over(device.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "user_id", "day", "device", "stretch"
    ).agg(F.min("start").alias("start"), F.max("end").alias("end"))
    steps = stretches.select("user_id", "day", F.explode(F.create_map(start, F.lit(1), end, F.lit(-1))).alias("at", "step"))
    account = Window.partitionBy("user_id", "day").orderBy("at")
    playing = steps.groupBy("user_id", "day", "at").agg(F.sum("step").alias("step")).select(
        "user_id", "day", "at", F.sum("step").over(account).alias("devices"), F.lead("at").over(account).alias("until")
    )
    daily = playing.where("devices > 1").groupBy("user_id", "day").agg(F.min("at").alias("first"), F.sum(F.col("until") - F.col("at")).alias("micros"))
    return daily.groupBy("user_id").agg(
        F.timestamp_micros(F.min("first")).alias("first_at"),
        (F.sum("micros") / MICROS_PER_SECOND).alias("overlap_seconds"),
        F.count(F.lit(1)).alias("overlap_days"),
    )


def inactive_learners(learners: DataFrame, views: DataFrame, visits: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Ids of learners who neither signed up, viewed a chapter nor visited the site at or after ``cutoff``."""
    since = F.lit(cutoff)
    active = (
        learners.where(F.col("signed_up_at") >= since).select("user_id")
        .union(views.where(F.col("viewed_at") >= since).select("user_id"))
        .union(visits.where(F.col("started_at") >= since).select("user_id"))
    )
    return learners.select("user_id").distinct().join(active.distinct(), "user_id", "left_anti")


def line_owner(line: Column | str) -> Column:
    """The number that the digits before a line's first comma make, as text without leading zeros."""
    return F.regexp_replace(F.regexp_replace(F.substring_index(line, ",", 1), "[^0-9]", ""), "^0+(?=.)", "")


def _anonymous(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` with the ``user_id`` of erased learners set to null."""
    marked = rows.join(erased.select("user_id", F.lit(True).alias("_erased")), "user_id", "left")
    return marked.withColumn("user_id", F.when(F.col("_erased").isNull(), F.col("user_id"))).select(*rows.columns)


def erase_learners(
    learners: DataFrame, views: DataFrame, visits: DataFrame, export_lines: DataFrame, folder: str, cutoff: dt.datetime = ACTIVE_SINCE
) -> DataFrame:
    """Write the four tables below ``folder`` without the learners inactive since ``cutoff``; return what each had.

    Their learner rows and export lines go; their views and visits stay without an id,
    so totals don't change.  ``folder`` must be new.  An erased id that is still
    found in the written tables is an error.
    """
    spark = learners.sparkSession
    erased = materialize(inactive_learners(learners, views, visits, cutoff), "erased-learners")
    owners = erased.select("user_id", F.ltrim(F.col("user_id").cast("string"), F.lit("-")).alias("_owner"))
    lines = export_lines.withColumn("_owner", line_owner("line"))
    kept = {
        "learners": learners.join(erased, "user_id", "left_anti").select(*learners.columns),
        "chapter_views": _anonymous(views, erased),
        "site_visits": _anonymous(visits, erased),
        "view_export_lines": lines.join(owners, "_owner", "left_anti").select(*export_lines.columns),
    }
    for name, rows in kept.items():
        write_table(rows, f"{folder}/{name}.parquet")
    written = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in kept}
    left = {name: rows.join(erased, "user_id", "left_semi") for name, rows in written.items() if "user_id" in rows.columns}
    left["view_export_lines"] = written["view_export_lines"].withColumn("_owner", line_owner("line")).join(owners, "_owner", "left_semi")
    found = [name for name, rows in left.items() if not rows.isEmpty()]
    if found:
        raise RuntimeError(f"erased learners are still in {', '.join(found)}")

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    report = erased
    for name, rows in (("views", views), ("visits", visits)):
        report = report.join(counted(rows.join(erased, "user_id", "left_semi"), name), "user_id", "left")
    report = report.join(counted(lines.join(owners, "_owner"), "export_lines"), "user_id", "left")
    return report.na.fill(0, ["views", "visits", "export_lines"])


# ---------------------------------------------------------------------------
# Registered queries
# ---------------------------------------------------------------------------


def account_sharing_suspects(spark: SparkSession, tables: str) -> DataFrame:
    return device_overlaps(Tables(spark, tables).chapter_views)


def erase_inactive_learners(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return erase_learners(t.learners, t.chapter_views, t.site_visits, t.view_export_lines, fresh_dir(spark, "without-inactive-learners"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

# Between two neighbouring starts or ends of an account nothing changes, so each such piece is tested against all views.
ACCOUNT_SHARING_SUSPECTS_SQL = """
WITH v AS (
  SELECT DISTINCT user_id, device, epoch_us(viewed_at) AS s, epoch_us(viewed_at) + seconds_watched::BIGINT * 1000000 AS e
  FROM chapter_views WHERE user_id IS NOT NULL AND device IS NOT NULL AND seconds_watched > 0),
moments AS (SELECT user_id, s AS t FROM v UNION SELECT user_id, e FROM v),
pieces AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS u FROM moments),
o AS (
  SELECT p.user_id, p.t, p.u FROM pieces p JOIN v ON v.user_id = p.user_id AND v.s <= p.t AND v.e >= p.u
  GROUP BY ALL HAVING count(DISTINCT v.device) > 1),
days AS (SELECT user_id, unnest(range(t // 86400000000, (u - 1) // 86400000000 + 1)) AS day FROM o)
SELECT user_id, make_timestamp(min(t)) AS first_at, sum(u - t)::DOUBLE / 1000000 AS overlap_seconds,
       (SELECT count(DISTINCT day) FROM days d WHERE d.user_id = o.user_id) AS overlap_days
FROM o GROUP BY user_id
"""

ERASE_INACTIVE_LEARNERS_SQL = """
WITH seen AS (
  SELECT user_id, signed_up_at AS moment FROM learners UNION ALL SELECT user_id, viewed_at FROM chapter_views
  UNION ALL SELECT user_id, started_at FROM site_visits),
gone AS (
  SELECT user_id FROM seen WHERE user_id IN (SELECT user_id FROM learners)
  GROUP BY user_id HAVING max(moment) < TIMESTAMPTZ '2018-01-01 00:00:00+00'),
lines AS (SELECT TRY_CAST(regexp_replace(split_part(line, ',', 1), '[^0-9]', '', 'g') AS HUGEINT) AS owner FROM view_export_lines)
SELECT user_id, (SELECT count(*) FROM chapter_views v WHERE v.user_id = g.user_id) AS views,
       (SELECT count(*) FROM site_visits s WHERE s.user_id = g.user_id) AS visits,
       (SELECT count(*) FROM lines l WHERE l.owner = abs(g.user_id)) AS export_lines
FROM gone g
"""
