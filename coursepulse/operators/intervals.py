"""Equi-join plus time-range condition (events inside intervals), bucketed by time.

Joining on the key alone would pair every event of a key with every interval of
that key, which explodes for a very active key.  Instead each interval is
replicated into the fixed time buckets it overlaps and each event is tagged
with its one bucket; the join is then on (key, bucket) and the range test only
compares events and intervals that share a bucket.  An event meets each
interval at most once, because it has a single bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.time import MICROS_PER_HOUR


def events_in_intervals(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    ts: str,
    start: str,
    end: str,
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Pairs of an interval row and an event row with equal ``key`` and ``start <= ts <= end``.

    Columns of both sides are kept (the key once); other column names must not clash.
    """
    b = F.lit(bucket_micros)
    iv = intervals.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                F.floor(F.unix_micros(F.col(start)) / b), F.floor(F.unix_micros(F.col(end)) / b)
            )
        ),
    )
    ev = events.withColumn("_bucket", F.floor(F.unix_micros(F.col(ts)) / b))
    joined = iv.join(ev, [key, "_bucket"]).where((F.col(start) <= F.col(ts)) & (F.col(ts) <= F.col(end)))
    return joined.drop("_bucket")
