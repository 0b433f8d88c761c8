"""Gap-based sessions without sorting a user's whole history in one task.

A new session starts at an event more than ``gap`` after the previous event of
the same key.  Time is cut into slots of width ``gap``: two events in one slot
are always less than ``gap`` apart, so only the first event of a slot can start
a session, and it does exactly when the last event of the key's previous
non-empty slot is more than ``gap`` earlier (a slot further back than the
adjacent one is always more than ``gap`` earlier).  Events are therefore
reduced to one row per (key, slot) by a partial aggregation; only these slot
rows are ordered per key, to find each slot's start and carry it forward.
Their number per key is bounded by the time span divided by ``gap``, not by the
number of events, so a key holding a large share of all events stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame, key: str, ts: str, gap_micros: int, item: str | None = None, distinct_rows: bool = False
) -> DataFrame:
    """(key, session_start, session_end, views[, items]) per session of each key.

    ``views`` counts event rows (distinct rows with ``distinct_rows``); ``items``
    counts distinct non-null values of column ``item`` in the session.  Slot
    boundaries come from the raw rows, since repeated rows do not move them, so
    only the final count needs de-duplicated rows.
    """
    def slotted(df: DataFrame) -> DataFrame:
        t = F.unix_micros(F.col(ts))
        return df.withColumn("_t", t).withColumn("_slot", F.floor(F.col("_t") / F.lit(gap_micros)))

    slots = (
        slotted(events.select(key, ts))
        .groupBy(key, "_slot")
        .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    )
    ordered = Window.partitionBy(key).orderBy("_slot")
    prev_last = F.lag("_last").over(ordered)
    starts = slots.withColumn(
        "_start",
        F.when(prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap_micros)), F.col("_first")),
    )
    carry = ordered.rowsBetween(Window.unboundedPreceding, 0)
    owners = starts.select(key, "_slot", F.last("_start", ignorenulls=True).over(carry).alias("_session"))

    rows = events.distinct() if distinct_rows else events
    aggs = [F.max("_t").alias("_end"), F.count(F.lit(1)).alias("views")]
    if item:
        aggs.append(F.countDistinct(item).alias("items"))
    sessions = slotted(rows).join(owners, [key, "_slot"]).groupBy(key, "_session").agg(*aggs)
    return sessions.select(
        key,
        F.timestamp_micros("_session").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        "views",
        *(["items"] if item else []),
    )
