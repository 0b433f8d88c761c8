"""Hot-key tools: skew profiles, salted counts and heavy hitters.

``salted_count`` is the salting technique for a hot key: rows are first counted
per (key, salt), which spreads one key over ``salts`` reducers, and the partial
counts are then summed per key.  Spark's own partial aggregation already
combines rows map-side, so salting pays off for aggregates that cannot be
combined early; the result is identical either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_skew_profile(df: DataFrame, key: str) -> DataFrame:
    """(key, n, share): rows per key value (null its own group) and share of all rows.

    Ordered by n descending, then key ascending with null first.  The total is a
    scalar subquery, computed once and inlined.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / total).orderBy(F.desc("n"), F.asc_nulls_first(key))


def salted_count(df: DataFrame, key: str, salts: int = 6, name: str = "n") -> DataFrame:
    """Rows per key, counted over ``salts`` sub-keys and merged; equals a plain count."""
    if salts < 1:
        raise ValueError("salts must be a positive integer")
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(salts))
    partial = df.select(key, salt.alias("_salt")).groupBy(key, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy(key).agg(F.sum("_n").cast("bigint").alias(name))


def heavy_hitters(df: DataFrame, key: str, min_share: float, tracked: int = 20_000) -> DataFrame:
    """(key, n) for non-null keys estimated to hold more than ``min_share`` of all rows, in one pass.

    A frequent-items sketch keeps at most ``tracked`` keys, whatever their number, and never
    estimates a key below its true count, so none above the share is missed.  Estimates
    are exact as long as all keys fit.
    """
    most = min(tracked, int(1 / min_share) * 2 + 1)
    found = df.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(`{key}`, {most}, {tracked})").alias("top"))
    counted = found.select("total", F.inline("top")).where(F.col("item").isNotNull() & (F.col("count") > F.lit(min_share) * F.col("total")))
    return counted.select(F.col("item").alias(key), F.col("count").alias("n"))
