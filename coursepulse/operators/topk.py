"""Top-k rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[Column | str], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_cols`` order, numbered 1..k.

    A ``row_number() <= k`` filter lets Spark plan a partial group limit before the
    shuffle, so each map task forwards at most ``k`` rows per group and a large
    group never travels whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
