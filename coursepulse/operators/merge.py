"""Keyed merges into Parquet tables without a transactional table format.

Two patterns, both of which read only the stored rows that a batch can meet:

* ``append_new_keys``: insert-only merge.  Rows whose key is already stored are dropped by
  an anti join, so re-delivered input adds nothing.  The target is a plain Parquet table
  partitioned by a hash.
* ``KeyedTable``: insert-or-update merge.  The buckets with new or changed rows are
  rewritten as part of a new version; a failed merge leaves the previous version intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.versions import BucketStore, VersionedFolders
from coursepulse.session import materialize, released_results


def append_new_keys(spark: SparkSession, batch: DataFrame, target: str, keys: list[str], split_by: list[str] | None = None, buckets: int = 64) -> None:
    """Append the rows of ``batch`` whose key is not yet in the Parquet table at ``target``.

    The table is partitioned by ``bucket``, a hash of the columns ``split_by`` (all keys if
    not given), and only the buckets that the batch falls into are read.  ``buckets`` must stay the same for a table.
    Idempotent: running it again with the same batch (a retry, a replay or a re-delivered file) appends nothing.
    """
    bucket = F.pmod(F.xxhash64(*(split_by or keys)), F.lit(buckets)).cast("int")
    with released_results(spark):
        fresh = materialize(batch.dropDuplicates(keys).withColumn("bucket", bucket), "incoming")
        touched = {f"bucket={r.bucket}" for r in fresh.select("bucket").distinct().collect()}
        stored = [f"{target}/{name}" for name in VersionedFolders(spark, target).names(target) if name in touched]
        if stored:
            known = spark.read.schema(batch.schema).parquet(*stored).select(*keys)
            fresh = fresh.join(known, keys, "left_anti").select(fresh.columns)
        fresh.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(target)


class KeyedTable:
    """A table with one row per key, in buckets by key."""

    ROWS = "rows"

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str, buckets: int = 64):
        self.spark, self.keys = spark, keys
        self.store = BucketStore(spark, path, {self.ROWS: schema}, keys, buckets)

    def current(self) -> DataFrame:
        """The latest committed version; an empty table before the first merge."""
        return self.store.read(self.ROWS)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Insert new keys and replace rows whose values changed; returns the current version.

        The batch is reduced to one row per key first.  A batch that changes
        nothing (for instance the same batch merged again) writes no new version.
        """
        committed = self.store.versions.committed()
        change = self.store.begin(committed[-1][0] + 1 if committed else 1)
        columns = change.read(self.ROWS, []).columns
        with released_results(self.spark):
            incoming = materialize(self.store.placed(batch.select(*columns).dropDuplicates(self.keys), change.index), "incoming")
            met = [r.bucket for r in incoming.select("bucket").distinct().collect()]
            changes = materialize(changed_rows(incoming.drop("bucket"), change.read(self.ROWS, met), self.keys), "keyed-changes")
            placed = self.store.placed(changes, change.index)
            touched = [r.bucket for r in placed.select("bucket").distinct().collect()]
            if touched:
                stored = change.read(self.ROWS, touched)
                same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in self.keys]
                kept = stored.join(changes.select(*[F.col(k).alias(f"_new_{k}") for k in self.keys]), same, "left_anti")
                change.replace(self.ROWS, self.store.placed(kept, change.index).unionByName(placed), touched)
                change.commit()
        return self.current()


def changed_rows(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` that are new or differ from the stored row of their key (null-safe)."""
    old = stored.select(*[F.col(c).alias(f"_old_{c}") for c in stored.columns], F.lit(True).alias("_stored"))
    found = batch.join(old, [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys], "left")
    differs = F.lit(False)
    for c in batch.columns:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return found.where(F.col("_stored").isNull() | differs).select(*batch.columns)
