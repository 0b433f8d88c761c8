"""Incremental learner progress with exactly-once batches.

The state is a store of learners in buckets with three tables: the (user, chapter) pairs
seen so far, the number of chapters seen per (user, course), and for each bucket how many of its learners
have seen how many chapters of a course.  A batch reads and writes only the buckets of
learners with a new pair.  The last table is small, as it doesn't grow with the learners of a bucket; course
totals are summed from it, so publishing a ranking never reads every learner's progress.

A batch becomes visible as a whole when it is committed.  One that dies half-way leaves no
trace, and a batch number that is already committed is skipped, which makes a replayed batch (after a
restart or a re-delivery) harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.scoring import completion_ratio, tier_points
from coursepulse.operators.versions import BucketStore, Change
from coursepulse.plans.courses import chapter_links
from coursepulse.session import materialize, released_results

PROGRESS_SCHEMA = "user_id BIGINT, course_id BIGINT, seen BIGINT, chapter_count BIGINT, ratio DOUBLE, score INT"
TABLES = {
    "pairs": "user_id BIGINT, chapter_id BIGINT",
    "seen": "user_id BIGINT, course_id BIGINT, seen BIGINT",
    "standing": "course_id BIGINT, seen BIGINT, learners BIGINT",
}


class ProgressTracker:
    """Seen-chapter counts per (user, course), merged batch by batch."""

    def __init__(self, spark: SparkSession, path: str, chapters: DataFrame, buckets: int = 64):
        self.spark = spark
        self.store = BucketStore(spark, path, TABLES, ["user_id"], buckets)
        self.links = chapter_links(chapters)
        # Courses may gain chapters after a learner's count was written, so shares are taken of the present number.
        self.sizes = self.links.select("course_id", F.col("chapter_count").cast("bigint").alias("chapter_count")).distinct()

    def seen_pairs(self) -> DataFrame:
        return self.store.read("pairs")

    def progress(self) -> DataFrame:
        """The current progress table, one row per (user, course)."""
        return self.store.read("seen").join(self.sizes, "course_id").select(
            "user_id", "course_id", "seen", "chapter_count",
            completion_ratio("seen", "chapter_count").alias("ratio"), tier_points("seen", "chapter_count").alias("score"),
        )

    def course_totals(self, change: Change | None = None) -> DataFrame:
        """(course_id, score): the points of all learners per course, also as they stand with a change."""
        standing = change.read("standing") if change else self.store.read("standing")
        points = tier_points("seen", "chapter_count") * F.col("learners")
        return standing.join(self.sizes, "course_id").groupBy("course_id").agg(F.sum(points).cast("bigint").alias("score"))

    def published(self, name: str, schema: str) -> DataFrame:
        """A table written beside the latest committed progress (see ``apply``)."""
        versions = self.store.versions.committed()
        return self.spark.read.schema(schema).parquet(f"{versions[-1][1]}/{name}") if versions else self.spark.createDataFrame([], schema)

    def apply(self, views: DataFrame, batch: int, extras=None) -> bool:
        """Merge one batch of view rows; returns False when the batch was already committed.

        ``extras`` maps the new course totals to further tables, e.g. a ranking, that are
        written into the same version and become visible with it.
        """
        if self.store.versions.has(batch):
            return False
        change = self.store.begin(batch)
        with released_results(self.spark):
            pairs = views.select("user_id", "chapter_id").where("user_id is not null and chapter_id is not null").distinct()
            pairs = materialize(self.store.placed(pairs, change.index), "view-pairs")
            met = [r.bucket for r in pairs.select("bucket").distinct().collect()]
            fresh = materialize(pairs.join(change.read("pairs", met), ["user_id", "chapter_id"], "left_anti"), "new-pairs")
            touched = change.append("pairs", fresh)
            added = fresh.join(self.links, "chapter_id").select("user_id", "course_id", F.col("multiplicity").alias("seen"))
            seen = change.read("seen", touched).unionByName(added).groupBy("user_id", "course_id").agg(F.sum("seen").alias("seen"))
            change.replace("seen", self.store.placed(seen, change.index), touched)
            seen = self.store.placed(change.read("seen", touched), change.index)
            change.replace("standing", seen.groupBy("bucket", "course_id", "seen").agg(F.count(F.lit(1)).alias("learners")), touched)
            for name, table in extras(self.course_totals(change)).items() if extras else ():
                table.write.parquet(f"{change.folder}/{name}")
            change.commit()
        return True
