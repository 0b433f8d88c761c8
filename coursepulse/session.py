"""Session-level helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry.  The library never sets them on a
# session it did not create; ``build_session`` applies them for the command line
# and the tests.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Folders of the tables that ``materialize`` wrote in this process and nobody released yet, by block of ``released_results``.
_materialized: list[list[str]] = [[]]


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, app: str = "coursepulse"
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` and ``shuffle_partitions`` are left to the launcher (spark-submit or
    cluster defaults) unless given, as in local runs and tests.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, intermediate tables and stream state.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    when neither is set and the session runs in local mode is a private temporary
    folder created and registered; on a cluster an unset folder is an error,
    because a machine-local folder is not visible to the executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="coursepulse-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name below the shared work folder (created by its first writer)."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "materialized", outlives: bool = False) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read it back.

    Used where several branches of a job read the same expensive intermediate
    result (they then scan the table instead of recomputing it) and to cut the
    lineage of iterative jobs (a lost executor re-reads the table instead of
    replaying every round).  Unlike ``checkpoint()``, the write computes its input
    only once.  A table that ``outlives`` the present block of ``released_results``, as
    the result of a job does, is left to the block around it.
    """
    path = fresh_dir(df.sparkSession, label)
    _materialized[-2 if outlives and len(_materialized) > 1 else -1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished jobs deleted now.

    Spark deletes them once the driver's JVM has collected the job's plan, which may take it half
    an hour.  Jobs with several large steps call this between them to keep disks free.
    """
    spark.sparkContext._jvm.System.gc()


@contextmanager
def released_results(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the tables that ``materialize`` wrote inside it.

    For jobs that have written their output by then; frames that still read those
    tables can't be used afterwards.
    """
    _materialized.append([])
    try:
        yield
    finally:
        for name in _materialized.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
