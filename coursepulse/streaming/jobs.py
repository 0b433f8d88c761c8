"""Structured Streaming jobs over arriving view reports, export lines and log files.

Every job takes a streaming DataFrame (or a folder to stream from), a checkpoint
location and an output location.  Exactly-once output comes from Spark's own
mechanisms: the file sink's commit log, checkpointed state for deduplication
and aggregation, and, for ``foreachBatch`` sinks, outputs that are idempotent
per batch (keyed merges or version folders committed once per batch id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.time import month_name, utc_date
from coursepulse.operators.merge import append_new_keys
from coursepulse.operators.progress import ProgressTracker
from coursepulse.operators.versions import VersionedFolders
from coursepulse.plans.exports import LINE_KEYS, parse_view_lines, quarantined_lines, valid_views
from coursepulse.plans.logs import ERROR_LEVELS, LOG_SCHEMA, with_log_time
from coursepulse.functions.text import normalize_level
from coursepulse.sources.tables import SCHEMAS, table_path

VIEW_COLUMNS = ["user_id", "chapter_id", "viewed_at", "received_at", "seconds_watched", "device"]


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table file (or folder of files) read as a stream with its declared schema.

    File stream sources list a folder or a glob pattern; the one-character class
    turns the path of a single table file into such a pattern.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def csv_log_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Log CSV files (with a header, all columns text) picked up as they land in ``folder``.

    Quoted fields may span lines (stack traces), so each file is parsed whole.
    """
    reader = spark.readStream.option("header", True).option("enforceSchema", False).option("multiLine", True).schema(LOG_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.csv(folder)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Ranking kept current as views stream in
# ---------------------------------------------------------------------------


def ranking_from_totals(totals: DataFrame, courses: DataFrame) -> DataFrame:
    titles = courses.select("course_id", "title").distinct()
    return totals.join(titles, "course_id").select("course_id", "title", "score").orderBy(
        F.desc("score"), "course_id", "title"
    )


def stream_course_ranking(
    spark: SparkSession, views: DataFrame, chapters: DataFrame, courses: DataFrame, state: str,
    available_now: bool = True,
):
    """Maintain per-learner progress and publish the ranking after every micro-batch.

    The progress store tells re-watches and repeated deliveries by the pairs of the
    learners in the batch, and skips a batch id it has already committed, so a restart
    neither loses nor double-counts views.
    """
    tracker = ProgressTracker(spark, f"{state}/progress", chapters)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        tracker.apply(batch, batch_id, extras=lambda totals: {"ranking": ranking_from_totals(totals, courses)})

    writer = views.select("user_id", "chapter_id").writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{state}/checkpoint")
    return _run(writer, available_now)


RANKING_SCHEMA = "course_id BIGINT, title STRING, score BIGINT"


def published_ranking(spark: SparkSession, chapters: DataFrame, state: str) -> DataFrame:
    """The ranking published with the latest committed batch."""
    ranking = ProgressTracker(spark, f"{state}/progress", chapters).published("ranking", RANKING_SCHEMA)
    return ranking.orderBy(F.desc("score"), "course_id", "title")


# ---------------------------------------------------------------------------
# Log counts per level and month while files keep arriving
# ---------------------------------------------------------------------------


def stream_month_report(spark: SparkSession, logs: DataFrame, state: str, available_now: bool = True):
    """Running (level, month number) counts, written as a committed version per batch."""
    counts = (
        with_log_time(logs)
        .select("level", F.month(utc_date("logged_at")).alias("month_num"))
        .groupBy("level", "month_num")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    store = VersionedFolders(spark, f"{state}/report")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has(batch_id):
            return
        folder = store.begin(batch_id)
        batch.write.parquet(folder)
        store.commit(batch_id, folder)

    writer = counts.writeStream.outputMode("complete").foreachBatch(on_batch).option(
        "checkpointLocation", f"{state}/checkpoint"
    )
    return _run(writer, available_now)


def latest_month_report(spark: SparkSession, state: str) -> DataFrame:
    versions = VersionedFolders(spark, f"{state}/report").committed()
    schema = "level STRING, month_num INT, total BIGINT"
    df = spark.read.schema(schema).parquet(versions[-1][1]) if versions else spark.createDataFrame([], schema)
    return df.orderBy(F.asc_nulls_first("month_num"), F.asc_nulls_first("level")).select(
        "level", month_name("month_num").alias("month"), "total"
    )


# ---------------------------------------------------------------------------
# Deduplicated storage of view reports
# ---------------------------------------------------------------------------


def stream_view_dedup(
    spark: SparkSession, views: DataFrame, out: str, checkpoint: str, available_now: bool = True,
    redelivery_within: str | None = None,
):
    """Append each distinct view row once to the Parquet table ``out``.

    Deduplication state is checkpointed and the file sink commits each batch
    once, so a restart never writes a row twice.  By default the state keeps
    every distinct row (exact over the whole stream; use the RocksDB state store
    at scale).  With ``redelivery_within`` (e.g. "2 days") repeated deliveries are
    assumed to arrive within that time of the first copy's ``received_at``, and
    state older than the allowance is dropped, which bounds it.
    """
    rows = views.select(*VIEW_COLUMNS)
    if redelivery_within:
        distinct = rows.withWatermark("received_at", redelivery_within).dropDuplicatesWithinWatermark(VIEW_COLUMNS)
    else:
        distinct = rows.dropDuplicates(VIEW_COLUMNS)
    writer = distinct.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# ---------------------------------------------------------------------------
# Export lines as files land
# ---------------------------------------------------------------------------


def stream_view_exports(
    spark: SparkSession, lines: DataFrame, target: str, quarantine: str, checkpoint: str, available_now: bool = True
):
    """Parse arriving export lines; merge valid rows and quarantined lines by (file, line).

    The merges append only keys not yet stored, so a replayed batch or a
    re-delivered file adds nothing; the source's file log records progress.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_view_lines(batch)
        append_new_keys(spark, valid_views(parsed), target, LINE_KEYS, split_by=LINE_KEYS[:1])
        append_new_keys(spark, quarantined_lines(parsed), quarantine, LINE_KEYS, split_by=LINE_KEYS[:1])

    writer = lines.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# ---------------------------------------------------------------------------
# Event-time windows
# ---------------------------------------------------------------------------


def stream_hourly_views(
    spark: SparkSession, views: DataFrame, out: str, checkpoint: str, lateness: str = "2 hours",
    available_now: bool = True,
):
    """Views per chapter per event-time hour; reports later than ``lateness`` are dropped.

    Each hour is emitted once, when the watermark passes its end (append mode),
    and the file sink writes it exactly once.
    """
    counts = (
        views.where(F.col("chapter_id").isNotNull())
        .withWatermark("viewed_at", lateness)
        .groupBy(F.window("viewed_at", "1 hour").alias("w"), "chapter_id")
        .agg(F.count(F.lit(1)).alias("views"))
        .select("chapter_id", F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "views")
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, available_now)


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(chapter_id, hour_start, hour_end, views) of the hours that ``stream_hourly_views`` still keeps open.

    They are read from the stream's checkpointed state as of its last finished batch, so an hour is
    either here or in the stream's output.  Their counts may still grow.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.chapter_id", F.col("key.window.start").alias("hour_start"), F.col("key.window.end").alias("hour_end"), F.col("value.count").alias("views"))


def stream_error_bursts(
    spark: SparkSession, logs: DataFrame, state: str, min_errors: int = 20, available_now: bool = True
):
    """(host, 5-minute window) error counts over the log stream, nothing dropped for lateness."""
    errors = with_log_time(logs).where(
        F.col("logged_at").isNotNull() & normalize_level("level").isin(ERROR_LEVELS)
    )
    counts = errors.groupBy("host", F.window("logged_at", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("errors")
    )
    store = VersionedFolders(spark, f"{state}/bursts")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has(batch_id):
            return
        folder = store.begin(batch_id)
        batch.where(F.col("errors") >= min_errors).select(
            "host", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errors"
        ).write.parquet(folder)
        store.commit(batch_id, folder)

    writer = counts.writeStream.outputMode("complete").foreachBatch(on_batch).option(
        "checkpointLocation", f"{state}/checkpoint"
    )
    return _run(writer, available_now)


def latest_version(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    versions = VersionedFolders(spark, folder).committed()
    return spark.read.schema(schema).parquet(versions[-1][1]) if versions else spark.createDataFrame([], schema)
