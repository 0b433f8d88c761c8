"""Application log reports: volumes per level and calendar period, error rates and bursts.

Log lines arrive as CSV files with a header and every column as text.  Times are
parsed strictly (see ``functions.time.parse_log_time``); levels are either kept as
written or normalized (trimmed, upper-cased, WARNING spelled WARN).  Every report
is a single aggregation whose partial step runs before the shuffle, so a
dominant level or host only adds map-side work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.text import normalize_level, trim_space, words
from coursepulse.functions.time import (
    LOG_TIME_PATTERN,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    month_name,
    parse_log_time,
    utc_date,
    utc_hour,
)
from coursepulse.operators.topk import top_k_per_group
from coursepulse.sources.files import write_table
from coursepulse.sources.split_csv import read_split_csv
from coursepulse.sources.tables import SCHEMAS, Tables

LOG_SCHEMA = SCHEMAS["app_logs"]
ERROR_LEVELS = ["ERROR", "FATAL"]


def with_log_time(logs: DataFrame) -> DataFrame:
    """Add ``logged_at``: the parsed UTC time, null when the text is not a valid time."""
    return logs.withColumn("logged_at", parse_log_time("datetime"))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Log files as CSV with a header, every column text.

    Messages may hold quoted multi-line stack traces; large files are still read by many tasks.
    """
    return read_split_csv(spark, path, LOG_SCHEMA)


# ---------------------------------------------------------------------------
# Reports over a DataFrame of log lines
# ---------------------------------------------------------------------------


def month_report(logs: DataFrame) -> DataFrame:
    """(level, month, total): lines per level as written and English month name, years merged.

    Ordered by month number (invalid times first) and then level; the month number
    is a hidden sort key, so grouping stays on integers and the name is attached
    after the aggregation.
    """
    timed = with_log_time(logs).select("level", F.month(utc_date("logged_at")).alias("month_num"))
    counts = timed.groupBy("level", "month_num").agg(F.count(F.lit(1)).alias("total"))
    return (
        counts.orderBy(F.asc_nulls_first("month_num"), F.asc_nulls_first("level"))
        .select("level", month_name("month_num").alias("month"), "total")
    )


#: The name under which SQL text sees the log lines.
LOG_VIEW = "logging_table"

# Log lines per level and English month name, as SQL text over the raw lines.
MONTHLY_LOG_TEXT = rf"""
WITH trimmed AS (SELECT level, regexp_replace(datetime, r'^\s+|\s+$', '') AS written FROM {LOG_VIEW}),
fields AS (SELECT level, CASE WHEN written RLIKE r'{LOG_TIME_PATTERN}' THEN split(written, '[-: .]') END AS f FROM trimmed),
months AS (
  SELECT level, month(CASE
    WHEN coalesce(CAST(get(f, 3) AS INT), 0) <= 23 AND coalesce(CAST(get(f, 4) AS INT), 0) <= 59
     AND coalesce(CAST(get(f, 5) AS INT), 0) <= 59
    THEN try_to_date(concat_ws('-', get(f, 0), lpad(get(f, 1), 2, '0'), lpad(get(f, 2), 2, '0')), 'yyyy-MM-dd') END) AS number
  FROM fields),
counts AS (SELECT level, number, count(*) AS total FROM months GROUP BY level, number)
SELECT level, date_format(make_date(2000, number, 1), 'MMMM') AS month, total
FROM counts ORDER BY number NULLS FIRST, level NULLS FIRST
"""


def query_logs(logs: DataFrame, text: str = MONTHLY_LOG_TEXT) -> DataFrame:
    """The rows that the SQL ``text`` asks for; it sees the log lines as the view ``logging_table``.

    The view exists only while the text is analysed.  A view of that name that the
    session already has is an error, not replaced.
    """
    logs.createTempView(LOG_VIEW)
    try:
        return logs.sparkSession.sql(text)
    finally:
        logs.sparkSession.catalog.dropTempView(LOG_VIEW)


def level_counts(logs: DataFrame) -> DataFrame:
    return logs.groupBy("level").agg(F.count(F.lit(1)).alias("total"))


def year_month_report(logs: DataFrame) -> DataFrame:
    timed = with_log_time(logs).where(F.col("logged_at").isNotNull())
    day = utc_date("logged_at")
    counts = timed.groupBy(
        F.year(day).alias("year"), F.month(day).alias("month"), normalize_level("level").alias("level")
    ).agg(F.count(F.lit(1)).alias("total"))
    return counts.orderBy("year", "month", F.asc_nulls_first("level"))


def daily_logger_volume(logs: DataFrame) -> DataFrame:
    timed = with_log_time(logs).where(F.col("logged_at").isNotNull())
    return timed.groupBy(
        utc_date("logged_at").alias("day"), "logger", normalize_level("level").alias("level")
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(F.length("message")).cast("bigint").alias("bytes"))


def hourly_host_error_rate(logs: DataFrame) -> DataFrame:
    timed = with_log_time(logs.distinct()).where(F.col("logged_at").isNotNull())
    is_error = normalize_level("level").isin(ERROR_LEVELS)
    counts = timed.groupBy("host", utc_hour("logged_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(is_error, 1)).alias("errors")
    )
    return counts.withColumn("rate", F.col("errors") / F.col("lines"))


def message_pattern(message: Column | str) -> Column:
    """The message's pieces between white space, joined by single spaces, with ``#`` for each that has a digit."""
    piece = r"(?<![^ \t\n\r])[^ \t\n\r0-9]*+[0-9][^ \t\n\r]*+"
    return F.trim(F.regexp_replace(F.regexp_replace(F.coalesce(message, F.lit("")), piece, "#"), r"[ \t\n\r]+", " "))


def grouped_errors(logs: DataFrame) -> DataFrame:
    """(logger, pattern, lines, hosts, first_at, last_at): distinct error lines whose messages differ only in numbers and ids."""
    errors = with_log_time(logs.where(normalize_level("level").isin(ERROR_LEVELS)).distinct())
    return errors.groupBy("logger", message_pattern("message").alias("pattern")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("host").alias("hosts"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"),
    )


def error_words(logs: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent words of ERROR and FATAL messages per logger."""
    errors = logs.where(normalize_level("level").isin(ERROR_LEVELS))
    counts = (
        errors.select("logger", F.explode(words("message")).alias("word"))
        .groupBy("logger", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = top_k_per_group(counts, ["logger"], [F.desc("n"), "word"], k)
    return top.select("logger", F.col("rank").cast("int").alias("rank"), "word", "n")


def anomalous_hours(logs: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours whose line count per level is more than ``threshold`` standard deviations
    from that level's mean for the same hour of the week."""
    timed = with_log_time(logs.distinct()).where(F.col("logged_at").isNotNull())
    hourly = timed.groupBy(F.upper(trim_space("level")).alias("level"), utc_hour("logged_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    how = F.pmod(F.floor(F.unix_micros("hour") / F.lit(MICROS_PER_HOUR)), F.lit(168))
    hourly = hourly.withColumn("hour_of_week", how)
    # The test |x - mean| > t * std is decided exactly, in integers:
    # (n*x - S)^2 > t^2 * (n*Q - S^2) with n values, sum S and sum of squares Q.
    wide = "decimal(38,0)"
    baseline = hourly.groupBy("level", "hour_of_week").agg(
        F.count(F.lit(1)).cast(wide).alias("n"),
        F.sum(F.col("lines").cast(wide)).alias("s"),
        F.sum(F.col("lines").cast(wide) * F.col("lines").cast(wide)).alias("q"),
        F.avg("lines").alias("mean"),
        F.stddev_pop("lines").alias("std"),
    )
    b = baseline.withColumnRenamed("level", "b_level").withColumnRenamed("hour_of_week", "b_how")
    scored = hourly.join(
        b, F.col("level").eqNullSafe(F.col("b_level")) & (F.col("hour_of_week") == F.col("b_how"))
    )
    spread = F.col("n") * F.col("q") - F.col("s") * F.col("s")
    dev = F.col("n") * F.col("lines").cast(wide) - F.col("s")
    t2 = F.lit(threshold * threshold).cast("decimal(20,6)")
    flagged = scored.where((spread > 0) & (dev * dev > t2 * spread))
    return flagged.select(
        "level", "hour", "lines", ((F.col("lines") - F.col("mean")) / F.col("std")).alias("z")
    )


def error_bursts(logs: DataFrame, min_errors: int = 20, minutes: int = 5) -> DataFrame:
    """(host, window_start, window_end, errors) for fixed epoch-aligned windows with many errors."""
    timed = with_log_time(logs).where(F.col("logged_at").isNotNull() & normalize_level("level").isin(ERROR_LEVELS))
    width = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros("logged_at")
    start = F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))
    counts = timed.groupBy("host", start.alias("window_start")).agg(F.count(F.lit(1)).alias("errors"))
    return counts.where(F.col("errors") >= min_errors).select(
        "host",
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(width)).alias("window_end"),
        "errors",
    )


def log_records(logs: DataFrame) -> DataFrame:
    """Distinct lines with a valid time as typed records; the rest belong to quarantine."""
    timed = with_log_time(logs.distinct())
    return timed.where(F.col("logged_at").isNotNull()).select(
        normalize_level("level").alias("level"), "logged_at", "host", "logger", "message"
    )


def log_quarantine(logs: DataFrame) -> DataFrame:
    """Distinct lines whose time is missing or invalid, as written."""
    return with_log_time(logs.distinct()).where(F.col("logged_at").isNull()).drop("logged_at")


def write_log_records(logs: DataFrame, out_dir: str, quarantine_dir: str, replace: bool = False) -> None:
    """Write typed records partitioned by year and month, and quarantined lines beside them."""
    day = utc_date("logged_at")
    records = log_records(logs).withColumn("year", F.year(day)).withColumn("month", F.month(day))
    write_table(records, out_dir, ["year", "month"], replace)
    write_table(log_quarantine(logs), quarantine_dir, replace=replace)


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------


def monthly_log_report(spark: SparkSession, tables: str) -> DataFrame:
    return month_report(Tables(spark, tables).app_logs)


def logs_by_sql(spark: SparkSession, tables: str, text: str = MONTHLY_LOG_TEXT) -> DataFrame:
    return query_logs(Tables(spark, tables).app_logs, text)


def log_level_counts(spark: SparkSession, tables: str) -> DataFrame:
    return level_counts(Tables(spark, tables).app_logs)


def yearly_log_report(spark: SparkSession, tables: str) -> DataFrame:
    return year_month_report(Tables(spark, tables).app_logs)


def logger_daily_volume(spark: SparkSession, tables: str) -> DataFrame:
    return daily_logger_volume(Tables(spark, tables).app_logs)


def host_error_rate_hourly(spark: SparkSession, tables: str) -> DataFrame:
    return hourly_host_error_rate(Tables(spark, tables).app_logs)


def error_message_top_words(spark: SparkSession, tables: str) -> DataFrame:
    return error_words(Tables(spark, tables).app_logs)


def log_anomaly_hours(spark: SparkSession, tables: str) -> DataFrame:
    return anomalous_hours(Tables(spark, tables).app_logs)


def error_burst_windows(spark: SparkSession, tables: str) -> DataFrame:
    return error_bursts(Tables(spark, tables).app_logs)


def error_groups(spark: SparkSession, tables: str) -> DataFrame:
    return grouped_errors(Tables(spark, tables).app_logs)


def ingest_app_logs(spark: SparkSession, tables: str) -> DataFrame:
    return log_records(Tables(spark, tables).app_logs)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

# Parsed log lines: ``ts`` is the UTC time, null unless the text is a real date and time.
_PARSED_LOGS_CTE = r"""
raw AS (
  SELECT *, regexp_extract(regexp_replace(datetime, '^\s+|\s+$', '', 'g'),
    '^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d+)?)?$',
    ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS x
  FROM app_logs),
parts AS (
  SELECT * EXCLUDE (x),
    nullif(x.y, '')::INTEGER AS y, nullif(x.mo, '')::INTEGER AS mo, nullif(x.d, '')::INTEGER AS d,
    coalesce(nullif(x.h, '')::INTEGER, 0) AS h, coalesce(nullif(x.mi, '')::INTEGER, 0) AS mi,
    coalesce(nullif(x.s, '')::INTEGER, 0) AS s,
    coalesce(('0' || substr(nullif(x.f, '') || '000000', 1, 7))::DOUBLE, 0) AS f
  FROM raw),
parsed AS (
  SELECT * EXCLUDE (y, mo, d, h, mi, s, f),
    CASE WHEN y IS NOT NULL AND mo BETWEEN 1 AND 12 AND d >= 1
          AND d <= day(last_day(make_date(y, mo, 1))) AND h <= 23 AND mi <= 59 AND s <= 59
         THEN timezone('UTC', make_timestamp(y, mo, d, h, mi, s + f)) END AS ts
  FROM parts)
"""

_UPPER_LEVEL = r"upper(regexp_replace(level, '^\s+|\s+$', '', 'g'))"
_NORM_LEVEL = f"CASE WHEN {_UPPER_LEVEL} = 'WARNING' THEN 'WARN' ELSE {_UPPER_LEVEL} END"

MONTHLY_LOG_REPORT_SQL = f"""
WITH {_PARSED_LOGS_CTE}
SELECT level, CASE WHEN m IS NOT NULL THEN strftime(make_date(2000, m, 1), '%B') END AS month, total
FROM (SELECT level, month(ts AT TIME ZONE 'UTC') AS m, count(*) AS total FROM parsed GROUP BY ALL)
ORDER BY m NULLS FIRST, level NULLS FIRST
"""

LOG_LEVEL_COUNTS_SQL = "SELECT level, count(*) AS total FROM app_logs GROUP BY level"

YEARLY_LOG_REPORT_SQL = f"""
WITH {_PARSED_LOGS_CTE}
SELECT year(ts AT TIME ZONE 'UTC')::INTEGER AS year, month(ts AT TIME ZONE 'UTC')::INTEGER AS month,
       {_NORM_LEVEL} AS level, count(*) AS total
FROM parsed WHERE ts IS NOT NULL GROUP BY ALL ORDER BY year, month, level NULLS FIRST
"""

LOGGER_DAILY_VOLUME_SQL = f"""
WITH {_PARSED_LOGS_CTE}
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, logger, {_NORM_LEVEL} AS level, count(*) AS lines,
       sum(length(message))::BIGINT AS bytes
FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
"""

HOST_ERROR_RATE_HOURLY_SQL = f"""
WITH {_PARSED_LOGS_CTE}
SELECT host, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, count(*) AS lines,
       count(*) FILTER (WHERE {_UPPER_LEVEL} IN ('ERROR', 'FATAL')) AS errors, errors / lines AS rate
FROM (SELECT DISTINCT * FROM parsed) WHERE ts IS NOT NULL GROUP BY ALL
"""

ERROR_MESSAGE_TOP_WORDS_SQL = rf"""
WITH w AS (
  SELECT logger, unnest(regexp_extract_all(lower(message), '\pL+')) AS word FROM app_logs
  WHERE {_UPPER_LEVEL} IN ('ERROR', 'FATAL')),
c AS (SELECT logger, word, count(*) AS n FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY logger ORDER BY n DESC, word) AS rank FROM c)
SELECT logger, rank::INTEGER AS rank, word, n FROM r WHERE rank <= 5
"""

LOG_ANOMALY_HOURS_SQL = f"""
WITH {_PARSED_LOGS_CTE},
hourly AS (
  SELECT {_UPPER_LEVEL} AS level, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, count(*) AS lines
  FROM (SELECT DISTINCT * FROM parsed) WHERE ts IS NOT NULL GROUP BY ALL),
keyed AS (SELECT *, (floor(epoch(hour) / 3600)::BIGINT % 168) AS how FROM hourly),
base AS (
  SELECT level, how, avg(lines) AS mean, stddev_pop(lines) AS std, count(*)::HUGEINT AS n,
         sum(lines)::HUGEINT AS s, sum(lines::HUGEINT * lines) AS q
  FROM keyed GROUP BY ALL)
SELECT k.level, k.hour, k.lines, (k.lines - b.mean) / b.std AS z
FROM keyed k JOIN base b ON k.level IS NOT DISTINCT FROM b.level AND k.how = b.how
WHERE b.n * b.q - b.s * b.s > 0 AND (b.n * k.lines - b.s) ^ 2 > 9 * (b.n * b.q - b.s * b.s)
"""

ERROR_BURST_WINDOWS_SQL = f"""
WITH {_PARSED_LOGS_CTE},
w AS (
  SELECT host, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, count(*) AS errors
  FROM parsed WHERE ts IS NOT NULL AND {_UPPER_LEVEL} IN ('ERROR', 'FATAL') GROUP BY ALL)
SELECT host, window_start, window_start + INTERVAL 5 MINUTE AS window_end, errors FROM w WHERE errors >= 20
"""

INGEST_APP_LOGS_SQL = f"""
WITH {_PARSED_LOGS_CTE}
SELECT {_NORM_LEVEL} AS level, ts AS logged_at, host, logger, message
FROM (SELECT DISTINCT * FROM parsed) WHERE ts IS NOT NULL
"""

ERROR_GROUPS_SQL = rf"""
WITH {_PARSED_LOGS_CTE},
e AS (SELECT DISTINCT * FROM parsed WHERE {_UPPER_LEVEL} IN ('ERROR', 'FATAL')),
p AS (
  SELECT *, array_to_string([CASE WHEN regexp_matches(x, '[0-9]') THEN '#' ELSE x END
    FOR x IN regexp_split_to_array(message, '[ \t\n\r]+') IF x <> ''], ' ') AS pattern FROM e)
SELECT logger, pattern, count(*) AS lines, count(DISTINCT host) AS hosts, min(ts) AS first_at, max(ts) AS last_at
FROM p GROUP BY logger, pattern
"""
