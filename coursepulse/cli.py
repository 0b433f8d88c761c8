"""Run any job from the command line: ``python -m coursepulse JOB --tables DIR --output DIR``.

Report jobs read the Parquet tables in ``--tables`` (one ``<name>.parquet`` per
table, declared schemas) and write their result to ``--output`` as Parquet
(row order of ordered reports is kept across the part files).  An existing
output is an error unless ``--replace`` is given.  File jobs take their own
arguments:

* ``monthly_log_report --logs-csv GLOB``: read the log lines from CSV files with a header.
* ``ingest_view_files --pattern GLOB --output DIR --quarantine DIR``
* ``publish_course_ranking_files --tables DIR --output DIR``: headerless text lines.
* ``derive_boring_words --tables DIR --output DIR``: one word per line.
* ``partitioned_view_archive --tables DIR --output DIR``: adds the days present and
  replaces those already archived; other days are left as they are.
* ``subtitle_search_index --tables DIR --output DIR``: partitioned by initial letter.
* ``ingest_app_logs --logs-csv GLOB --output DIR --quarantine DIR``
* ``logs_by_sql --tables DIR --sql TEXT --output DIR``: SQL over the log lines, named ``logging_table``.
* ``course_keywords``, ``boring_word_hits`` and ``interesting_word_count`` take ``--words FILE``: a word
  list with one entry per line instead of the table ``boring_words``.
* ``view_reference_check --tables DIR --output DIR --quarantine DIR``
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from coursepulse.plans import activity, approx, catalog, courses, exports, graph, journeys, learners, logs, ml, skew, text, visits
from coursepulse.session import build_session, released_results
from coursepulse.sources.files import output_mode, read_word_list
from coursepulse.sources.tables import Tables

REPORT_MODULES = [activity, approx, catalog, courses, exports, graph, journeys, learners, logs, ml, skew, text, visits]


def _reports() -> dict:
    found = {}
    for mod in REPORT_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "tables"] and not name.startswith("_"):
                found[name] = fn
    return found


def _run(spark: SparkSession, args: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    """Run the job that ``args`` name and write its output."""
    job = args.job
    mode = output_mode(args.replace)
    if job == "ingest_view_files":
        exports.ingest_view_files(spark, args.pattern, args.output, args.quarantine)
    elif job == "ingest_app_logs" and args.logs_csv:
        logs.write_log_records(logs.read_log_files(spark, args.logs_csv), args.output, args.quarantine, args.replace)
    elif job == "monthly_log_report" and args.logs_csv:
        logs.month_report(logs.read_log_files(spark, args.logs_csv)).write.mode(mode).parquet(args.output)
    elif job == "logs_by_sql" and args.sql:
        logs.logs_by_sql(spark, args.tables, args.sql).write.mode(mode).parquet(args.output)
    elif job in text.WORD_LIST_JOBS and args.words:
        lines, listed = Tables(spark, args.tables).subtitle_lines, read_word_list(spark, args.words)
        text.WORD_LIST_JOBS[job](lines, listed).write.mode(mode).parquet(args.output)
    elif job == "publish_course_ranking_files":
        t = Tables(spark, args.tables)
        exports.publish_ranking(courses.rank_courses(t.chapter_views, t.chapters, t.courses), args.output, args.replace)
    elif job == "derive_boring_words":
        text.publish_word_list(text.derive_boring_words(spark, args.tables), args.output, args.replace)
    elif job == "partitioned_view_archive":
        exports.write_view_archive(Tables(spark, args.tables).chapter_views, args.output)
    elif job == "subtitle_search_index":
        text.write_search_index(Tables(spark, args.tables).subtitle_lines, args.output, args.replace)
    elif job == "view_reference_check":
        t = Tables(spark, args.tables)
        checked = catalog.view_check(t.chapter_views, t.learners, t.chapters)
        counts = catalog.write_view_check(checked, args.output, args.quarantine, args.replace)
        for row in counts.collect():
            print(f"{row['reason'] or 'valid'}\t{row['rows']}")
    else:
        reports = _reports()
        if job not in reports:
            parser.error(f"unknown job {job!r}; reports: {', '.join(sorted(reports))}")
        reports[job](spark, args.tables).write.mode(mode).parquet(args.output)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job; a given ``spark`` session is used and left running, otherwise one is built and stopped."""
    parser = argparse.ArgumentParser(prog="coursepulse", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("--tables", help="folder of <table>.parquet files")
    parser.add_argument("--output", help="output folder")
    parser.add_argument("--quarantine", help="folder for rejected rows")
    parser.add_argument("--pattern", help="glob of raw export files")
    parser.add_argument("--logs-csv", help="glob of CSV log files with a header")
    parser.add_argument("--sql", help="SQL text over the log lines, for logs_by_sql")
    parser.add_argument("--words", help="text file of boring words, one per line")
    parser.add_argument("--master", default=None, help="Spark master; omit when launched by spark-submit")
    parser.add_argument("--replace", action="store_true", help="replace existing output instead of failing")
    args = parser.parse_args(argv)

    owned = spark is None
    if owned:
        spark = build_session(args.master)
    with released_results(spark):
        _run(spark, args, parser)
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
