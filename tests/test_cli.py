"""Standalone jobs run through the command line, with input and output locations."""

import glob
import os

from coursepulse.cli import main
from coursepulse.plans.courses import course_ranking
from coursepulse.plans.text import derive_boring_words
from coursepulse.session import work_dir

# Log lines made up for the test: a padded level, an unpadded time, junk and a bad date.
LOG_CSV = (
    "level,datetime,host,logger,message\n"
    "WARN,2016-10-01 08:00:00,h1,web,\"disk, almost full\"\n"
    " WARN ,2017-2-3 1:02:03,h1,web,slow\n"
    "ERROR,2017-02-10 12:00:00,h2,db,\"failed\nat line 3\"\n"
    "INFO,junk,h2,db,started\n"
    "INFO,2017-02-30 10:00:00,h2,db,started\n"
)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_ranking_job_keeps_row_order(spark, tables, tmp_folder):
    main(["course_ranking", "--tables", tables, "--output", f"{tmp_folder}/ranking"], spark)
    parts = sorted(glob.glob(f"{tmp_folder}/ranking/part-*.parquet"))
    rows = [tuple(r) for p in parts for r in spark.read.parquet(p).collect()]
    assert rows == [tuple(r) for r in course_ranking(spark, tables).collect()]


def test_log_report_from_csv_files(spark, tmp_folder):
    _write(f"{tmp_folder}/logs/a.csv", LOG_CSV)
    main(["monthly_log_report", "--logs-csv", f"{tmp_folder}/logs/*.csv", "--output", f"{tmp_folder}/report"], spark)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_folder}/report").collect())
    assert got == sorted([(" WARN ", "February", 1), ("ERROR", "February", 1), ("INFO", None, 2), ("WARN", "October", 1)])


def test_log_ingest_partitions_and_quarantines(spark, tmp_folder):
    _write(f"{tmp_folder}/logs/a.csv", LOG_CSV)
    main(["ingest_app_logs", "--logs-csv", f"{tmp_folder}/logs/*.csv", "--output", f"{tmp_folder}/records",
          "--quarantine", f"{tmp_folder}/bad"], spark)
    assert os.path.isdir(f"{tmp_folder}/records/year=2017/month=2")
    records = spark.read.parquet(f"{tmp_folder}/records")
    assert sorted(r.level for r in records.collect()) == ["ERROR", "WARN", "WARN"]
    assert sorted(r.datetime for r in spark.read.parquet(f"{tmp_folder}/bad").collect()) == ["2017-02-30 10:00:00", "junk"]


def test_word_list_job_writes_one_word_per_line(spark, tables, tmp_folder):
    main(["derive_boring_words", "--tables", tables, "--output", f"{tmp_folder}/words"], spark)
    lines = sorted(r[0] for r in spark.read.text(f"{tmp_folder}/words").collect())
    assert lines == sorted(r[0] for r in derive_boring_words(spark, tables).collect())


def test_view_check_job_splits_rows(spark, tables, tmp_folder, capsys):
    main(["view_reference_check", "--tables", tables, "--output", f"{tmp_folder}/valid", "--quarantine", f"{tmp_folder}/q"], spark)
    valid = spark.read.parquet(f"{tmp_folder}/valid").count()
    quarantined = spark.read.parquet(f"{tmp_folder}/q")
    total = spark.read.parquet(os.path.join(tables, "chapter_views.parquet")).count()
    assert valid + quarantined.count() == total
    assert quarantined.where("reason IS NULL").count() == 0
    assert f"valid\t{valid}" in capsys.readouterr().out


def test_sql_text_over_the_logs(spark, tables, tmp_folder):
    main(["logs_by_sql", "--tables", tables, "--sql", "SELECT count(*) AS n FROM logging_table", "--output", f"{tmp_folder}/n"], spark)
    assert spark.read.parquet(f"{tmp_folder}/n").first()["n"] == spark.read.parquet(os.path.join(tables, "app_logs.parquet")).count()


def test_word_list_from_a_file(spark, tables, tmp_folder):
    _write(f"{tmp_folder}/words.txt", "the\nand\nthe\n")
    main(["boring_word_hits", "--tables", tables, "--words", f"{tmp_folder}/words.txt", "--output", f"{tmp_folder}/hits"], spark)
    assert {r.word for r in spark.read.parquet(f"{tmp_folder}/hits").collect()} == {"the", "and"}


def test_finished_job_leaves_only_its_output(spark, small_tables, tmp_folder):
    folder = work_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    main(["course_keywords", "--tables", small_tables, "--output", f"{tmp_folder}/keywords"], spark)
    assert set(os.listdir(folder)) == before and spark.read.parquet(f"{tmp_folder}/keywords").count() > 0
