"""A CSV file read by many tasks has the rows that one task would read."""

import random

import pytest

from coursepulse.sources.split_csv import read_split_csv

SCHEMA = "level STRING, host STRING, message STRING"
# Messages made up for the test: quotes, separators, escapes and line breaks inside fields.
PARTS = ["at frame", ",", "\n", "\n\n", "é", " ", "ERROR,x\nhost"]
ESCAPED = {"\\": [r"\"", r"C:\\", r"\"quoted\""], '"': ['""quoted""', '\n""\n', "C:\\"]}


@pytest.fixture()
def small_blocks(spark):
    changed = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _rows(df):
    return sorted(map(repr, df.collect()))


def _write(path, text):
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(text)


@pytest.mark.parametrize("end, escape", [("\n", "\\"), ("\r\n", "\\"), ("\n", '"')])
def test_equals_the_reader_of_whole_files(spark, tmp_folder, small_blocks, end, escape):
    rng, parts = random.Random(4), PARTS + ESCAPED[escape]
    for k in range(3):
        lines = ["level,host,message"]
        for i in range(300):
            size = 400 if i % 90 == 50 else rng.choice([0, 1, 3, 9])
            message = "".join(rng.choice(parts) for _ in range(size))
            lines.append(rng.choice([f'INFO,h{i},"x{message}"', f"WARN,,plain {i}", f'"ERROR","h{i}","{i}"', "short"]))
        _write(f"{tmp_folder}/log-{k}.csv", end.join(lines) + end * (k != 1))
    split = read_split_csv(spark, f"{tmp_folder}/log-*.csv", SCHEMA, escape)
    whole = spark.read.options(header=True, multiLine=True, escape=escape).schema(SCHEMA).csv(f"{tmp_folder}/log-*.csv")
    assert split.rdd.getNumPartitions() > 20
    assert _rows(split) == _rows(whole)


def test_a_field_longer_than_several_blocks(spark, tmp_folder, small_blocks):
    trace = "\n".join(f"at frame {i}" for i in range(500))
    _write(f"{tmp_folder}/log.csv", f'level,host,message\nINFO,a,b\nERROR,h,"{trace}"\nINFO,c,d\n')
    found = sorted(tuple(r) for r in read_split_csv(spark, f"{tmp_folder}/log.csv", SCHEMA).collect())
    assert found == [("ERROR", "h", trace), ("INFO", "a", "b"), ("INFO", "c", "d")]


def test_headers_and_empty_files(spark, tmp_folder):
    _write(f"{tmp_folder}/empty.csv", "")
    _write(f"{tmp_folder}/header.csv", "level,host,message\n")
    assert read_split_csv(spark, f"{tmp_folder}/*.csv", SCHEMA).count() == 0
    _write(f"{tmp_folder}/swapped.csv", "host,level,message\na,b,c\n")
    with pytest.raises(Exception, match="header"):
        read_split_csv(spark, f"{tmp_folder}/*.csv", SCHEMA).collect()
