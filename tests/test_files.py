"""File readers and writers, keyed merges and the export ingest, on files written here."""

import os

import pytest

from coursepulse.operators.merge import KeyedTable


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


# Export lines made up for the test, covering the malformed shapes the parser must reject.
EXPORT_LINES = [
    ("\ufeff1,10", (1, 10)),
    (" 2 ,\t20\r", (2, 20)),
    ("3,30,extra", (3, 30)),
    ("+4,-40", (4, -40)),
    ("userId,chapterId", None),
    ("", None),
    ("5", None),
    ("6,", None),
    ('"7",70', None),
    ("8.0,80", None),
    ("9223372036854775807,1", (9223372036854775807, 1)),
    ("9223372036854775808,1", None),
    ("1,2", (1, 2)),
]


def test_keyed_table_upsert(spark, tmp_folder):
    schema = "user_id BIGINT, name STRING"
    table = KeyedTable(spark, f"{tmp_folder}/dim", ["user_id"], schema)
    assert table.current().count() == 0
    table.merge(spark.createDataFrame([(1, "a"), (2, "b")], schema))
    table.merge(spark.createDataFrame([(2, "B"), (3, "c"), (3, "c")], schema))
    table.merge(spark.createDataFrame([(2, "B"), (3, "c")], schema))
    assert sorted(tuple(r) for r in table.current().collect()) == [(1, "a"), (2, "B"), (3, "c")]
    assert [version for version, _ in table.store.versions.committed()] == [1, 2]
    assert sum(os.path.isdir(f"{tmp_folder}/dim/{name}") for name in os.listdir(f"{tmp_folder}/dim")) == 2
