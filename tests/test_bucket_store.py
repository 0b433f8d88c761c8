"""Merges that read and rewrite only the buckets of a batch, and survive a crash at any step."""

import os

import pytest
from pyspark.sql import functions as F

from coursepulse.operators.merge import KeyedTable, append_new_keys
from coursepulse.operators.progress import ProgressTracker
from coursepulse.operators.versions import BucketStore, Change, VersionedFolders

PEOPLE = "id BIGINT, name STRING"


def files(folder):
    """Every data file below a folder with the time of its last change."""
    found = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_small_batch_leaves_other_buckets_unread_and_untouched(spark, tmp_folder):
    table = KeyedTable(spark, f"{tmp_folder}/t", ["id"], PEOPLE, buckets=16)
    table.merge(spark.range(400).selectExpr("id", "cast(id as string) AS name"))
    before, parts = files(tmp_folder), table.store.index()["folders"]["rows"]
    bucket = table.store.placed(spark.createDataFrame([(7, "")], PEOPLE), table.store.index()).first().bucket
    # Files of all other buckets are made unreadable: a merge that opens one fails.
    for other, folders in parts.items():
        if other != str(bucket):
            for path in files(f"{tmp_folder}/t/{folders[0]}"):
                os.rename(path, path + ".away")
    table.merge(spark.createDataFrame([(7, "seven")], PEOPLE))
    for d, _, names in os.walk(tmp_folder):
        for name in names:
            if name.endswith(".away"):
                os.rename(os.path.join(d, name), os.path.join(d, name[: -len(".away")]))
    after = files(tmp_folder)
    assert all(after[f] == t for f, t in before.items())
    assert {f.split("bucket=")[1].split("/")[0] for f in set(after) - set(before)} == {str(bucket)}
    assert rows(table.current()) == sorted([(i, "seven" if i == 7 else str(i)) for i in range(400)], key=str)


@pytest.mark.parametrize("step", [(Change, "_write"), (Change, "commit"), (VersionedFolders, "commit")])
def test_a_crash_at_any_step_keeps_the_last_version(spark, tmp_folder, monkeypatch, step):
    table = KeyedTable(spark, f"{tmp_folder}/t", ["id"], PEOPLE, buckets=4)
    table.merge(spark.createDataFrame([(1, "a"), (2, None), (None, "n")], PEOPLE))
    batch = spark.createDataFrame([(2, "b"), (3, "c"), (None, "m")], PEOPLE)
    owner, name = step
    whole = getattr(owner, name)

    def die_afterwards(self, *args):
        if owner is Change:
            whole(self, *args) if name == "_write" else None
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(owner, name, die_afterwards)
        with pytest.raises(OSError):
            table.merge(batch)
    assert rows(table.current()) == rows(spark.createDataFrame([(1, "a"), (2, None), (None, "n")], PEOPLE))
    table.merge(batch)
    table.merge(batch)
    assert rows(table.current()) == rows(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "m")], PEOPLE))
    assert len(table.store.versions.committed()) == 2


def test_a_store_keeps_its_number_of_buckets(spark, tmp_folder):
    KeyedTable(spark, f"{tmp_folder}/t", ["id"], PEOPLE, buckets=4).merge(spark.range(50).selectExpr("id", "'a' AS name"))
    again = KeyedTable(spark, f"{tmp_folder}/t", ["id"], PEOPLE, buckets=9)
    again.merge(spark.range(60).selectExpr("id", "'b' AS name"))
    assert again.current().where("name = 'b'").count() == again.current().count() == 60


def test_new_keys_are_compared_with_their_own_buckets(spark, tmp_folder):
    lines = "file STRING, line BIGINT, text STRING"
    target = f"{tmp_folder}/lines"
    append_new_keys(spark, spark.createDataFrame([(f"f{i}", 1, "a") for i in range(40)], lines), target, ["file", "line"], ["file"])
    before = files(target)
    batch = spark.createDataFrame([("f3", 1, "again"), ("f3", 2, "b"), ("f3", 2, "b")], lines)
    for _ in range(2):
        append_new_keys(spark, batch, target, ["file", "line"], ["file"])
    stored = spark.read.parquet(target)
    assert stored.count() == 41 and stored.where("file = 'f3'").agg(F.max("text")).first()[0] == "b"
    assert before.items() <= files(target).items()


def test_progress_of_one_learner_touches_one_bucket(spark, tmp_folder):
    chapters = spark.createDataFrame([(c, c % 3, 1, 60, "t") for c in range(12)], "chapter_id BIGINT, course_id BIGINT, position INT, duration_seconds INT, chapter_title STRING")
    tracker = ProgressTracker(spark, f"{tmp_folder}/p", chapters, buckets=8)
    tracker.apply(spark.range(100).selectExpr("id AS user_id", "id % 12 AS chapter_id"), 0)
    before = tracker.store.index()["folders"]
    tracker.apply(spark.createDataFrame([(5, 5), (5, 8), (5, None)], "user_id BIGINT, chapter_id BIGINT"), 1)
    after = tracker.store.index()["folders"]
    assert {name: sum(before[name][b] != after[name][b] for b in after[name]) for name in after} == {"pairs": 1, "seen": 1, "standing": 1}
    assert rows(tracker.course_totals()) == rows(tracker.progress().groupBy("course_id").agg(F.sum("score")))
    assert isinstance(tracker.store, BucketStore) and tracker.progress().where("user_id = 5").first().seen == 2
