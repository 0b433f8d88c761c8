"""Benchmark passages against a plain search of all windows."""

import random
import re

from coursepulse.llm import decontamination as dc


def words(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def plain_hits(text, items):
    doc, hit, names = words(text), set(), set()
    for item, body in items:
        own = words(body)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(doc) - size + 1):
                if doc[j : j + size] == own[i : i + size]:
                    hit.update(range(j, j + size))
                    names.add(item)
    return len(hit), sorted(names)


def made_up():
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(["ab", "C-d", "É", "9", "x,", "the"]) + str(rng.randrange(4)) for _ in range(n))
    items = [("i1", text(25)), ("i2", text(10)), ("i3", text(4)), ("i3", text(12)), ("i4", ""), ("i5", None), (None, text(11))]
    docs = [None, "", "..."] + [text(rng.randint(0, 30)) + rng.choice(["", " ", "\n"]) + (rng.choice(items)[1] or "").upper() + " " + text(5) for _ in range(80)]
    return items, docs


def check(spark):
    items, texts = made_up()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "5 AS hits_")
    named = [(i or "", t) for i, t in items]
    for r in dc.find_passages(docs, benchmark).collect():
        assert (sum(b - a for a, b in r["hits"]), r["items"]) == plain_hits(texts[r.doc_id], named), texts[r.doc_id]
    cleaned = {r.doc_id: r.text for r in dc.remove_passages(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        n, _ = plain_hits(text, named)
        if not n:
            assert cleaned[i] == text
        elif len(words(text)) > n:
            assert len(words(cleaned[i])) >= len(words(text)) - n - 1
        else:
            assert i not in cleaned


def test_equal_to_searching_all_windows(spark):
    check(spark)


def test_large_benchmarks_are_scanned_in_slices(spark, monkeypatch):
    monkeypatch.setattr(dc, "SLICE_BYTES", 100)
    check(spark)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in dc.remove_passages(docs, none).collect()] == [(1, "a b")]
    assert dc.find_passages(docs.limit(0), none).count() == 0
