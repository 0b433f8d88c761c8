"""Repeated passages against a plain search of all 400-byte strings."""

import random
from collections import Counter

import numpy as np

from coursepulse.llm import repeated_passages as rp


def by_all_strings(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    kept = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept.append(bytes(b for b, g in zip(d, gone) if not g))
    return kept


def made_up_texts(seed):
    """Texts joined from shared passages, some edited by a letter, some just short of or over the length."""
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared = [prose(n) for n in (150, 340, 399, 400, 401, 430, 700, 1500)] + ["ab" * 350, "x" * 900]
    texts = [None, "", "short", "short"]
    for _ in range(40):
        parts = [rng.choice(shared) if rng.random() < 0.5 else prose(rng.randint(0, 500)) for _ in range(rng.randint(1, 5))]
        text = "".join(parts)
        if text and rng.random() < 0.3:
            at = rng.randrange(len(text))
            text = text[:at] + "Z" + text[at + 1 :]
        texts += [text] * (3 if rng.random() < 0.1 else 1)
    return texts


def test_equal_to_comparing_all_strings(spark):
    texts = made_up_texts(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: rp.without_spans(r.text, r.spans) for r in rp.find_repeats(docs.repartition(3)).collect()}
    assert [found[i] for i in range(len(texts))] == by_all_strings(texts)


def test_long_texts_are_read_in_pieces(monkeypatch):
    texts = made_up_texts(2)
    whole = {(o, b + i): h for r in rp.runs_of(texts) for run, i, h in zip(*r.strings(np.arange(len(r.size)))) for o, b in [(r.owner[run], r.begin[run])]}
    monkeypatch.setattr(rp, "SEGMENT", 700)
    pieces = {(o, b + i): h for r in rp.runs_of(texts) for run, i, h in zip(*r.strings(np.arange(len(r.size)))) for o, b in [(r.owner[run], r.begin[run])]}
    assert whole == pieces
    assert len(whole) == sum(max(0, len((t or "").encode()) - 399) for t in texts)


def test_empty_table(spark):
    assert rp.find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
