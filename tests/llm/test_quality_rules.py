"""Quality rules against counts in plain Python, and outliers in made-up groups."""

import random
import re
from collections import Counter

from coursepulse.llm.quality_rules import judge_quality, text_statistics

SCHEMA = "doc_id long, text string, lang string, source string"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark):
    rng = random.Random(2)
    parts = ["a", "b", "é", "##", "\n", " ", "\t", "  ", "a b c", "a b c\n", "<x>", "\x0b", "😀"]
    texts = [None, "", " \n ", "a", "a a", "a a a a", "x " * 5000] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    found = text_statistics(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    for r in found:
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == plain_counts(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(n)) + "."
    rows = [(i, prose(rng.randint(60, 900)), rng.choice(["en", None]), "s0" if i % 3 else "s1") for i in range(900)]
    rows += [(1000 + i, " $$$ ".join(prose(60).split()), "en", "s0") for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS kept", "'x' AS n_words")
    found = judge_quality(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.kept} == {1000 + i for i in range(60)}


def test_empty_and_tiny_tables(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.kept for r in judge_quality(spark.createDataFrame([(1, "w " * 9, None, None)] * 2, SCHEMA)).collect()] == [False, False]
