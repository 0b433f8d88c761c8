"""Misspelt subtitle words, compared with a test of every pair of words."""

from collections import Counter

from coursepulse.plans.spelling import misspellings


def neighbours(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_equals_a_comparison_of_all_pairs(spark):
    texts = ["Chapter letter better"] * 30 + ["chaptre chapte chapterr chäpter", "Lettr letters", "bettter xetter", "aaaa aaa", "", None, "12 [music]"]
    texts += ["aaaaa"] * 10 + ["spark"] * 9 + ["sparks", "chapterr"] + ["bettér"] * 3
    lines = [(i % 3, i, t) for i, t in enumerate(texts)]
    counts, chapters = Counter(), {}
    for chapter, _, text in lines:
        for word in "".join(c if c.isalpha() else " " for c in (text or "").lower()).split():
            if len(word) >= 4:
                counts[word] += 1
                chapters.setdefault(word, set()).add(chapter)
    expected = set()
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if neighbours(word, other))
        if near and -near[0][0] >= 10 * n:
            expected.add((word, n, near[0][1], -near[0][0], len(chapters[word])))
    found = misspellings(spark.createDataFrame(lines + lines[:5], "chapter_id long, line_no long, text string"))
    assert {tuple(r) for r in found.collect()} == expected
    assert len(expected) > 6


def test_no_lines(spark):
    assert misspellings(spark.createDataFrame([], "chapter_id long, line_no long, text string")).isEmpty()
