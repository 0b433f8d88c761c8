"""Source mixing: exponents, whole coverage and budgets."""

from collections import Counter

from pytest import approx

from coursepulse.llm.mixing import choose_exponent, entropy, mix_sources


def table(spark):
    rows = [(i, "w " * (i % 7), "big" if i % 10 else ("small" if i % 20 else None), i) for i in range(2000)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, epoch long")


def test_exponent_meets_its_target():
    sizes = [(1000.0, 1), (100.0, 5), (10.0, 2)]
    assert 100 ** (1 - choose_exponent(sizes, 4.0, None)) == approx(4.0)
    assert entropy(sizes, choose_exponent(sizes, 1e9, 0.9)) == approx(0.9)
    assert choose_exponent(sizes, 1.0, 0.9) == approx(1.0)
    assert choose_exponent([(5.0, 3)], 2.0, None) == 0.0


def test_every_document_is_kept_and_small_sources_repeat(spark):
    found = mix_sources(table(spark), max_repeats=3.0).collect()
    copies = Counter(r.doc_id for r in found)
    assert set(copies) == set(range(2000)) and max(copies.values()) <= 3
    assert {r.epoch for r in found} == set(range(2000))
    assert all(copies[i] == 1 for i in range(2000) if i % 10)
    small = [copies[i] for i in range(0, 2000, 10)]
    assert 2.4 < sum(small) / len(small) <= 3.0
    assert all(0 <= r.position < 1 for r in found)


def test_budget_and_empty_table(spark):
    docs = table(spark)
    words = lambda rows: sum(len((r.text or "").split()) + 1 for r in rows)
    assert words(mix_sources(docs, budget=2000).collect()) == approx(2000, rel=0.1)
    assert mix_sources(docs.limit(0)).count() == 0
