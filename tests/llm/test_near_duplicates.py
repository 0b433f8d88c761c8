"""Near duplicates against a comparison of all pairs, with copies, edits and a large group."""

import random
from collections import Counter

import numpy as np
import pytest

from coursepulse.llm.near_duplicates import SMALL, _sets, chosen_paths, near_duplicate_classes, runs_needed, spanning_links


def windows(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes_by_all_pairs(rows, threshold):
    sets = [(d, windows(t)) for d, t in rows]
    root = {d: d for d, _ in rows}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and len(x & y) >= threshold * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: find(d) for d, _ in rows}


def links_by_all_pairs(rows, threshold):
    """For each document, its equal copies and the different sets similar to its own."""
    copies = Counter(frozenset(windows(t)) for _, t in rows)
    others = {x: sum(x != y and len(x & y) >= threshold * len(x | y) for y in copies) for x in copies if x}
    return {d: copies[x] - 1 + others[x] if x else 0 for d, x in ((d, frozenset(windows(t))) for d, t in rows)}


def edited(rng, words, share):
    return [f"x{rng.random()}" if rng.random() < share else w for w in words]


def test_equal_to_all_pairs(spark):
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    common = words(12)
    rows = [(None, None), (0, ""), (1, None), (2, "one two"), (3, "One  two")]
    rows = [(i + 10, " ".join(common + words(rng.randint(3, 120)))) for i in range(250)] + rows[1:]
    large = words(150)
    rows += [(1000 + i, " ".join(edited(rng, large, 0.01))) for i in range(120)]
    for i in range(60):
        base = words(100)
        rows += [(2000 + 3 * i + k, " ".join(edited(rng, base, rng.choice([0, 0.01, 0.04])))) for k in range(3)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS class_id", "2 AS set_id")
    found = {r.doc_id: r for r in near_duplicate_classes(docs).collect()}
    expected = classes_by_all_pairs(rows, 0.8)
    assert {d: r.class_id for d, r in found.items()} == expected
    links = links_by_all_pairs(rows, 0.8)
    assert all(found[d].n_links <= n for d, n in links.items())
    assert sum(r.n_links for r in found.values()) >= 0.995 * sum(links.values())


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text + " "), (3, None)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_classes(docs).collect())) == [(1, 1, 1), (2, 1, 1), (3, 3, 0)]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def large_group(spark):
    """(similar, found): which of 1,400 made-up edits of one text are similar, and the rows found for them."""
    rng = np.random.default_rng(8)
    edits = rng.random((1400, 300)) < 0.012
    edits[:, 0] = True  # no two texts are equal
    texts = [" ".join(f"x{i}.{k}" if e else f"w{k}" for k, e in enumerate(row)) for i, row in enumerate(edits)]
    whole = ~np.lib.stride_tricks.sliding_window_view(edits, 5, axis=1).any(2)
    both = whole.astype(np.float32) @ whole.T.astype(np.float32)
    similar = both >= 0.8 * (2 * whole.shape[1] - both)
    np.fill_diagonal(similar, False)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    return similar, sorted(near_duplicate_classes(docs).collect())


def test_a_chain_of_links_is_joined_to_its_first_member():
    linked = np.zeros((5, 5), bool)
    for a, b in ((0, 3), (3, 1), (1, 4)):
        linked[a, b] = linked[b, a] = True
    assert [sorted(x) for x in spanning_links(linked)] == [[1, 3, 4], [], [], [], []]


def test_a_large_group_keeps_its_classes(large_group):
    similar, found = large_group
    least = np.arange(len(similar))
    while True:
        lower = np.minimum(least, np.where(similar, least, len(least)).min(1))
        if (lower == least).all():
            break
        least = lower
    assert 1 < len(set(least.tolist())) < len(least)
    assert np.mean([r.class_id for r in found] == least) > 0.995


def test_a_large_group_counts_its_links(large_group):
    similar, found = large_group
    links = np.array([r.n_links for r in found])
    assert (links <= similar.sum(1)).all()
    assert links.sum() >= 0.998 * similar.sum()


def test_a_common_passage_makes_no_large_bucket_and_loses_no_copy(spark):
    """3,000 made-up texts, half of each a license that all share; every tenth has a near copy."""
    rng = random.Random(12)
    shared = " ".join(f"license{i}" for i in range(60))
    own = {i: [f"o{i}.{k}" for k in range(60)] for i in range(3000)}
    rows = [(i, f"{shared} {' '.join(words)}") for i, words in own.items()]
    rows += [(10_000 + i, f"{shared} {' '.join(edited(rng, own[i], 0.015))}") for i in range(0, 3000, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    buckets = chosen_paths(_sets(docs).dropDuplicates(["set_id"]), runs_needed(0.8, 0.999)).select("key", "size").distinct().collect()
    assert max(b.size for b in buckets) <= SMALL
    assert sum(b.size**2 for b in buckets) < 0.5 * len(rows) ** 2
    texts = {d: windows(t) for d, t in rows}
    near = {i + 10_000 for i in range(0, 3000, 10) if len(texts[i] & texts[i + 10_000]) >= 0.8 * len(texts[i] | texts[i + 10_000])}
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    caught = {d for d, c in found.items() if c != d}
    assert len(near) > 200 and caught <= near and len(caught) >= 0.99 * len(near)
