import numpy as np
from pyspark.sql import functions as F

from coursepulse.llm import hard_negatives
from coursepulse.llm.hard_negatives import mine_hard_negatives, pairs_above

SCHEMA = "vec_id long, label int, embedding array<float>, id string"


def by_brute_force(rows, every):
    """The expected result, from all pairs."""
    rows = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v, _ in rows
            if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for a, (label, vector) in rows.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in rows.items() if i != a)
        for positive, p in [(s, i) for s, i in scores if rows[i][0] == label][:5]:
            fits = [(s, i) for s, i in scores if rows[i][0] != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            found |= {(a, p, rank + 1, i, -positive, -s) for rank, (s, i) in enumerate(fits[:3])}
    return found


def vectors(n, seed=1, size=12):
    rng = np.random.default_rng(seed)
    return [(i, int(rng.integers(4)), (v / np.linalg.norm(v)).tolist(), "x") for i, v in enumerate(rng.normal(size=(n, size)))]


def mined(spark, rows, every):
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def test_equals_all_pairs_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "ROWS", 150)
    monkeypatch.setattr(hard_negatives, "CELLS", 3000)
    rows = vectors(600)
    assert mined(spark, rows, 5) == by_brute_force(rows, 5)


def test_equal_vectors_odd_rows_and_few_rows(spark):
    same = [0.5, -0.25, 0.125]
    rows = vectors(60, seed=2, size=3) + [(100 + i, i % 3, same, "x") for i in range(200)]
    odd = [(400, None, same, "x"), (405, 1, None, "x"), (410, 1, [None, 1.0, 0.0], "x"), (415, 1, [float("nan"), 1.0, 0.0], "x"),
           (420, 1, [float("-inf"), 0.0, 0.0], "x"), (425, 2, [0.0, 0.0, 0.0], "x"), (430, 2, [], "x"), (435, 1, [300.0, 0.0, 4000.0], "x"), (None, 1, same, "x")]
    assert mined(spark, rows + odd, 5) == by_brute_force(rows + odd, 5)
    assert mined(spark, rows + rows[:30], 5) == by_brute_force(rows, 5)
    for few in ([], rows[:1], rows[:3]):
        assert mined(spark, few, 1) == by_brute_force(few, 1)


def test_threshold_join_leaves_out_dimensions_but_no_pair():
    rng = np.random.default_rng(3)
    queries, rows = (np.floor(256 * rng.normal(size=(n, 16)) * np.linspace(0.02, 1, 16)) for n in (30, 400))
    scores = queries @ rows.T
    for least in (np.quantile(scores, 0.95, axis=1), np.full(30, -1e9), np.full(30, 1e9)):
        q, r, score = pairs_above(queries, rows, least)
        assert set(zip(q, r, score)) == {(i, j, scores[i, j]) for i, j in zip(*np.nonzero(scores >= least[:, None]))}
