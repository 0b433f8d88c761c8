"""The cosine join against all pairs, and how many pairs it never computes."""

import math
import random

from coursepulse.operators.cosine import candidate_pairs, nearest_by_cosine, ordered_terms

SCHEMA = "id BIGINT, term STRING, weight DOUBLE"


def topics(courses, seed=1):
    """Vectors with a topic of their own, a few words of another, and words that most of them use."""
    rng = random.Random(seed)
    found = {}
    for i in range(courses):
        terms = [f"t{i % 12}-{rng.randrange(30)}" for _ in range(12)] + [f"t{rng.randrange(12)}-{rng.randrange(30)}" for _ in range(2)]
        found[i] = {t: rng.random() for t in terms} | {f"common-{rng.randrange(9)}": rng.random() / 8 for _ in range(6)}
    return found


def by_all_pairs(vectors, k):
    norms = {i: math.sqrt(sum(w * w for w in v.values())) for i, v in vectors.items()}
    expected = set()
    for i, v in vectors.items():
        scores = [(-round(sum(w * u.get(t, 0) for t, w in v.items()) / (norms[i] * norms[j]), 9), j) for j, u in vectors.items() if j != i and norms[i] * norms[j]]
        expected |= {(i, rank + 1, j, -s) for rank, (s, j) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])}
    return expected


def frame(spark, vectors):
    return spark.createDataFrame([(i, t, float(w)) for i, v in vectors.items() for t, w in v.items()], SCHEMA)


def test_equals_all_pairs_and_skips_most(spark):
    vectors = topics(150)
    df = frame(spark, vectors)
    assert {tuple(r) for r in nearest_by_cosine(df, 5).collect()} == by_all_pairs(vectors, 5)
    assert candidate_pairs(ordered_terms(df), 5).count() < 0.25 * 150 * 149


def test_ties_weightless_and_lonely_vectors(spark):
    same = {"a": 1.0, "b": 2.0}
    vectors = {i: same for i in range(9)} | {20: {"a": 0.0}, 21: {"z": 1.0}, 22: {"b": 1.0, "z": 1.0}, 23: {"y": 3.0}}
    assert {tuple(r) for r in nearest_by_cosine(frame(spark, vectors), 3).collect()} == by_all_pairs(vectors, 3)
    assert nearest_by_cosine(spark.createDataFrame([], SCHEMA), 3).count() == 0


def test_alike_vectors_hand_on_their_best_partners_only(spark):
    """Whatever all vectors share, the pairs that are kept grow with the vectors."""
    vectors = {i: {"a": 1.0, "b": 2.0, f"own-{i}": 1.0 + i % 3} for i in range(120)}
    assert candidate_pairs(ordered_terms(frame(spark, vectors)), 5).count() == 120 * 5
