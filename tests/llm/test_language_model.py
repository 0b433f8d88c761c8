"""Language-model scores: exact word counts, normalised probabilities, held-out gain."""

import math
import random
import zlib
from collections import Counter

import pytest

from coursepulse.llm import language_model as lm


def texts(n):
    """Made-up sentences in which each word mostly decides the next."""
    rng, rows = random.Random(5), []
    for i in range(n):
        word, words = rng.randrange(20), []
        for _ in range(rng.randint(0, 60)):
            words.append(f"W{word}" if word else "ünïque" + str(rng.randrange(10**6)))
            word = (word * 7 + 3) % 20 if rng.random() < 0.8 else rng.randrange(20)
        rows.append((i, " ".join(words)))
    return rows


def test_base_scores_equal_a_plain_count(spark):
    rows = texts(120) + [(500, None), (501, ""), (501, "")]
    held = lambda d: zlib.crc32(str(d).encode()) % 5 == 1
    split = lambda t: [*"".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split(), None]
    counts = Counter(w for d, t in rows if not held(d) for w in split(t))
    n, v = sum(counts.values()), len(counts)
    found = lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    expected = {d: (held(d), split(t)) for d, t in rows}
    for r in found:
        out, words = expected[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (out, len(words), n)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words), abs_tol=1e-9)
    held_rows = [r for r in found if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in held_rows) > 0.9 * sum(r.base_score for r in held_rows)


def plain_model(rows):
    """(words, states, probability of a word after a state), from plain counts of all n-grams."""
    split = lambda t: [*t.lower().split(), None]
    texts = [split(t) for d, t in rows if not lm.held_out(d)]
    counts = Counter(tuple(t[i : i + k]) for t in texts for k in (1, 2, 3) for i in range(len(t) - k + 1))
    words = [g[0] for g in counts if len(g) == 1]
    size = sum(map(len, texts)) + 0.5 * (len(words) + 1)

    def chance(word, state):
        if not state:
            return (counts[word,] + 0.5) / size
        return (counts[*state, word] + lm.STRENGTH * chance(word, state[1:])) / (counts[state] + lm.STRENGTH)

    return words, [g for g in counts if len(g) < 3 and g[-1] is not None], chance


@pytest.mark.parametrize("blocks, part", [(1, lm.PART), (7, 500)])
def test_scores_equal_a_plain_model_that_sums_to_one(spark, monkeypatch, blocks, part):
    """However many blocks hold the texts and parts merge their n-grams."""
    monkeypatch.setattr(lm, "PART", part)
    rows = [(d, t.replace("ü", "u")) for d, t in texts(200)] + [(900, "w1 w8 " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(blocks)
    words, states, chance = plain_model(rows)
    assert len(states) > 50
    for state in states[::7]:
        assert math.isclose(sum(chance(w, state) for w in [*words, "never seen"]), 1, abs_tol=1e-6)
    found = {r.doc_id: r.score for r in lm.score_documents(docs).collect()}
    for d, t in rows:
        read = [*t.lower().split(), None]
        expected = sum(math.log10(chance(w, tuple(read[max(0, i - 2) : i]))) for i, w in enumerate(read))
        assert math.isclose(found[d], expected, abs_tol=1e-6)


def test_empty_table(spark):
    assert lm.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
