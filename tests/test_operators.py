"""Operators against brute-force versions on small inputs built here."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from coursepulse.functions.time import MICROS_PER_MINUTE
from coursepulse.operators import components
from coursepulse.operators.components import connected_components
from coursepulse.operators.intervals import events_in_intervals
from coursepulse.operators.minhash import minhash_signatures, similar_pairs
from coursepulse.operators.sessions import sessionize
from coursepulse.operators.skew import heavy_hitters, key_skew_profile, salted_count
from coursepulse.operators.topk import top_k_per_group
from coursepulse.session import materialize

T0 = dt.datetime(2017, 3, 1, 10, 0, 0)


def _views(seed=1, users=5, n=300):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        u = rng.choice(range(users))
        t = T0 + dt.timedelta(minutes=rng.choice([0, 5, 29, 30, 31, 45, 60, 120, 600]) * rng.randint(0, 6))
        rows.append((u, rng.choice([1, 2, 3, None]), t))
    # odd rows: exact 30-minute gap, equal times, a lone view
    rows += [(9, 1, T0), (9, 2, T0 + dt.timedelta(minutes=30)), (9, 3, T0 + dt.timedelta(minutes=60, microseconds=1)),
             (8, 1, T0), (8, 1, T0), (7, None, T0)]
    return rows


def _brute_sessions(rows, gap):
    out = []
    by_user = {}
    for u, c, t in rows:
        by_user.setdefault(u, []).append((t, c))
    for u, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        cur = [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] > gap:
                out.append((u, cur[0][0], cur[-1][0], len(cur), len({c for _, c in cur if c is not None})))
                cur = [e]
            else:
                cur.append(e)
        out.append((u, cur[0][0], cur[-1][0], len(cur), len({c for _, c in cur if c is not None})))
    return sorted(out)


def test_sessionize_matches_sequential_definition(spark):
    rows = _views()
    df = spark.createDataFrame(rows, "user_id BIGINT, chapter_id BIGINT, viewed_at TIMESTAMP")
    got = sorted(tuple(r) for r in sessionize(df, "user_id", "viewed_at", 30 * MICROS_PER_MINUTE, item="chapter_id").collect())
    assert got == _brute_sessions(rows, dt.timedelta(minutes=30))


def test_interval_join_matches_pairwise_check(spark):
    rng = random.Random(4)
    visits = []
    for v in range(40):
        start = T0 + dt.timedelta(minutes=rng.randint(0, 600))
        visits.append((v, rng.randint(1, 3), start, start + dt.timedelta(minutes=rng.choice([0, 10, 59, 61, 200]))))
    views = [(rng.randint(1, 3), T0 + dt.timedelta(minutes=rng.randint(0, 900))) for _ in range(200)]
    views.append((1, visits[0][2]))
    iv = spark.createDataFrame(visits, "visit_id BIGINT, user_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP")
    ev = spark.createDataFrame([(u, t, i) for i, (u, t) in enumerate(views)], "user_id BIGINT, viewed_at TIMESTAMP, view_no INT")
    got = sorted((r.visit_id, r.view_no) for r in events_in_intervals(ev, iv, "user_id", "viewed_at", "started_at", "ended_at").collect())
    want = sorted((v[0], i) for v in visits for i, (u, t) in enumerate(views) if u == v[1] and v[2] <= t <= v[3])
    assert got == want


def test_similar_pairs_are_exact_and_complete(spark):
    rng = random.Random(7)
    base = [f"g{i}" for i in range(60)]
    sets = {1: set(base[:40]), 2: set(base[:40]) | {"x1"}, 3: set(base[:32]) | {"y1", "y2"}, 4: set(base[30:60]),
            5: {"solo"}, 6: set(rng.sample(base, 20))}
    rows = [(k, e) for k, s in sets.items() for e in s] + [(1, "g0")]
    df = spark.createDataFrame(rows, "chapter_id BIGINT, gram STRING")
    got = {(r.a, r.b): r.jaccard for r in similar_pairs(df, "chapter_id", "gram", 0.8).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = j
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_signatures_shuffle_elements_not_hashes(spark):
    members = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a")], "chapter_id BIGINT, gram STRING")
    signatures = minhash_signatures(members, "chapter_id", "gram", 8)
    plan = signatures._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
    assert signatures.count() == 16


def test_finished_stars_take_no_further_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "materialize", lambda df, label: written.append(label) or materialize(df, label))
    edges = spark.createDataFrame([(1, 2), (3, 1), (1, 3), (5, 6), (4, 4)], "src long, dst long")
    found = connected_components(spark.range(1, 8), edges)
    assert {r.id: r.component for r in found.collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7}
    assert len(written) == 1


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (5, 6), (7, 7), (9, 8), (10, 11), (11, 12), (12, 10)]
    nodes = list(range(1, 14))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    nd = spark.createDataFrame([(n,) for n in nodes], "id BIGINT")
    ed = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    got = {r.id: r.component for r in connected_components(nd, ed).collect()}
    assert got == want


@pytest.mark.parametrize("salts", [1, 6, 64])
def test_salted_count_equals_plain_count(spark, salts):
    rows = [("WARN",)] * 9990 + [("ERROR",)] * 10 + [(None,)] * 3
    df = spark.createDataFrame(rows, "level STRING").repartition(7)
    got = {r[0]: r[1] for r in salted_count(df, "level", salts).collect()}
    assert got == {"WARN": 9990, "ERROR": 10, None: 3}


def test_salted_count_rejects_zero_salts(spark):
    df = spark.createDataFrame([("a",)], "level STRING")
    with pytest.raises(ValueError):
        salted_count(df, "level", 0)


def test_skew_profile_shares_and_order(spark):
    rows = [("WARN",)] * 9990 + [("ERROR",)] * 10
    got = [tuple(r) for r in key_skew_profile(spark.createDataFrame(rows, "level STRING"), "level").collect()]
    assert got == [("WARN", 9990, 0.999), ("ERROR", 10, 0.001)]


def test_heavy_hitters_report_only_hot_keys(spark):
    rows = [(1,)] * 500 + [(2,)] * 30 + [(k,) for k in range(100, 1100)] + [(None,)] * 600
    df = spark.createDataFrame(rows, "chapter_id BIGINT").repartition(5)
    got = {r[0]: r[1] for r in heavy_hitters(df, "chapter_id", 0.01).collect()}
    assert got == {1: 500, 2: 30}


def test_top_k_per_group_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "w", 5)], "g STRING, w STRING, n INT")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.desc("n"), "w"], 2).select("g", "rank", "w").collect())
    assert got == [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "w")]
