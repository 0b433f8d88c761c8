"""Near-duplicate documents: a chosen-path join on sets of 5-word windows.

All sets start in one bucket.  A bucket that isn't small is split by one or two tokens sampled from its
members by min-wise hashing, which similar sets share with a probability equal to their
Jaccard similarity; a set goes into a new bucket for each token.  As there are more tokens than are lost at
the threshold, a similar pair stays together somewhere however deep the splits go, while sets that only have a common
passage part ways.  Small buckets are compared by brute force, and so are those whose members are alike, which no
split would make much smaller.  Runs repeat with other tokens until the target recall is met.

Documents with equal sets are represented by one of them from the start.  Members of a
bucket that look alike on their tokens are compared on their whole sets, inside the
bucket: each pair of blocks reports a count of links for each member and one member
of each group with all others, so no list of all pairs is ever written.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.corpus import map_rows, read_corpus_table
from coursepulse.llm.hashing import mix, window_hashes, word_hashes
from coursepulse.operators.components import connected_components
from coursepulse.operators.topk import top_k_per_group
from coursepulse.session import materialize

WINDOW = 5
TOKENS = 64
#: Largest bucket that is not split further.
SMALL = 256
#: Mean similarity from which the members of a large bucket count as alike, and how many of them are looked at for it.
ALIKE, PROBES = 0.7, 32
#: Longest path, and how many splits are made before buckets are counted again.
DEEPEST, SPLITS = 16, 2
#: Members of a block, on average; larger buckets are compared block against block.
BLOCK = 512
_FACTORS = np.random.default_rng(5).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def window_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's 5-word windows; a shorter text is one window."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(WINDOW, len(words)))) if len(words) else words


def sampled_tokens(members: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` hash functions, the least value over the set."""
    least = np.full(TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(members), 4096):
        hashed = (members[start : start + 4096, None] * _FACTORS) >> np.uint64(32)
        least = np.minimum(least, hashed.min(0).astype(np.uint32))
    return least


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has shared a bucket at any depth with the wanted probability.

    One run loses the pair with the least chance q for which q = (l + l * l) / 2, where l = 1 - threshold * (1 - q)
    is the chance that a token or what follows it is lost.
    """
    lost = 0.0
    for _ in range(1000):
        each = 1 - threshold * (1 - lost)
        lost = (each + each * each) / 2
    return math.ceil(math.log(1 - recall) / math.log(lost))


def split_further(keys: np.ndarray, used: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, used): the buckets below ``keys`` that sets with these sampled tokens go into.

    Which tokens split a bucket follows from its key: one, or for every other bucket two.
    ``used`` marks those on the path, which are not taken again.
    """
    found, here = [], np.arange(len(keys))
    for turn in range(2):
        place = mix(keys[here] + np.uint64(turn + 1)) % np.uint64(TOKENS)
        while (taken := (used[here] >> place & np.uint64(1)) > 0).any():
            place = np.where(taken, (place + np.uint64(1)) % np.uint64(TOKENS), place)
        used = used.copy()
        used[here] |= np.uint64(1) << place
        found.append((here, mix(mix(keys[here] + place) + tokens[here, place.astype(int)]), used[here]))
        here = here[mix(keys[here]) & np.uint64(1) == 1]
    return tuple(np.concatenate(x) for x in zip(*found))


def set_id(members: np.ndarray) -> int | None:
    """Equal for equal sets, null for the empty one."""
    return int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(), "big", signed=True) if len(members) else None


def _sets(docs: DataFrame) -> DataFrame:
    def scan(rows: dict) -> dict:
        sets = [window_set(t) for t in rows["text"]]
        tokens = [sampled_tokens(s).tobytes() if len(s) else None for s in sets]
        return {"doc_id": rows["doc_id"], "set_id": [set_id(s) for s in sets], "tokens": tokens}

    return map_rows(docs.select("doc_id", "text"), scan, "doc_id bigint, set_id bigint, tokens binary")


def _tokens(column: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, TOKENS)


def _first_met(leaves: list[list[int]], key: int) -> np.ndarray:
    """Whether two members of bucket ``key`` share no small bucket with a lesser key, as a matrix."""
    owner = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
    names = np.concatenate([np.array(x, np.int64) for x in leaves])
    before = names < key
    found, place = np.unique(names[before], return_inverse=True)
    holds = np.zeros((len(leaves), len(found)), np.float32)
    holds[owner[before], place] = 1
    met = holds @ holds.T == 0
    np.fill_diagonal(met, False)
    return met


def common_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """The number of values that each two of the sets share, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column, kept = np.cumsum(shared) - 1, shared[place]
    owner, column = owner[kept], column[place[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(shared.sum()), 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        total += (holds @ holds.T).astype(np.int64)
    return total


def spanning_links(linked: np.ndarray) -> list[list[int]]:
    """For each member of a symmetric matrix of links, all others of its component if it is the first of them, else none."""
    found, unseen = [[] for _ in linked], np.ones(len(linked), bool)
    for start in range(len(linked)):
        waiting = [start] if unseen[start] else []
        unseen[start] = False
        while waiting:
            near = np.flatnonzero(linked[waiting.pop()] & unseen).tolist()
            unseen[near] = False
            found[start] += near
            waiting += near
    return found


def _facing(members: list[dict], low: int, high: int) -> np.ndarray:
    """Whether two members are to be compared where blocks ``low`` and ``high`` meet, as a matrix."""
    block = np.array([m["block"] for m in members])
    return block[:, None] != block if low != high else ~np.eye(len(members), dtype=bool)


def _alike(large: DataFrame, sets: DataFrame) -> DataFrame:
    """The keys of buckets whose members are alike, judged by a few of them; this decides on the work, not on the result."""
    def judge(rows: dict) -> dict:
        kept = []
        for key, members in zip(rows["key"], rows["members"]):
            tokens = _tokens(members)
            same = np.mean(tokens[:, None] == tokens, axis=2)
            if (same.sum() - len(tokens)) >= ALIKE * len(tokens) * (len(tokens) - 1):
                kept.append(key)
        return {"key": kept}

    probes = top_k_per_group(large.select("key", "set_id"), ["key"], [F.xxhash64("set_id"), "set_id"], PROBES)
    return map_rows(probes.join(sets.select("set_id", "tokens"), "set_id").groupBy("key").agg(F.collect_list("tokens").alias("members")), judge, "key bigint")


def chosen_paths(sets: DataFrame, runs: int) -> DataFrame:
    """(set_id, key, size): the buckets in which each set of ``sets`` (set_id, tokens) is to be compared with others."""
    def descend(rows: dict) -> dict:
        paths = [np.array([(run + 1, 0) for run in range(runs)] if p is None else [(x["key"], x["used"]) for x in p], np.int64) for p in rows["paths"]]
        owner = np.repeat(np.arange(len(paths)), [len(p) for p in paths])
        flat = np.concatenate([*paths, np.zeros((0, 2), np.int64)])
        tokens, key, used = _tokens(rows["tokens"]), flat[:, 0].copy().view(np.uint64), flat[:, 1].copy().view(np.uint64)
        for _ in range(SPLITS):
            row, key, used = split_further(key, used, tokens[owner])
            owner = owner[row]
        return {"set_id": np.array(rows["set_id"], np.int64)[owner], "key": key.view(np.int64), "used": used.view(np.int64)}

    path = "array<struct<key:bigint,used:bigint>>"
    waiting, leaves = sets.select("set_id", "tokens", F.lit(None).cast(path).alias("paths")), []
    for depth in range(SPLITS, DEEPEST + 1, SPLITS):
        steps = materialize(map_rows(waiting, descend, "set_id bigint, key bigint, used bigint"), "paths")
        sizes = steps.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        buckets = materialize(steps.join(sizes, "key"), "buckets")
        small = F.lit(depth == DEEPEST) | (F.col("size") <= SMALL)
        leaves.append(buckets.where(small).select("set_id", "key", "size"))
        large = buckets.where(~small)
        if large.isEmpty():
            break
        alike = materialize(_alike(large, sets), "alike-buckets")
        leaves.append(large.join(alike, "key", "left_semi").select("set_id", "key", "size"))
        large = large.join(alike, "key", "left_anti")
        waiting = large.groupBy("set_id").agg(F.collect_list(F.struct("key", "used")).alias("paths")).join(sets.select("set_id", "tokens"), "set_id")
    return reduce(DataFrame.unionByName, leaves)


def _candidates(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """(key, low, high, block, set_id, leaves): sets that look like another one on their tokens.

    They are listed for each bucket ``key`` and each two of its blocks, ``low`` and ``high``,
    where they are to be compared; ``leaves`` has the keys of all buckets that the set is compared in.
    """
    runs = runs_needed(threshold, recall)
    least = (threshold - 4 * math.sqrt(threshold * (1 - threshold) / TOKENS)) * TOKENS

    leaves = materialize(chosen_paths(sets, runs).groupBy("set_id").agg(F.collect_list(F.struct("key", "size")).alias("leaves")), "leaves")

    def compare(rows: dict) -> dict:
        found = {c: [] for c in ("key", "low", "high", "block", "set_id", "leaves")}
        for key, low, high, members in zip(*(rows[c] for c in ("key", "low", "high", "members"))):
            tokens, close = _tokens([m["tokens"] for m in members]), np.zeros((len(members), len(members)), np.uint8)
            for token in tokens.T:
                close += token[:, None] == token
            close = (close >= least) & _facing(members, low, high)
            if close.any():
                for i in np.flatnonzero((close & _first_met([m["leaves"] for m in members], key)).any(1)):
                    for c, value in {"key": key, "low": low, "high": high, **members[i]}.items():
                        if c in found:
                            found[c].append(value)
        return found

    blocks = F.ceil(F.col("leaf.size") / BLOCK).cast("int")
    placed = leaves.join(sets.select("set_id", "tokens"), "set_id").select(
        "set_id", "tokens", F.col("leaves.key").alias("leaves"), F.explode("leaves").alias("leaf")
    ).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    facing = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).groupBy(
        F.col("leaf.key").alias("key"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    members = facing.agg(F.collect_list(F.struct("set_id", "tokens", "leaves", "block")).alias("members")).where(F.size("members") > 1)
    return map_rows(members, compare, "key bigint, low int, high int, block int, set_id bigint, leaves array<bigint>")


def _window_sets(wanted: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """(set_id, hashes): the whole sets of the wanted ids, as sorted 32-bit hashes."""
    texts = docs.select("doc_id", "text").join(sets.join(wanted.distinct(), "set_id", "left_semi").select("doc_id"), "doc_id", "left_semi")

    def scan(rows: dict) -> dict:
        found = [window_set(t) for t in rows["text"]]
        return {"set_id": [set_id(s) for s in found], "hashes": [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in found]}

    return map_rows(texts, scan, "set_id bigint, hashes binary").dropDuplicates(["set_id"])


def _links(sets: DataFrame, docs: DataFrame, threshold: float, recall: float) -> DataFrame:
    """(set_id, others, near): how many other sets are similar to this one, and enough of them to join each class.

    A set has a row for each place where it was compared; every similar pair counts in one of them.
    """
    members = materialize(_candidates(sets, threshold, recall), "members")
    hashes = _window_sets(members.select("set_id"), sets, docs)

    def verify(rows: dict) -> dict:
        found = {"set_id": [], "others": [], "near": []}
        for key, low, high, members in zip(*(rows[c] for c in ("key", "low", "high", "members"))):
            ids, wholes = [m["set_id"] for m in members], [np.frombuffer(m["hashes"], np.uint32) for m in members]
            sizes, both = np.array([len(s) for s in wholes]), common_sizes(wholes)
            linked = (both >= threshold * (sizes[:, None] + sizes - both)) & _facing(members, low, high)
            linked &= _first_met([m["leaves"] for m in members], key)
            found["set_id"] += ids
            found["others"] += linked.sum(1).tolist()
            found["near"] += [[ids[j] for j in near] for near in spanning_links(linked)]
        return found

    grouped = members.join(hashes, "set_id").groupBy("key", "low", "high").agg(
        F.collect_list(F.struct("set_id", "block", "leaves", "hashes")).alias("members")
    )
    return map_rows(grouped, verify, "set_id bigint, others bigint, near array<bigint>")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """(doc_id, class_id, n_links) for each document of ``docs`` (doc_id, text).

    ``class_id`` is the least doc_id among documents joined by links of at least
    ``threshold`` similarity, directly or through others.  ``n_links`` counts the
    document's equal copies and the different sets that are similar to its own.  A pair at
    the threshold is found with a probability of at least ``recall``, a closer one with a
    higher one.  Rows that share a doc_id count as one document with the text that sorts
    first by its windows.  Texts without words, null ones included, stand alone.
    """
    every = materialize(_sets(docs), "document-sets").groupBy("doc_id").agg(F.min(F.struct("set_id", "tokens")).alias("s"))
    every = every.select("doc_id", "s.*")
    sets = materialize(
        every.where("set_id is not null").groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.min("tokens").alias("tokens")
        ), "sets",
    )
    links = materialize(_links(sets, docs, threshold, recall), "links")
    named = sets.select("set_id", F.col("doc_id").alias("least"))
    near = links.select(F.col("set_id").alias("a"), F.explode("near").alias("b")).distinct()
    edges = near.join(named.toDF("a", "src"), "a").join(named.toDF("b", "dst"), "b").select("src", "dst")
    classes = connected_components(named.select("least"), edges, "least")
    degree = links.groupBy("set_id").agg(F.sum("others").alias("others"))
    about = sets.select("set_id", F.col("doc_id").alias("least"), "copies").join(classes, "least").join(degree, "set_id", "left")
    return every.select("doc_id", "set_id").join(about, "set_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
    )


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group the corpus into classes of near-duplicate documents."""
    return near_duplicate_classes(read_corpus_table(spark, base, "documents"))
