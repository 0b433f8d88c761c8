"""Merkle manifest of a corpus: digests that tell whether documents are what they were.

Each document is a leaf.  Inside a language, leaves stand in the order of their ids, and
every eight consecutive nodes have a parent until one is left, the subroot; the subroots of
all languages form a tree of the same kind up to the root.

Trees are cut into blocks of four levels, so that a task holds 4096 leaves at most.  A block keeps its
nodes in van Emde Boas order: the tree is split at half its height, the upper half is
stored first and then each subtree below it, all in the same way.  Whatever the size of a
cache line or page, a path to the root so touches few of them.  The roots of blocks are the
leaves of the next blocks, until one node is left.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.corpus import map_rows
from coursepulse.session import materialize

FANOUT = 8
#: Levels of parents in a block.
HEIGHT = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left:string,right:string>>"
RESULT = {
    "doc_id": "bigint", "leaf": "string", "subroot": "string", "root": "string", "proof_sha256": "string", "folded_root": "string", "verified": "boolean",
}


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a document: each field as its length in bytes, a colon and its value, or ``-`` if null."""
    parts = [F.col(c).cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]), 256)


@lru_cache(maxsize=None)
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Where the nodes of each level, from the root down, are stored in a full tree with so many levels."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    trees, before, size = FANOUT ** len(upper), sum(map(len, upper)), sum(map(len, lower))
    starts = before + size * np.arange(trees)
    return upper + tuple((starts[:, None] + level).ravel() for level in lower)


def build_block(leaves: list[str], height: int) -> list[str | None]:
    """The nodes of a block over its leaves, stored by ``addresses``; places without a node are null."""
    places = addresses(height + 1)
    nodes: list[str | None] = [None] * sum(map(len, places))
    level = leaves
    for depth in range(height, -1, -1):
        for place, node in zip(places[depth].tolist(), level):
            nodes[place] = node
        level = [sha256_hex(*level[i : i + FANOUT]) for i in range(0, len(level), FANOUT)]
    return nodes


def path_up(nodes: list[str | None], height: int, place: int) -> list[dict]:
    """The digests left and right of a leaf's way up to the block's root, one entry for each level."""
    steps = []
    for level in addresses(height + 1)[:0:-1]:
        run = [nodes[p] or "" for p in level[place - place % FANOUT : place - place % FANOUT + FANOUT].tolist()]
        steps.append({"left": "".join(run[: place % FANOUT]), "right": "".join(run[place % FANOUT + 1 :])})
        place //= FANOUT
    return steps


def fold(leaf: str, path: list[dict]) -> str:
    """The root that a leaf leads to along a path."""
    for step in path:
        leaf = sha256_hex(step["left"], leaf, step["right"])
    return leaf


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the position from 0 of each row in its ``tree``, and ``size``, the tree's number of leaves.

    Rows are sorted into ranges; only the number of rows of a tree in each range is compared across them.
    """
    keys = [F.asc_nulls_first("tree"), *(F.asc_nulls_first(c) for c in order)]
    ranged = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = materialize(ranged.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row")), "ordered-leaves")
    counts = ranged.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    starts = counts.select(F.col("tree").alias("t"), F.col("range").alias("g"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    same = F.col("tree").eqNullSafe(F.col("t")) & (F.col("range") == F.col("g"))
    return ranged.join(starts, same).withColumn("place", F.col("row") + F.col("shift")).drop("range", "row", "t", "g", "shift")


def _build(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of all trees, one table for each time that block roots were the next leaves.

    ``leaves`` has ``tree``, ``place``, ``size`` and ``leaf``; a block has ``tree``, ``block``, ``height``,
    ``nodes`` and ``size``, the number of blocks of its tree.
    """
    whole = FANOUT**HEIGHT
    height = F.least(F.lit(HEIGHT), F.ceil(F.round(F.log(float(FANOUT), F.col("size").cast("double")), 9))).cast("int").alias("height")

    def build(rows: dict) -> dict:
        leaves = [[x["leaf"] for x in sorted(found, key=lambda x: x["place"])] for found in rows["leaves"]]
        return {**rows, "nodes": [build_block(x, h) for x, h in zip(leaves, rows["height"])]}

    rounds = []
    while True:
        blocks = leaves.groupBy("tree", F.floor(F.col("place") / whole).alias("block"), "size").agg(F.collect_list(F.struct("place", "leaf")).alias("leaves"))
        blocks = blocks.select("tree", "block", F.ceil(F.col("size") / whole).alias("size"), height, "leaves")
        schema = "tree string, block bigint, size bigint, height int, nodes array<string>"
        rounds.append(materialize(map_rows(blocks, build, schema), "merkle-blocks"))
        leaves = rounds[-1].select("tree", F.col("block").alias("place"), "size", F.get("nodes", F.lit(0)).alias("leaf"))
        if leaves.where("size > 1").isEmpty():
            return rounds


def _expand(blocks: DataFrame) -> DataFrame:
    """(tree, place, subroot, above): for each leaf of the blocks, the path to the root."""
    columns = ("tree", "block", "subroot", "height", "nodes", "above")

    def climb(rows: dict) -> dict:
        found = [
            (tree, block * FANOUT**HEIGHT + place, subroot, path_up(nodes, height, place) + above)
            for tree, block, subroot, height, nodes, above in zip(*(rows[c] for c in columns))
            for place, p in enumerate(addresses(height + 1)[-1].tolist()) if nodes[p] is not None
        ]
        return dict(zip(("tree", "place", "subroot", "above"), map(list, zip(*found)))) if found else {"tree": [], "place": [], "subroot": [], "above": []}

    return map_rows(blocks.select(*columns), climb, f"tree string, place bigint, subroot string, above {PATH}")


def _with_paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks, each with ``above``, the path from its root on, and ``subroot``, given both for whole trees."""
    above = above.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        here = above.select(F.col("tree").alias("t"), F.col("place").alias("block"), "subroot", "above")
        reached = blocks.drop("size").join(here, "block").where(F.col("tree").eqNullSafe(F.col("t"))).drop("t")
        above = _expand(reached)
    return reached


@dataclass
class Manifest:
    """A corpus's root, the digest and place of each document, and the blocks with their paths to the root."""

    root: str | None
    leaves: DataFrame
    blocks: DataFrame


def build_manifest(docs: DataFrame) -> Manifest:
    """Digest all rows of ``docs`` (doc_id, source, lang, n_chars, text); an empty table has no root.

    Null ids and languages come first.  Rows that share a doc_id are leaves of their own, ordered by their digests.
    """
    leaves = _numbered(docs.select(F.col("lang").cast("string").alias("tree"), "doc_id", leaf_digest().alias("leaf")), ["doc_id", "leaf"])
    rounds, first = _build(leaves), F.get("nodes", F.lit(0))
    subroots = _numbered(rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("lang"), first.alias("leaf")), ["lang"])
    upper = _build(subroots)
    none = F.expr(f"cast(array() as {PATH})")
    paths = _expand(_with_paths(upper, upper[-1].select("tree", F.lit("").alias("subroot"), none.alias("above"))))
    above = subroots.join(paths.select("place", "above"), "place").select(F.col("lang").alias("tree"), F.col("leaf").alias("subroot"), "above")
    top = upper[-1].select(first).first()
    return Manifest(top and top[0], leaves, materialize(_with_paths(rounds, above), "manifest-blocks"))


def _told_apart(rows: DataFrame, digest: str) -> DataFrame:
    """Number the rows that share a doc_id, in the order of their digests."""
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("doc_id").orderBy(digest)))


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for each document of the manifest.

    ``folded_root`` is what the document's present row in ``docs`` leads to with its siblings of then, whose digest is
    ``proof_sha256``; it is null if the row is gone.  ``verified`` tells whether that is still the root.
    Rows of ``docs`` whose id the manifest doesn't know have no row; they change the root of a new manifest.
    """
    now = _told_apart(docs.select("doc_id", leaf_digest().alias("now")), "now").withColumnsRenamed({"doc_id": "d", "nth": "n"})
    known = _told_apart(manifest.leaves.select("tree", "doc_id", "leaf", "place"), "leaf")
    both = known.join(now, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("nth") == F.col("n")), "left")
    members = both.groupBy(F.col("tree").alias("t"), F.floor(F.col("place") / FANOUT**HEIGHT).alias("block")).agg(
        F.collect_list(F.struct("place", "doc_id", "now")).alias("members")
    )
    placed = manifest.blocks.join(members, "block").where(F.col("tree").eqNullSafe(F.col("t"))).select("members", "height", "nodes", "subroot", "above")
    root = manifest.root

    def check(rows: dict) -> dict:
        found = []
        for members, height, nodes, subroot, above in zip(*(rows[c] for c in ("members", "height", "nodes", "subroot", "above"))):
            for m in members:
                place = m["place"] % FANOUT**HEIGHT
                path = path_up(nodes, height, place) + above
                proof = sha256_hex(*[step[side] for step in path for side in ("left", "right")])
                folded = None if m["now"] is None else fold(m["now"], path)
                found.append((m["doc_id"], nodes[addresses(height + 1)[-1][place]], subroot, root, proof, folded, folded == root))
        return dict(zip(RESULT, map(list, zip(*found)))) if found else {c: [] for c in RESULT}

    return map_rows(placed, check, ", ".join(f"{c} {t}" for c, t in RESULT.items()))
