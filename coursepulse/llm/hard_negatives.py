"""Hard negatives: for an anchor and a similar row of its label, rows of other labels that are nearly as similar.

Both searches are threshold joins of a block of anchors with a block of rows.  An
anchor's threshold starts high and is lowered until its windows are full or cover all
that they may hold.  A row's leading dimensions are left out of the index while their norm
is too small for any anchor to reach its threshold by them alone.  Scores are first
accumulated over the indexed dimensions; only pairs that the norms of the remaining ones
can still lift over the threshold are completed.

Every anchor meets every row once in each search.  Each pair of blocks is a task's unit of
work, and reports no more than its own best rows for each window.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.session import materialize

#: Anchors and rows in a block, on average.
ANCHORS, ROWS = 16384, 8192
#: Thresholds, as shares of the way down from a query's highest possible score of interest to its lowest.
STEPS = (0.25, 0.375, 0.5, 1.0)
#: Scores held at a time.
CELLS = 2_000_000


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each row's first k components, for k from 0 on."""
    return np.sqrt(np.pad(np.cumsum(vectors**2, axis=1), ((0, 0), (1, 0))))


def pairs_above(queries: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of all pairs whose inner product reaches the query's threshold in ``least``."""
    by_energy = np.argsort((rows**2).sum(0), kind="stable")
    queries, rows = queries[:, by_energy], rows[:, by_energy]
    query_norms, row_norms = _norms(queries), _norms(rows)
    # Sums of single-precision integers are exact below 2**24.
    kind = np.float32 if query_norms[:, -1].max() * row_norms[:, -1].max() < 2**24 else np.float64
    queries, rows = queries.astype(kind), rows.astype(kind)
    # Leading dimensions that can't lift any query to its threshold; none if a threshold is met without any.
    reach = (query_norms[:, -1] / np.maximum(least, 1e-9)).max() if least.min() > 0 else 1e300
    left_out = (row_norms[:, 1:] * reach < 1).sum(1)
    found = []
    for cut in np.unique(left_out):
        members = np.flatnonzero(left_out == cut)
        partial = queries[:, cut:] @ rows[members, cut:].T
        alive = partial + np.outer(query_norms[:, cut], row_norms[members, cut]) * (1 + 1e-6) >= least[:, None]
        q, r = np.nonzero(alive)
        score = partial[q, r].astype(np.float64)
        if cut:
            score += np.einsum("ij,ij->i", queries[q, :cut].astype(np.float64), rows[members[r], :cut].astype(np.float64))
        reached = score >= least[q]
        found.append((q[reached], members[r[reached]], score[reached]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _best(window: np.ndarray, names: np.ndarray, scores: np.ndarray, size: int) -> np.ndarray:
    """Positions of the first ``size`` entries of each window, by descending score, then name."""
    order = np.lexsort((names, -scores, window))
    ranked = window[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < size]


def fill_windows(queries: dict, rows: dict, size: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(query, window, row, score): the ``size`` best rows with a score inside each window of each query.

    ``queries`` and ``rows`` hold ``id``, ``label`` and ``vector``; ``low`` and ``high`` of the queries
    have a column for each window, not a number where a query has fewer.  Rows are those of the query's label, or
    of all others if not ``same``; a query never finds itself.
    """
    result, open_ = [], np.arange(len(queries["id"]))
    reach = _norms(queries["vector"])[:, -1] * _norms(rows["vector"])[:, -1].max() + 1
    top = np.minimum(np.nanmin(queries["high"], axis=1), reach)
    bottom = np.maximum(np.nanmin(queries["low"], axis=1), -reach)
    step = max(1, CELLS // max(1, len(open_)))
    for share in STEPS:
        least = np.floor(top + (bottom - top) * share)[open_] if share < 1 else bottom[open_]
        kept = [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        for start in range(0, len(rows["id"]), step) if len(open_) else []:
            q, r, score = pairs_above(queries["vector"][open_], rows["vector"][start : start + step], least)
            r += start
            fits = ((queries["label"][open_[q]] == rows["label"][r]) == same) & (queries["id"][open_[q]] != rows["id"][r])
            q, r, score = q[fits], r[fits], score[fits]
            for w in range(queries["low"].shape[1]):
                inside = (score >= queries["low"][open_[q], w]) & (score <= queries["high"][open_[q], w])
                more = (q[inside], np.full(inside.sum(), w), r[inside], score[inside])
                kept = [np.concatenate(x) for x in zip(kept, more)]
            best = _best(kept[0] * queries["low"].shape[1] + kept[1], rows["id"][kept[2]], kept[3], size)
            kept = [x[best] for x in kept]
        count = np.zeros((len(open_), queries["low"].shape[1]), int)
        np.add.at(count, (kept[0], kept[1]), 1)
        # A window is complete if it is full, covers nothing below the threshold, or doesn't exist.
        done = ((count == size) | ~(queries["low"][open_] < least[:, None])).all(1) | (share == 1)
        ready = done[kept[0]]
        result.append((open_[kept[0][ready]], kept[1][ready], kept[2][ready], kept[3][ready]))
        open_ = open_[~done]
    return tuple(np.concatenate(x) for x in zip(*result))


def _block(table: pa.Table, scale: int) -> dict:
    """Ids, labels and quantised vectors of a block; shorter vectors end in zeros."""
    lists = table["vector"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    vectors = np.zeros((len(sizes), max(1, sizes.max())))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = np.floor(lists.flatten().to_numpy().astype(np.float64) * scale)
    return {"id": table["id"].to_numpy(), "label": table["label"].to_numpy(), "vector": vectors}


def _aligned(left: dict, right: dict) -> None:
    """Give the vectors of both blocks the same length."""
    length = max(left["vector"].shape[1], right["vector"].shape[1])
    for side in (left, right):
        side["vector"] = np.pad(side["vector"], ((0, 0), (0, length - side["vector"].shape[1])))


def _search(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], scale: int, size: int, share: tuple[int, int] | None) -> DataFrame:
    """(anchor_id, positive_id, positive_score, id, score): each block's best rows for each window.

    Without ``share`` an anchor has one window for all rows of its label.  With it, it has one for
    each of its ``positives``, for rows of other labels with scores in that percentage of the positive's.
    """
    across, down = (math.ceil(n / block) or 1 for n, block in zip(counts, (ANCHORS, ROWS)))

    def compare(block: pa.Table) -> pa.Table:
        schema = pa.schema([(c, pa.int64()) for c in ("anchor_id", "positive_id", "positive_score", "id", "score")])
        left, right = block.filter(block["asks"]), block.filter(pc.invert(block["asks"]))
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        queries, others = _block(left, scale), _block(right, scale)
        _aligned(queries, others)
        if share:
            positives = left["positives"].to_pylist()
            shape = (len(positives), max(map(len, positives)))
            names, scores, there = np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.zeros(shape, bool)
            for i, found in enumerate(positives):
                names[i, : len(found)], scores[i, : len(found)], there[i, : len(found)] = [p["id"] for p in found], [p["score"] for p in found], True
            queries["low"] = np.where(there, -((-share[0] * scores) // 100), np.nan)
            queries["high"] = np.where(there, (share[1] * scores) // 100, np.nan)
        else:
            queries["low"], queries["high"] = np.full((left.num_rows, 1), -np.inf), np.full((left.num_rows, 1), np.inf)
            names = scores = np.zeros((left.num_rows, 1), np.int64)
        q, w, r, score = fill_windows(queries, others, size, same=not share)
        return pa.table([queries["id"][q], names[q, w], scores[q, w], others["id"][r], score.astype(np.int64)], schema=schema)

    placed = F.pmod(F.xxhash64(F.lit("anchor"), "id"), F.lit(across)).cast("int"), F.pmod(F.xxhash64("id"), F.lit(down)).cast("int")
    left = anchors.select("*", F.lit(True).alias("asks"), placed[0].alias("a"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("r"))
    right = rows.select("*", F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("a"), placed[1].alias("r"))
    return left.unionByName(right, allowMissingColumns=True).groupBy("a", "r").applyInArrow(compare, "anchor_id long, positive_id long, positive_score long, id long, score long")


def _first(found: DataFrame, by: list[str], size: int) -> DataFrame:
    """``found`` with ``rank``, up to ``size``, inside each group of ``by``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from rows of (vec_id, label, embedding).

    Scores are inner products of vectors whose components were multiplied by ``scale`` and rounded
    down; they are exact below 2**53.  Higher scores come first, then smaller ids.  For each row where ``is_anchor``
    holds and each of its ``positives`` best other rows of the same label, the result has the first ``negatives``
    rows of other labels whose score lies within the percentages ``share`` of the positive's, all if there are fewer.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no part.  Of rows that
    share an id only the one with the least label and vector counts.  Shorter vectors end in zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), is_anchor.alias("anchor")))
    rows = usable.groupBy(F.col("vec_id").cast("long").alias("id")).agg(one.alias("row")).select("id", "row.*")
    rows = materialize(rows, "vectors")
    counts = rows.agg(F.count_if("anchor"), F.count(F.lit(1))).first()
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    near = _first(_search(anchors, rows, counts, scale, positives, None), ["anchor_id"], positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    paired = materialize(anchors.join(near, "id"), "anchors")
    found = _first(_search(paired, rows, counts, scale, negatives, share), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
