"""The most similar other vectors of each one, exactly.

Vectors are sparse, with weights of 0 or more.  They are compared block by block (``operators.products``), and
each pair of blocks hands on only the best partners of each vector, so what is shuffled and stored grows with
the vectors, not with their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.numbering import with_place
from coursepulse.operators.products import Block, best_of_rows, block_products
from coursepulse.operators.topk import top_k_per_group
from coursepulse.session import materialize


def ordered_terms(vectors: DataFrame) -> DataFrame:
    """(id, term, weight): weights scaled to norm 1, and terms numbered from the most widely held on.

    Terms that only one vector holds are part of its norm, but lead to no other and are left out.
    """
    held = vectors.where("weight > 0")
    sizes = held.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    spread = held.groupBy("term").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    numbers = with_place(spread, [F.desc("holders"), "term"], "number").select("term", "number")
    return held.join(sizes, "id").join(numbers, "term").select("id", F.col("number").alias("term"), (F.col("weight") / F.col("norm")).alias("weight"))


def candidate_pairs(terms: DataFrame, k: int, digits: int = 9) -> DataFrame:
    """(id, other, similarity): for each pair of blocks, the ``k`` best partners of each id, by ``ordered_terms``."""

    def nearest(left: Block, right: Block, similar: np.ndarray, same: bool) -> pa.Table:
        if same:
            np.fill_diagonal(similar, 0)
        similar = np.round(similar, digits)
        found = []
        for ours, theirs, scores in ((left, right, similar), (right, left, similar.T))[: 1 if same else 2]:
            row, column = best_of_rows(scores, k)
            found.append(pa.table([ours.items[row], theirs.items[column], scores[row, column]], ["id", "other", "similarity"]))
        return pa.concat_tables(found)

    entries = terms.select(F.col("id").alias("item"), F.col("term").alias("feature"), "weight")
    return block_products(entries, nearest, "id long, other long, similarity double")


def nearest_by_cosine(vectors: DataFrame, k: int, digits: int = 9) -> DataFrame:
    """(id, rank, other, similarity): the ``k`` other ids with the highest cosine above 0, ties going to the smaller id.

    ``vectors`` has one row of (id, term, weight) per id and term.  Similarities are rounded to ``digits``.
    """
    pairs = candidate_pairs(materialize(ordered_terms(vectors), "ordered-terms"), k, digits)
    best = top_k_per_group(pairs, ["id"], [F.desc("similarity"), "other"], k)
    return best.select("id", F.col("rank").cast("int").alias("rank"), "other", "similarity")
