"""Near-duplicate sets by MinHash banding, verified exactly.

Signatures: for each of ``bands * rows`` hash functions, the minimum hash over a
set's elements, computed as ordinary ``min`` aggregates where the set's elements
have been brought together, so that only elements are shuffled.  Sets sharing all ``rows`` minima of any band
become candidate pairs; a pair with Jaccard similarity J is a candidate with
probability 1 - (1 - J^rows)^bands.  Candidates are then verified with their
exact intersection size, computed by equi-joins on (set, element), so every
reported similarity is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.session import materialize


def minhash_signatures(members: DataFrame, set_col: str, elem_col: str, n_hashes: int) -> DataFrame:
    """(set, i, m): for each hash function i, the minimum hash over the set's elements.

    Each element is hashed once; the i-th function re-hashes that value with seed
    i.  Rows (set, i, hash) are produced by a generator and reduced by a narrow
    ``min`` aggregation, which stays in generated code.  Elements are shuffled by set
    before that: afterwards there are ``n_hashes`` times as many rows.
    """
    base = members.select(set_col, F.xxhash64(F.col(elem_col)).alias("_h")).repartition(set_col)
    expanded = base.select(set_col, "_h", F.explode(F.sequence(F.lit(0), F.lit(n_hashes - 1))).alias("i"))
    return expanded.groupBy(set_col, "i").agg(F.min(F.xxhash64(F.col("_h"), F.col("i"))).alias("m"))


def candidate_pairs(signatures: DataFrame, set_col: str, bands: int, rows: int) -> DataFrame:
    """Distinct (a, b), a < b, of sets agreeing on every minimum of some band."""
    keyed = (
        signatures.withColumn("band", F.floor(F.col("i") / F.lit(rows)))
        .groupBy(set_col, "band")
        .agg(F.xxhash64(F.sort_array(F.collect_list(F.struct("i", "m")))).alias("key"))
        .where(F.col("band") < bands)
    )
    a = keyed.select(F.col(set_col).alias("a"), "band", "key")
    b = keyed.select(F.col(set_col).alias("b"), "band", "key")
    return a.join(b, ["band", "key"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def similar_pairs(
    members: DataFrame, set_col: str, elem_col: str, threshold: float, bands: int = 16, rows: int = 4
) -> DataFrame:
    """(a, b, jaccard) for set pairs with exact Jaccard similarity >= ``threshold``.

    With the defaults a pair at J = 0.8 is a candidate with probability above 99.9%
    (1 - (1 - 0.8^4)^16); dissimilar candidates only cost their exact check.
    """
    members = materialize(members.select(set_col, elem_col).distinct(), "set-members")
    sizes = members.groupBy(set_col).agg(F.count(F.lit(1)).alias("size"))
    cands = candidate_pairs(minhash_signatures(members, set_col, elem_col, bands * rows), set_col, bands, rows)
    sa = sizes.select(F.col(set_col).alias("a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col(set_col).alias("b"), F.col("size").alias("size_b"))
    # Sets that differ too much in size can't be similar, whatever they share.
    alike = F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b")
    sized = materialize(cands.join(sa, "a").join(sb, "b").where(alike), "similar-candidates")
    left = members.select(F.col(set_col).alias("a"), F.col(elem_col).alias("_e"))
    right = members.select(F.col(set_col).alias("b"), F.col(elem_col).alias("_e"))
    pairs = sized.select("a", "b")
    inter = pairs.join(left, "a").join(right, ["b", "_e"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("inter"))
    scored = inter.join(sized, ["a", "b"]).withColumn(
        "jaccard", F.col("inter") / (F.col("size_a") + F.col("size_b") - F.col("inter"))
    )
    return scored.where(F.col("jaccard") >= threshold).select("a", "b", "jaccard")
