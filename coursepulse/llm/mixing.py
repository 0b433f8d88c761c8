"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to one exponent between 0 and 1 and
normalised.  A smaller exponent evens the sources out but repeats the small ones
more; the exponent is bisected until the mixture just reaches the wanted entropy, or
the most repeated source its limit.  The weights are then realised by blocks of
documents: in every epoch a source's blocks are dealt in a new permutation, and its
last epoch ends where its budget does.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.llm.corpus import SPACE, free_name, read_corpus_table
from coursepulse.session import materialize

#: Blocks that the documents of a source are dealt into.
BLOCKS = 256


def bisect_exponent(passes: Callable[[float], bool]) -> float:
    """The least exponent in [0, 1] that passes, given that every larger one does."""
    low, high = 0.0, 1.0
    if passes(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if passes(middle) else (middle, high)
    return high


def entropy(sizes: list[tuple[float, int]], exponent: float) -> float:
    """Entropy of the tempered weights as a share of the largest possible; ``sizes`` holds (tokens, sources)."""
    sources, top = sum(n for _, n in sizes), max(t for t, _ in sizes)
    powers = [((t / top) ** exponent, n) for t, n in sizes]
    total = sum(p * n for p, n in powers)
    bits = -sum(n * p / total * math.log(p / total) for p, n in powers if p)
    return bits / math.log(sources) if sources > 1 else 1.0


def choose_exponent(sizes: list[tuple[float, int]], max_repeats: float, min_entropy: float | None) -> float:
    """The exponent at which a source is repeated ``max_repeats`` times, or a larger one that gives ``min_entropy``.

    Repeats count against the largest source, which is read once.
    """
    spread = max(t for t, _ in sizes) / min(t for t, _ in sizes)
    limited = bisect_exponent(lambda e: spread ** (1 - e) <= max_repeats)
    if min_entropy is None:
        return limited
    return max(limited, 1 - bisect_exponent(lambda e: entropy(sizes, 1 - e) >= min_entropy))


def _block(seed: int):
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")


def schedule(docs: DataFrame, max_repeats: float, min_entropy: float | None, budget: int | None, seed: int) -> DataFrame:
    """(source, block, epoch, position): the copies of each block that the mixture takes."""
    tokens = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE), "")) + 1
    blocks = materialize(docs.groupBy("source", _block(seed).alias("block")).agg(F.sum(tokens).alias("tokens")), "source-blocks")
    sizes = blocks.groupBy("source").agg(F.sum("tokens").alias("size"))
    # Sources of nearly equal size count as one class, which bounds what is collected.
    classes = sizes.groupBy(F.floor(64 * F.log2("size"))).agg(F.max("size").alias("size"), F.count(F.lit(1)).alias("n"))
    known = [(r["size"], r["n"]) for r in classes.collect()] or [(1.0, 1)]
    exponent, top = choose_exponent(known, max_repeats, min_entropy), max(t for t, _ in known)
    total = sum(n * (t / top) ** exponent for t, n in known)
    repeats = (top / F.col("size")) ** (1 - exponent) * ((budget / (total * top)) if budget else 1.0)

    shares = sizes.withColumn("repeats", F.round(repeats, 9)).withColumnRenamed("source", "of")
    copies = blocks.join(shares, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("repeats").cast("int"), F.lit(1)) - 1))
    )
    dealt = Window.partitionBy("source").orderBy("epoch", F.xxhash64("block", "epoch", F.lit(seed)), "block")
    before = F.sum("tokens").over(dealt) - F.col("tokens")
    return copies.withColumn("before", before).where(F.col("before") + F.col("tokens") / 2 <= F.col("repeats") * F.col("size")).select(
        "source", "block", "epoch", (F.col("before") / (F.col("repeats") * F.col("size"))).alias("position")
    )


def mix_sources(
    docs: DataFrame, max_repeats: float = 2.0, min_entropy: float | None = None, budget: int | None = None, seed: int = 7
) -> DataFrame:
    """``docs`` with each document as often as its source's weight asks, and ``epoch`` and ``position`` added.

    Sorting by ``position`` (0 to 1) interleaves the sources by weight.  Without a
    ``budget`` in tokens the largest source is read once, so every document is kept and
    the others are repeated up to ``max_repeats`` times.  ``min_entropy`` (0 to 1) asks for no
    more evenness than that.  Tokens are words and one end per document; a null source is
    a source of its own.  Columns of ``docs`` named like the new ones keep their names, and the
    new ones get an underscore.
    """
    plan = schedule(docs, max_repeats, min_entropy, budget, seed)
    names = {c: free_name(docs, c) for c in ("epoch", "position")}
    of, block, own = (free_name(docs, c) for c in ("of_source", "of_block", "own_block"))
    plan = plan.select(F.col("source").alias(of), F.col("block").alias(block), *[F.col(c).alias(n) for c, n in names.items()])
    same = (F.col(own) == F.col(block)) & F.col("source").eqNullSafe(F.col(of))
    return docs.withColumn(own, _block(seed)).join(plan, same).drop(own, of, block)


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """The corpus mixed by temperature: (doc_id, source, epoch, position) per copy of a document."""
    docs = read_corpus_table(spark, base, "documents")
    return mix_sources(docs.select("doc_id", "source", "text")).select("doc_id", "source", "epoch", "position")
