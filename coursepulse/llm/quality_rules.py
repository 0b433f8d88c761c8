"""Quality rules: text statistics and robust multivariate outliers per language and source.

Every document gets counts of words, symbols, repeated lines and repeated 3-word
windows.  Documents that pass the fixed rules are turned into a vector of
length-free, log-transformed statistics.  For each (language, source) a
minimum-covariance-determinant estimate is found by concentration steps: measure
the distance of every document, keep the nearest three quarters, estimate mean and
covariance from those, and repeat.  Documents whose Mahalanobis distance to the
final estimate passes the cutoff are rejected.

All steps are DataFrame expressions.  A concentration step aggregates moments by
(group, distance bin), so a group of any size reaches the next step as a few
hundred partial sums and is never sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.llm.corpus import SPACE, read_corpus_table
from coursepulse.session import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Statistics in the vector and the least standard deviation each is taken to have.
#: The floors keep a statistic that is constant in a group from rejecting tiny departures.
FEATURES = {"word_length": 0.08, "symbols": 0.08, "marks": 0.12, "lines": 0.15, "repeats": 0.15}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more, the first occurrence included.

    Windows are compared by 64-bit hash and sorted with their positions, so the
    cost is n log n however repetitive the text is.
    """
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - 2),
        lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)),
    )

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(placed, lambda s: F.filter(
            s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
        ))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        lengths = _let(starts, lambda p: F.transform(
            p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))
        ))
        return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)

    counted = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) >= 4, counted).otherwise(0).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, counts ...), one row per row of ``docs``; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id", "lang", "source", text.alias("text"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    words, lines = F.col("words"), F.col("lines")
    return split.select(
        "doc_id", "lang", "source",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit(r"[!-/:-@\[-`{-~]")).cast("long").alias("n_marks"),
    ).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )


def _vector() -> Column:
    words = F.col("n_words")
    return F.array(
        F.log(F.col("word_chars") / words),
        F.log1p(F.col("n_symbols") / words),
        F.log1p(F.col("n_marks") / words),
        F.log1p(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        F.log1p(F.col("n_repeat_words") / words),
    )


def _grouped(stats: DataFrame, min_group: int) -> DataFrame:
    """Give each row the narrowest group with ``min_group`` documents: language and source, language, or all."""
    sizes = stats.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    per_lang = F.sum("n").over(Window.partitionBy("lang"))
    name = (
        F.when(F.col("n") >= min_group, F.to_json(F.struct("lang", "source")))
        .when(per_lang >= min_group, F.to_json(F.struct("lang")))
        .otherwise("all")
    )
    groups = materialize(sizes.select(F.col("lang").alias("l"), F.col("source").alias("s"), name.alias("group")), "quality-groups")
    same = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    return stats.join(groups, same).drop("l", "s")


def _distance(x: Column, mean: Column, root: Column) -> Column:
    """Squared Mahalanobis distance, by forward substitution with the covariance's Cholesky root."""
    solved: list[Column] = []
    for i in range(len(FEATURES)):
        rest = x[i] - mean[i] - sum((root[i * len(FEATURES) + j] * solved[j] for j in range(i)), F.lit(0.0))
        solved.append(rest / root[i * len(FEATURES) + i])
    return sum((y * y for y in solved), F.lit(0.0))


def _estimate(sums: DataFrame) -> DataFrame:
    """(group, n, mean, root) from summed counts, values ``s{i}`` and products ``p{i}_{j}``."""
    d, floors = len(FEATURES), list(FEATURES.values())
    frame = sums.select("group", "n", *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(d)], *[
        (F.col(f"p{i}_{j}") / F.col("n") - F.col(f"s{i}") * F.col(f"s{j}") / F.col("n") / F.col("n")).alias(f"c{i}_{j}")
        for i in range(d) for j in range(i + 1)
    ])
    for i in range(d):
        for j in range(i + 1):
            rest = F.col(f"c{i}_{j}") - sum((F.col(f"r{i}_{k}") * F.col(f"r{j}_{k}") for k in range(j)), F.lit(0.0))
            root = F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[i] ** 2) if i == j else rest / F.col(f"r{j}_{j}")
            frame = frame.withColumn(f"r{i}_{j}", root)
    root = F.array(*[F.col(f"r{i}_{j}") if j <= i else F.lit(0.0) for i in range(d) for j in range(d)])
    return frame.select("group", "n", F.array(*[F.col(f"m{i}") for i in range(d)]).alias("mean"), root.alias("root"))


def robust_estimates(vectors: DataFrame, keep: float = 0.75, steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant (mean, root of the covariance) per ``group`` of vectors ``x``.

    The first distances are taken from the coordinate-wise medians with the floor
    scales, a start that outliers cannot move; each step then lowers the determinant.
    """
    d = len(FEATURES)
    start = vectors.groupBy("group").agg(F.array(*[F.percentile_approx(F.col("x")[i], 0.5) for i in range(d)]).alias("mean"))
    scales = [F.lit(2 * floor if i == j else 0.0) for i, floor in enumerate(FEATURES.values()) for j in range(d)]
    # Written first, an estimate has a known size when its join is planned: while it is small, vectors stay where they are.
    estimate = materialize(start.withColumn("root", F.array(*scales)), "estimates")
    for _ in range(steps):
        placed = vectors.join(estimate.select("group", "mean", "root"), "group").withColumn(
            "bin", F.floor(16 * F.log2(1 + _distance(F.col("x"), F.col("mean"), F.col("root"))))
        )
        x = F.col("x")
        parts = [F.count(F.lit(1)).alias("n")] + [F.sum(x[i]).alias(f"s{i}") for i in range(d)]
        parts += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i + 1)]
        bins = placed.groupBy("group", "bin").agg(*parts)
        nearer = F.sum("n").over(Window.partitionBy("group").orderBy("bin")) - F.col("n")
        total = F.sum("n").over(Window.partitionBy("group"))
        nearest = bins.withColumn("_in", nearer < keep * total).where("_in")
        sums = [c for c in bins.columns if c not in ("group", "bin")]
        estimate = materialize(_estimate(nearest.groupBy("group").agg(*[F.sum(c).alias(c) for c in sums])), "estimates")
    return estimate


def judge_quality(docs: DataFrame, cutoff: float = 20.5, min_group: int = 200) -> DataFrame:
    """(doc_id, counts ..., base_failed, distance, kept) for each row of ``docs`` (doc_id, text, lang, source).

    ``cutoff`` bounds the squared distance (default: the 99.9% quantile of a chi-squared
    variable with five degrees of freedom); ``distance`` is null for documents that
    fail the fixed rules and where fewer than ``min_group`` documents exist in all.
    Null languages and sources form groups of their own; an empty table gives no rows.
    """
    stats = _grouped(materialize(text_statistics(docs), "text-statistics"), min_group)
    vectors = stats.where(~F.col("base_failed")).select("group", _vector().alias("x"))
    estimates = robust_estimates(vectors).where(F.col("n") >= min_group / 2).select("group", "mean", "root")
    distance = F.when(~F.col("base_failed"), _distance(_vector(), F.col("mean"), F.col("root")))
    return (
        stats.join(estimates, "group", "left")
        .withColumn("distance", distance)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))).alias("kept"),
            "distance",
        )
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Judge every document of the corpus."""
    return judge_quality(read_corpus_table(spark, base, "documents"))
