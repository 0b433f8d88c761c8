"""Quality classifier: what a document says, combined with what is known of its site.

Two classifiers of document words and style, for low quality and for toxicity, are
trained on a bounded sample of labelled documents.  For every site (the source) and
every path in it (the language section), labelled documents give a rate of bad ones.
Rates are shrunk by empirical Bayes: the strength of the prior is estimated from how
much the rates of sites differ beyond chance, a path leans on its site and a site on
all documents.  The path's log odds against the overall ones are added to the
document's own.
"""

from __future__ import annotations

import math
import re
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.corpus import map_rows, read_corpus_table
from coursepulse.llm.hashing import mix, word_hashes

TRAITS = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
#: Whether each code point is an upper-case letter; none lies beyond.
_UPPER = np.array([chr(c).isupper() for c in range(0x1F200)])
_NOT_LETTERS = re.compile(r"[!-/:-@\[-`{-~]+")


def upper_share(text: str) -> float:
    """Upper-case letters as a share of all characters; 0 for an empty text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return float(_UPPER[points[points < len(_UPPER)]].sum() / max(1, len(points)))


def features(text: str | None) -> np.ndarray:
    """Distinct hashes of the text's words without punctuation, and of its rounded style figures."""
    text = text or ""
    marks, bare = _NOT_LETTERS.findall(text), _NOT_LETTERS.sub(" ", text)
    words = word_hashes(bare)
    found, n = np.unique(words), max(len(words), 1)
    style = (min(4, round(4 * sum(map(len, marks)) / n)), round(4 * upper_share(bare)), round(4 * len(found) / n), min(6, len(text.split("\n")) // 8))
    return np.concatenate([found, mix(np.array([1000 * (k + 1) + v for k, v in enumerate(style)], np.uint64))])


class WordModel:
    """Logistic regression on the presence of features, trained by gradient steps in numpy."""

    def __init__(self, rows: list[np.ndarray], wanted: np.ndarray, least: int = 5, rounds: int = 300):
        flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        names, place, seen = np.unique(flat, return_inverse=True, return_counts=True)
        rate, bad = wanted.mean(), np.bincount(place, wanted[owner], len(names))
        # Features that stand out by three standard errors carry the evidence.
        kept = (seen >= least) & (np.abs(bad - seen * rate) > 3 * np.sqrt(seen * rate * (1 - rate)))
        number = np.cumsum(kept) - 1
        inside = kept[place]
        owner, place = owner[inside], number[place[inside]]
        self.names, self.weights, self.bias = names[kept], np.zeros(kept.sum()), float(np.log(rate / (1 - rate)))
        speed = np.zeros(kept.sum())
        for _ in range(rounds):
            scores = self.bias + np.bincount(owner, self.weights[place], len(rows))
            error = wanted - 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
            slope = np.bincount(place, error[owner], len(self.weights)) - 0.5 * self.weights
            speed += slope**2
            self.weights += 0.5 * slope / np.sqrt(speed + 1e-9)
            self.bias += 0.5 * error.mean()

    def score(self, found: np.ndarray) -> float:
        """Log odds that a document with these features has the trait."""
        if not len(self.names):
            return self.bias
        place = np.minimum(np.searchsorted(self.names, found), len(self.names) - 1)
        return float(self.bias + self.weights[place][self.names[place] == found].sum())


def train(docs: DataFrame, labels: DataFrame, sample: int) -> dict[str, WordModel | None]:
    """A model per trait, from up to ``sample`` labelled documents of each combination of labels."""
    known = labels.select("doc_id", F.col("quality").cast("int"), F.col("toxic").cast("int"))
    parts = [
        known.where((F.col("quality") == quality) & (F.col("toxic") == toxic)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        for quality in (0, 1) for toxic in (0, 1)
    ]
    chosen = reduce(DataFrame.unionByName, parts)

    def scan(rows: dict) -> dict:
        return {**{c: rows[c] for c in ("quality", "toxic")}, "found": [features(t).tobytes() for t in rows["text"]]}

    # The chosen ids are bounded by the sample, so the texts stay where they are.
    rows = map_rows(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), scan, "quality int, toxic int, found binary").collect()
    found = [np.frombuffer(r.found, np.uint64) for r in rows]
    marks = {"low_quality": np.array([r.quality == 0 for r in rows], float), "toxic": np.array([r.toxic == 1 for r in rows], float)}
    return {trait: WordModel(found, m) if 0 < m.sum() < len(m) else None for trait, m in marks.items()}


def _shrunk(bad: Column, n: Column, prior: Column, strength: Column) -> Column:
    return (bad + strength * prior) / (n + strength)


def site_rates(labelled: DataFrame, trait: str) -> DataFrame:
    """(source, lang, {trait}_shift): log odds of the trait on a path, shrunk, against those of all documents."""
    marked = labelled.select("source", "lang", F.expr(TRAITS[trait]).cast("int").alias("bad")).where("bad is not null")
    paths = marked.groupBy("source", "lang").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    sites = paths.groupBy("source").agg(F.sum("n").alias("site_n"), F.sum("bad").alias("site_bad"))
    n, rate, count = sites.agg(
        F.sum("site_n"), (F.sum("site_bad") + 0.5) / (F.sum("site_n") + 1), F.count(F.lit(1))
    ).first()
    rate = 0.5 if rate is None else rate
    # Method of moments: spread of the sites' rates beyond what chance alone gives.
    spread = sites.agg(F.sum((F.col("site_bad") / F.col("site_n") - rate) ** 2 * F.col("site_n"))).first()[0]
    excess = ((spread or 0.0) - count * rate * (1 - rate)) / n if n else 0.0
    strength = F.lit(max(rate * (1 - rate) / max(excess, 1e-6) - 1, 2.0))
    site = _shrunk(F.col("site_bad"), F.col("site_n"), F.lit(rate), strength)
    path = _shrunk(F.col("bad"), F.col("n"), site, strength)
    same = F.col("source").eqNullSafe(F.col("site"))
    return paths.join(sites.withColumnRenamed("source", "site"), same).select(
        "site", F.col("lang").alias("path"), (F.log(path / (1 - path)) - math.log(rate / (1 - rate))).alias(f"{trait}_shift")
    )


def classify_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> DataFrame:
    """(doc_id, low_quality, toxic, kept): probabilities from text and site for each row of ``docs``.

    A document is kept if both are below one half.  Null texts are judged by their site
    and the style of an empty text; null sources and languages are sites and paths of
    their own.  Without labels of both kinds a trait's probability is 0.  Of several labels of a document the worst ones count.
    """
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    models = train(docs, labels, sample)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def scan(rows: dict) -> dict:
        found = [features(t) for t in rows["text"]]
        scores = {t: [m.score(f) if m else -np.inf for f in found] for t, m in shared.value.items()}
        return {**{c: rows[c] for c in ("doc_id", "source", "lang")}, **scores}

    scored = map_rows(docs.select("doc_id", "source", "lang", "text"), scan, "doc_id bigint, source string, lang string, low_quality double, toxic double")
    labelled = docs.select("doc_id", "source", "lang").join(labels.select("doc_id", "quality", "toxic"), "doc_id")
    for trait in TRAITS:
        rates = site_rates(labelled, trait)
        same = F.col("source").eqNullSafe(F.col("site")) & F.col("lang").eqNullSafe(F.col("path"))
        odds = F.col(trait) + F.coalesce(f"{trait}_shift", F.lit(0.0))
        scored = scored.join(rates, same, "left").withColumn(trait, 1 / (1 + F.exp(-odds))).drop("site", "path", f"{trait}_shift")
    return scored.select("doc_id", "low_quality", "toxic", ((F.col("low_quality") < 0.5) & (F.col("toxic") < 0.5)).alias("kept"))


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Judge every document of the corpus by its text and site."""
    return classify_quality(read_corpus_table(spark, base, "documents"), read_corpus_table(spark, base, "labels"))
