"""URL filters: fixed rules, and a tree of path templates judged by the pages that rules decide.

Paths are cut into segments and generalised from a host down: digits become ``#``, and where many
segments branch off, those whose share of blocked pages doesn't differ from that of all are merged into
``*``, with everything below them.  Going down, each template's share is smoothed
toward that of its parent, a host's toward that of all pages.  Pages without a rule get the
verdict of their template.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.corpus import read_corpus_table
from coursepulse.session import materialize

#: (host, path, verdict): a rule holds for its host and subdomains where the path starts with its own.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(pages: DataFrame) -> DataFrame:
    """(page_id, host, path); both are empty for a null url or one without ``://``."""
    rest = F.coalesce(F.get(F.split("url", "://", 2), F.lit(1)), F.lit(""))
    return pages.select("page_id", rest.alias("rest")).select(
        "page_id",
        F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), UPPER, LOWER).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def _first_rule(rules: tuple, result) -> Column:
    """``result`` of the longest rule that fits, as one expression; null if none does."""
    chosen = F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        chosen = F.when(fits, result(host, path, verdict)).otherwise(chosen)
    return chosen


def _generalised(branches: DataFrame, varied: int) -> DataFrame:
    """Add ``name`` to the branches (node, segment, judged, blocked) below each node: the segment, or ``*``.

    Where a node has at least ``varied`` branches, those whose share of blocked pages doesn't differ from that of all of
    them beyond chance are one variable segment.
    """
    crowded = branches.groupBy("node").agg(
        F.count(F.lit(1)).alias("n"), F.sum("judged").alias("all_judged"), F.sum("blocked").alias("all_blocked")
    ).where(F.col("n") >= varied)
    rate = F.col("all_blocked") / F.greatest("all_judged", F.lit(1))
    gap = F.abs(F.col("blocked") - F.col("judged") * rate) / F.sqrt(F.col("judged") * rate * (1 - rate) + 0.25)
    return branches.join(crowded, "node", "left").withColumn("name", F.when(gap < 3, "*").otherwise(F.col("segment"))).drop("n", "all_judged", "all_blocked")


def path_templates(paths: DataFrame, varied: int, strength: float, levels: int) -> DataFrame:
    """(host, segments, template, blocked_share) for distinct paths with ``judged`` and ``blocked`` counts.

    The tree is built from the hosts down.  Branches that became one are pooled before the next
    level is looked at, so pages of one shape share a template whatever stands in its variable segments.
    """
    total = paths.agg((F.coalesce(F.sum("blocked"), F.lit(0)) + 1) / (F.coalesce(F.sum("judged"), F.lit(0)) + 2)).first()[0]
    open_ = paths.select("host", "segments", "judged", "blocked", F.lit(0).cast("long").alias("node"), F.array().cast("array<string>").alias("names"), F.lit(float(total)).alias("share"))
    finished = []
    for level in range(levels + 1):
        segment = F.get("segments", F.lit(level - 1)) if level else F.col("host")
        here = open_.withColumn("segment", segment)
        branches = here.groupBy("node", "segment").agg(F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked"), F.first("share").alias("above"))
        branches = materialize(_generalised(branches, varied) if level else branches.withColumn("name", F.col("segment")), "url-branches")
        pooled = branches.groupBy("node", "name").agg(((F.sum("blocked") + strength * F.first("above")) / (F.sum("judged") + strength)).alias("share"))
        named = branches.select("node", "segment", "name").join(pooled, ["node", "name"])
        following = here.drop("share").join(named, ["node", "segment"]).select(
            "host", "segments", "judged", "blocked", F.xxhash64("node", "name").alias("node"), F.concat("names", F.array("name")).alias("names"), "share"
        )
        following = materialize(following, "url-paths")
        ended = (F.size("segments") <= level) | F.lit(level == levels)
        finished.append(following.where(ended))
        open_ = following.where(~ended)
        if open_.isEmpty():
            break
    template = F.array_join(F.slice("names", F.lit(2), F.size("names")), "/")
    return reduce(DataFrame.unionByName, finished).select("host", "segments", template.alias("template"), F.col("share").alias("blocked_share"))


def judge_urls(
    pages: DataFrame, rules: tuple = RULES, threshold: float = 0.7, varied: int = 10, strength: float = 5.0, levels: int = 12
) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, blocked_share) for each row of ``pages`` (page_id, url).

    ``rule`` names the longest fitting rule, or is null where the page's template
    decides: it is blocked from a smoothed share of ``threshold`` on.  ``varied`` is the least
    number of different segments that can become ``*``; ``strength`` is how many
    pages the parent's share counts for.  Paths with more than ``levels`` segments share the template of their first ones.
    """
    segments = F.filter(F.split(F.regexp_replace("path", "[0-9]+", "#"), "/"), lambda s: s != "")
    split = split_url(pages).withColumns({
        "rule": _first_rule(rules, lambda host, path, _: F.lit(host + path)),
        "ruled": _first_rule(rules, lambda host, path, verdict: F.lit(verdict)),
        "segments": segments,
    })
    paths = split.groupBy("host", "segments").agg(
        F.count("ruled").alias("judged"), F.count_if(F.col("ruled") == "block").alias("blocked")
    )
    learned = path_templates(materialize(paths, "url-paths"), varied, strength, levels)
    by_template = F.when(F.col("blocked_share") >= threshold, "block").otherwise("allow")
    return split.join(learned, ["host", "segments"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_template).alias("verdict"),
        "template", "blocked_share",
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return judge_urls(read_corpus_table(spark, base, "pages"))
