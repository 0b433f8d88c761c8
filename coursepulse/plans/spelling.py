"""Probable misspellings in subtitles, with the word that was meant.

Two words are one letter apart if they agree once the same letter position is cut out of
both, or if cutting a letter out of one gives the other.  Both cases are equal keys,
and only the most frequent word of a key can be the suggestion, so words are never
compared in pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.plans.text import corpus_words
from coursepulse.session import materialize
from coursepulse.sources.tables import Tables

SHORTEST = 4
#: How many times as often the right word occurs, at least.
TIMES = 10


def misspellings(lines: DataFrame) -> DataFrame:
    """(word, n, suggestion, suggestion_n, chapters) for words with a neighbour at least ten times as frequent."""
    once = lines.select("chapter_id", "line_no", "text").dropDuplicates(["chapter_id", "line_no"])
    per_chapter = corpus_words(once, ("chapter_id",)).where(F.length("word") >= SHORTEST).groupBy("chapter_id", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(per_chapter.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("chapters")), "word-counts")

    places = F.sequence(F.lit(1), F.length("word"))
    cut = counts.select("word", "n", F.explode(places).alias("place")).withColumn(
        "rest", F.concat(F.expr("substring(word, 1, place - 1)"), F.expr("substring(word, place + 1)"))
    )
    # The least of these structs is the most frequent word, ties going to the first by code point.
    rank = F.struct((-F.col("n")).alias("minus_n"), F.col("word").alias("word"))
    replaced = cut.select("word", "n", F.min(rank).over(Window.partitionBy("rest", "place")).alias("best"))
    longer = cut.select("rest", F.col("word").alias("long"), F.col("n").alias("long_n")).distinct()
    resized = longer.join(counts.select(F.col("word").alias("rest"), "n"), "rest")
    inserted = resized.select(F.col("rest").alias("word"), "n", F.struct((-F.col("long_n")).alias("minus_n"), F.col("long").alias("word")).alias("best"))
    deleted = resized.select(F.col("long").alias("word"), F.col("long_n").alias("n"), F.struct((-F.col("n")).alias("minus_n"), F.col("rest").alias("word")).alias("best"))
    suspects = replaced.union(inserted).union(deleted).where(-F.col("best.minus_n") >= TIMES * F.col("n"))
    return suspects.groupBy("word").agg(F.min("best").alias("best")).join(counts, "word").select(
        "word", "n", F.col("best.word").alias("suggestion"), (-F.col("best.minus_n")).alias("suggestion_n"), "chapters"
    )


def subtitle_misspellings(spark: SparkSession, tables: str) -> DataFrame:
    return misspellings(Tables(spark, tables).subtitle_lines)


# Reference SQL (DuckDB): words that share the same remainder, in pairs.
SUBTITLE_MISSPELLINGS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (chapter_id, line_no) chapter_id, line_no, text FROM subtitle_lines),
w AS (SELECT chapter_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM l),
c AS (SELECT word, count(*) AS n, count(DISTINCT chapter_id) AS chapters FROM w WHERE length(word) >= 4 GROUP BY word),
p AS (SELECT word, n, unnest(range(1, length(word) + 1)) AS place FROM c),
cut AS (SELECT *, substring(word, 1, place - 1) || substring(word, place + 1) AS rest FROM p),
near AS (
  SELECT a.word, a.n, b.word AS other, b.n AS other_n FROM cut a JOIN cut b ON a.rest = b.rest AND a.place = b.place AND a.word <> b.word
  UNION SELECT a.word, a.n, b.word, b.n FROM cut a JOIN c b ON a.rest = b.word
  UNION SELECT b.word, b.n, a.word, a.n FROM cut a JOIN c b ON a.rest = b.word),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY other_n DESC, other) AS place FROM near)
SELECT r.word, r.n, other AS suggestion, other_n AS suggestion_n, chapters
FROM r JOIN c USING (word) WHERE place = 1 AND other_n >= 10 * r.n
"""
