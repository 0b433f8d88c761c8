"""Subtitle corpus: word counts, the boring-word list, keywords, tf-idf and a search index.

Tokenizing is the expensive step (a regular expression over every line), so
jobs that need the per-course word counts more than once (keywords, tf-idf)
compute them once into a checkpoint and derive every exclusion and ranking from
it; left to the optimizer, each use would be pruned differently and tokenize
the corpus again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.text import word_ngrams, words
from coursepulse.operators.cosine import nearest_by_cosine
from coursepulse.operators.minhash import similar_pairs
from coursepulse.operators.topk import top_k_per_group
from coursepulse.sources.files import write_lines, write_table
from coursepulse.session import materialize
from coursepulse.sources.tables import Tables


def corpus_words(lines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: (keys..., word)."""
    return lines.select(*keys, F.explode(words("text")).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """(word, n) over every line, repeats included."""
    return corpus_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def course_word_counts(lines: DataFrame) -> DataFrame:
    """(course_id, word, n): occurrences of each word in each course."""
    return corpus_words(lines, ("course_id",)).groupBy("course_id", "word").agg(F.count(F.lit(1)).alias("n"))


def words_in_every_course(counts: DataFrame) -> DataFrame:
    """Relational division: words whose course count equals the number of courses with words.

    The course total is a scalar subquery, so the test is a plain comparison.
    """
    n_courses = counts.agg(F.countDistinct("course_id")).scalar()
    per_word = counts.groupBy("word").agg(F.count(F.lit(1)).alias("courses"))
    return per_word.where(F.col("courses") == n_courses).select("word")


def distinct_entries(boring: DataFrame) -> DataFrame:
    """Distinct entries of a word list, exactly as written."""
    return boring.select("word").distinct()


def _flag(df: DataFrame, other: DataFrame, flag: str) -> DataFrame:
    """Left join a one-column word list as a boolean ``flag`` (null when absent)."""
    return df.join(other.select("word", F.lit(True).alias(flag)), "word", "left")


def split_by_list(counts: DataFrame, boring: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word counts split into (on the list, not on the list); exact, case-sensitive matches."""
    flagged = _flag(counts, distinct_entries(boring), "listed")
    hits = flagged.where(F.col("listed").isNotNull()).select("word", "n")
    rest = flagged.where(F.col("listed").isNull()).select("word", "n")
    return hits, rest


def keywords(lines: DataFrame, boring: DataFrame, k: int = 10) -> DataFrame:
    """Each course's k most frequent words, excluding listed words and words in every course."""
    counts = materialize(course_word_counts(lines))
    flagged = _flag(_flag(counts, words_in_every_course(counts), "common"), distinct_entries(boring), "listed")
    kept = flagged.where(F.col("common").isNull() & F.col("listed").isNull())
    top = top_k_per_group(kept, ["course_id"], [F.desc("n"), "word"], k)
    return top.select("course_id", F.col("rank").cast("int").alias("rank"), "word", "n")


def course_word_weights(lines: DataFrame) -> DataFrame:
    """(course_id, word, weight) with tf * ln(N / df) as the weight of each word of a course."""
    counts = materialize(course_word_counts(lines))
    n_courses = counts.agg(F.countDistinct("course_id")).scalar()
    totals = counts.groupBy("course_id").agg(F.sum("n").alias("course_total"))
    df = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    weighted = counts.join(totals, "course_id").join(df, "word")
    weight = (F.col("n") / F.col("course_total")) * F.log(n_courses / F.col("df"))
    return weighted.select("course_id", "word", weight.alias("weight"))


def tfidf_top(lines: DataFrame, k: int = 20) -> DataFrame:
    """Per course, the k words of highest weight."""
    top = top_k_per_group(course_word_weights(lines), ["course_id"], [F.desc("weight"), "word"], k)
    return top.select("course_id", F.col("rank").cast("int").alias("rank"), "word", "weight")


def related_courses(lines: DataFrame, k: int = 5) -> DataFrame:
    """Per course, the k others whose word weights have the highest cosine with its own."""
    vectors = course_word_weights(lines).toDF("id", "term", "weight")
    return nearest_by_cosine(vectors, k).toDF("course_id", "rank", "related_course_id", "similarity")


def search_lines(lines: DataFrame, search: str, results: int = 20) -> DataFrame:
    """The ``results`` chapters in which most words of ``search`` are spoken, then most often, and where the first is."""
    wanted = words(F.lit(search))
    found = F.filter(words("text"), lambda w: F.array_contains(wanted, w))
    spoken = lines.select("chapter_id", "line_no", "start_ms", found.alias("found")).where(F.size("found") > 0).distinct()
    per_word = spoken.select("chapter_id", "start_ms", F.explode("found").alias("word")).groupBy("chapter_id", "word").agg(
        F.count(F.lit(1)).alias("hits"), F.min("start_ms").alias("first_ms")
    )
    chapters = per_word.groupBy("chapter_id").agg(
        F.count(F.lit(1)).cast("int").alias("words_found"), F.sum("hits").alias("hits"), F.min("first_ms").alias("first_ms")
    )
    best = [F.desc("words_found"), F.desc("hits"), F.asc("chapter_id")]
    rank = F.row_number().over(Window.orderBy(*best)).alias("rank")
    return chapters.orderBy(*best).limit(results).select(rank, "chapter_id", "words_found", "hits", "first_ms")


def chapter_text_stats(lines: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per catalog chapter: distinct subtitle lines, words spoken, duration and speaking rate."""
    distinct_lines = lines.distinct()  # rows equal in (chapter_id, line_no) are copies
    per_chapter = distinct_lines.groupBy("chapter_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.size(F.coalesce(words("text"), F.array()))).alias("words")
    )
    durations = chapters.groupBy("chapter_id").agg(F.max("duration_seconds").alias("duration_seconds"))
    out = durations.join(per_chapter, "chapter_id", "left").select(
        "chapter_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
        "duration_seconds",
    )
    rate = F.when(F.col("duration_seconds") != 0, F.col("words") * 60 / F.col("duration_seconds"))
    return out.withColumn("words_per_minute", rate)


def search_index(lines: DataFrame) -> DataFrame:
    """(word, course_id, chapter_id, line_no, hits): where each word is spoken.

    Rows equal in (chapter_id, line_no) are copies, so a line's words are counted within its row.
    """
    spoken = lines.distinct().select("course_id", "chapter_id", "line_no", words("text").alias("spoken"))
    each = spoken.select("*", F.explode(F.array_distinct("spoken")).alias("word"))
    hits = F.size("spoken") - F.size(F.array_remove("spoken", F.col("word")))
    return each.select("word", "course_id", "chapter_id", "line_no", hits.alias("hits"))


def write_search_index(lines: DataFrame, path: str, replace: bool = False) -> None:
    """Write the index as Parquet partitioned by the first letter of the word."""
    index = search_index(lines).withColumn("initial", F.substring("word", 1, 1))
    write_table(index, path, ["initial"], replace)


def publish_word_list(words_df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a word list as text, one word per line."""
    write_lines(words_df, "word", path, replace)


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    return count_words(Tables(spark, tables).subtitle_lines)


def boring_word_hits(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return split_by_list(count_words(t.subtitle_lines), t.boring_words)[0]


def interesting_word_count(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return split_by_list(count_words(t.subtitle_lines), t.boring_words)[1]


#: Jobs over (subtitle lines, word list).
WORD_LIST_JOBS = {
    "course_keywords": keywords,
    "boring_word_hits": lambda lines, listed: split_by_list(count_words(lines), listed)[0],
    "interesting_word_count": lambda lines, listed: split_by_list(count_words(lines), listed)[1],
}


def load_boring_words(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_entries(Tables(spark, tables).boring_words)


def derive_boring_words(spark: SparkSession, tables: str) -> DataFrame:
    counts = course_word_counts(Tables(spark, tables).subtitle_lines)
    return words_in_every_course(materialize(counts, "course-word-counts"))


def course_keywords(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return keywords(t.subtitle_lines, t.boring_words)


def course_word_tfidf(spark: SparkSession, tables: str) -> DataFrame:
    return tfidf_top(Tables(spark, tables).subtitle_lines)


def related_courses_by_subtitles(spark: SparkSession, tables: str) -> DataFrame:
    """Courses to suggest beside each course, found without any viewing data."""
    return related_courses(Tables(spark, tables).subtitle_lines)


def chapter_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return chapter_text_stats(t.subtitle_lines, t.chapters)


def subtitle_search_index(spark: SparkSession, tables: str) -> DataFrame:
    return search_index(Tables(spark, tables).subtitle_lines)


def subtitle_search(spark: SparkSession, tables: str, search: str = "driver partition shuffle", results: int = 20) -> DataFrame:
    return search_lines(Tables(spark, tables).subtitle_lines, search, results)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_WORDS_CTE = r"""
w AS (SELECT course_id, unnest(regexp_extract_all(lower(text), '\pL+')) AS word FROM subtitle_lines),
cw AS (SELECT course_id, word, count(*) AS n FROM w GROUP BY ALL),
common AS (
  SELECT word FROM cw GROUP BY word HAVING count(*) = (SELECT count(DISTINCT course_id) FROM cw))
"""

WORD_COUNT_SQL = f"WITH {_WORDS_CTE} SELECT word, count(*) AS n FROM w GROUP BY word"

BORING_WORD_HITS_SQL = f"""
WITH {_WORDS_CTE} SELECT word, count(*) AS n FROM w WHERE word IN (SELECT word FROM boring_words) GROUP BY word
"""

INTERESTING_WORD_COUNT_SQL = f"""
WITH {_WORDS_CTE}
SELECT word, count(*) AS n FROM w WHERE word NOT IN (SELECT word FROM boring_words) GROUP BY word
"""

LOAD_BORING_WORDS_SQL = "SELECT DISTINCT word FROM boring_words"

DERIVE_BORING_WORDS_SQL = f"WITH {_WORDS_CTE} SELECT word FROM common"

COURSE_KEYWORDS_SQL = f"""
WITH {_WORDS_CTE},
kept AS (SELECT * FROM cw WHERE word NOT IN (SELECT word FROM common) AND word NOT IN (SELECT word FROM boring_words)),
r AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY n DESC, word) AS rank FROM kept)
SELECT course_id, rank::INTEGER AS rank, word, n FROM r WHERE rank <= 10
"""

COURSE_WORD_TFIDF_SQL = f"""
WITH {_WORDS_CTE},
t AS (SELECT course_id, sum(n) AS total FROM cw GROUP BY course_id),
d AS (SELECT word, count(*) AS df FROM cw GROUP BY word),
x AS (
  SELECT cw.course_id, cw.word,
         (cw.n / t.total) * ln((SELECT count(DISTINCT course_id) FROM cw) / d.df) AS weight
  FROM cw JOIN t USING (course_id) JOIN d USING (word)),
r AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY weight DESC, word) AS rank FROM x)
SELECT course_id, rank::INTEGER AS rank, word, weight FROM r WHERE rank <= 20
"""

RELATED_COURSES_BY_SUBTITLES_SQL = f"""
WITH {_WORDS_CTE},
t AS (SELECT course_id, sum(n) AS total FROM cw GROUP BY course_id),
d AS (SELECT word, count(*) AS df FROM cw GROUP BY word),
x AS (
  SELECT cw.course_id, cw.word,
         (cw.n / t.total) * ln((SELECT count(DISTINCT course_id) FROM cw) / d.df) AS weight
  FROM cw JOIN t USING (course_id) JOIN d USING (word)),
l AS (SELECT course_id, sqrt(sum(weight * weight)) AS length FROM x GROUP BY course_id),
p AS (SELECT a.course_id, b.course_id AS related_course_id, sum(a.weight * b.weight) AS product
      FROM x a JOIN x b USING (word) WHERE a.course_id <> b.course_id GROUP BY ALL),
s AS (SELECT p.course_id, related_course_id, round(product / (a.length * b.length), 9) AS similarity
      FROM p JOIN l a USING (course_id) JOIN l b ON b.course_id = related_course_id WHERE product > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, related_course_id) AS rank FROM s WHERE similarity > 0)
SELECT course_id, rank::INTEGER AS rank, related_course_id, similarity FROM r WHERE rank <= 5
"""

CHAPTER_WORD_COUNTS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (chapter_id, line_no) * FROM subtitle_lines),
s AS (
  SELECT chapter_id, count(*) AS lines, sum(len(regexp_extract_all(lower(coalesce(text, '')), '\pL+'))) AS words
  FROM l GROUP BY chapter_id),
c AS (SELECT chapter_id, max(duration_seconds) AS duration_seconds FROM chapters GROUP BY chapter_id)
SELECT c.chapter_id, coalesce(s.lines, 0) AS lines, coalesce(s.words, 0)::BIGINT AS words, c.duration_seconds,
       CASE WHEN c.duration_seconds <> 0 THEN coalesce(s.words, 0) * 60 / c.duration_seconds END AS words_per_minute
FROM c LEFT JOIN s USING (chapter_id)
"""

SUBTITLE_SEARCH_INDEX_SQL = r"""
WITH w AS (
  SELECT course_id, chapter_id, line_no, unnest(regexp_extract_all(lower(text), '\pL+')) AS word
  FROM (SELECT DISTINCT * FROM subtitle_lines))
SELECT word, course_id, chapter_id, line_no, count(*)::INTEGER AS hits FROM w GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Near-duplicate chapters
# ---------------------------------------------------------------------------


def chapter_trigrams(lines: DataFrame) -> DataFrame:
    """Distinct (chapter_id, gram): word 3-grams within each distinct subtitle line."""
    distinct_lines = lines.distinct()  # rows equal in (chapter_id, line_no) are copies
    tokens = distinct_lines.select("chapter_id", words("text").alias("w"))
    grams = tokens.select("chapter_id", F.explode(word_ngrams(F.col("w"), 3)).alias("gram"))
    return grams.distinct()


def near_duplicates(lines: DataFrame, threshold: float = 0.8) -> DataFrame:
    pairs = similar_pairs(chapter_trigrams(lines), "chapter_id", "gram", threshold)
    return pairs.select(F.col("a").alias("chapter_a"), F.col("b").alias("chapter_b"), "jaccard")


def near_duplicate_chapters(spark: SparkSession, tables: str) -> DataFrame:
    return near_duplicates(Tables(spark, tables).subtitle_lines)


NEAR_DUPLICATE_CHAPTERS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (chapter_id, line_no) chapter_id, regexp_extract_all(lower(text), '\pL+') AS w
           FROM subtitle_lines),
g AS (
  SELECT DISTINCT chapter_id, w[i] || ' ' || w[i + 1] || ' ' || w[i + 2] AS gram
  FROM (SELECT chapter_id, w, unnest(range(1, len(w) - 1)) AS i FROM l WHERE len(w) >= 3)),
s AS (SELECT chapter_id, count(*) AS size FROM g GROUP BY chapter_id),
i AS (SELECT a.chapter_id AS chapter_a, b.chapter_id AS chapter_b, count(*) AS inter
      FROM g a JOIN g b ON a.gram = b.gram AND a.chapter_id < b.chapter_id GROUP BY ALL)
SELECT chapter_a, chapter_b, inter / (sa.size + sb.size - inter) AS jaccard
FROM i JOIN s sa ON sa.chapter_id = chapter_a JOIN s sb ON sb.chapter_id = chapter_b
WHERE inter / (sa.size + sb.size - inter) >= 0.8
"""

SUBTITLE_SEARCH_SQL = r"""
WITH l AS (SELECT DISTINCT ON (chapter_id, line_no) * FROM subtitle_lines),
w AS (SELECT chapter_id, start_ms, unnest(regexp_extract_all(lower(text), '\pL+')) AS word FROM l)
SELECT (row_number() OVER (ORDER BY count(DISTINCT word) DESC, count(*) DESC, chapter_id))::INTEGER AS rank, chapter_id,
       count(DISTINCT word)::INTEGER AS words_found, count(*) AS hits, min(start_ms) AS first_ms
FROM w WHERE word IN ('driver', 'partition', 'shuffle') GROUP BY chapter_id ORDER BY rank LIMIT 20
"""
