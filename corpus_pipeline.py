"""The corpus pipeline: from raw documents to a cleaned, mixed training set.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.corpus import free_name, read_corpus_table
from coursepulse.llm.decontamination import remove_passages
from coursepulse.llm.mixing import mix_sources
from coursepulse.llm.near_duplicates import near_duplicate_classes
from coursepulse.llm.personal_data import redact_documents
from coursepulse.llm.quality_rules import judge_quality
from coursepulse.session import materialize


def _recount(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, brought in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def _keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a number of its own for each row, and the same rows with that number as their doc_id.

    Stages decide by row, so documents that share an id, or have none, are judged one by one.
    """
    row = free_name(docs, "row_number")
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    return numbered, numbered.withColumn("doc_id", F.col(row))


def _without(numbered: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered rows whose number isn't a doc_id of ``rejected``, without their number."""
    row = numbered.columns[-1]
    return numbered.join(rejected.select(F.col("doc_id").alias(row)), row, "left_anti").drop(row)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    numbered, by_row = _keyed(docs)
    return _without(numbered, judge_quality(by_row).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    numbered, by_row = _keyed(docs)
    return _without(numbered, near_duplicate_classes(by_row).where("doc_id <> class_id"))


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _recount(remove_passages(docs, read_corpus_table(spark, sf_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _recount(redact_documents(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat the documents of small sources toward even weights."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("personal data", redact_personal_data),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
