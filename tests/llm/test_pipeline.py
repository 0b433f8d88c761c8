"""The whole pipeline over the sample corpus: every stage takes effect and clean documents stay."""

import corpus_pipeline
from coursepulse.llm.personal_data import pattern_spans


def test_stages_over_the_sample_corpus(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr("*", "1 AS hits", "2 AS own_block")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, corpus_pipeline.materialize(stage(spark, docs, tables))
        assert docs.columns[: len(columns)] == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] < counts[5]
    rows = docs.collect()
    assert all(r.n_chars == len(r.text) for r in rows)
    assert not any(pattern_spans(r.text) for r in rows)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    assert sum(labels.get(r.doc_id) == 0 for r in rows) < 0.1 * sum(q == 0 for q in labels.values())


def test_rows_that_share_an_id_or_have_none_are_judged_one_by_one(spark):
    """Made-up rows: two good texts with one id, junk with the same id, and copies and junk without an id."""
    text = lambda k: " ".join(f"{w}{k}.{i}" for i in range(70) for w in ("plain", "words"))
    junk = "buy now " * 40
    rows = [(1, text(1)), (1, text(2)), (1, junk), (None, text(3)), (None, text(3)), (None, junk), (2, None)]
    docs = spark.createDataFrame([(d, t, "en", "s", 1) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.drop_low_quality, corpus_pipeline.drop_near_duplicates):
        docs = corpus_pipeline.materialize(stage(spark, docs, ""))
    assert sorted((str(r.doc_id), r.text) for r in docs.collect()) == [("1", text(1)), ("1", text(2)), ("None", text(3))]


def test_empty_corpus(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, tables))
    assert docs.count() == 0
