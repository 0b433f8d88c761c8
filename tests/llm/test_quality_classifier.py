"""Quality classifier: held-out accuracy on made-up documents, and shrinking of site rates."""

import random

from coursepulse.llm.quality_classifier import classify_quality, site_rates, upper_share


def corpus(spark):
    """Made-up documents: insults mark toxic ones, shouted lists low quality; site s9 is mostly bad."""
    rng, docs, labels = random.Random(9), [], []
    for i in range(1500):
        site = f"s{rng.randrange(10)}"
        low, toxic = rng.random() < (0.7 if site == "s9" else 0.1), rng.random() < 0.15
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(30, 200))]
        words = [w.upper() + "!!" for w in words] if low else words
        docs.append((i, " ".join([*words, *(["Fool,"] * toxic)]), site, rng.choice(["en", None])))
        labels.append((i, int(not low), int(toxic)))
    docs += [(5000, None, None, None), (5001, "", "s1", "en"), (5001, "", "s1", "en")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string").selectExpr("*", "1 AS toxic", "1 AS kept")
    return frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_documents(spark):
    docs, labels = corpus(spark)
    truth = {r.doc_id: bool(r.quality and not r.toxic) for r in labels.collect()}
    found = classify_quality(docs, labels.where("doc_id < 1000")).collect()
    assert len(found) == 1503
    held = [r.kept == truth[r.doc_id] for r in found if 1000 <= r.doc_id < 1500]
    assert sum(held) / len(held) > 0.97


def test_sparse_sites_lean_on_the_whole(spark):
    rows = [(f"s{i % 20}", "en", 0 if i % 20 == 1 or i % 9 == 0 else 1) for i in range(4000)] + [("tiny", "en", 0)]
    shift = {r.site: r.low_quality_shift for r in site_rates(spark.createDataFrame(rows, "source string, lang string, quality int"), "low_quality").collect()}
    assert shift["s1"] > 3 > shift["tiny"] > shift["s2"]


def test_without_labels(spark):
    docs, labels = corpus(spark)
    assert classify_quality(docs, labels.limit(0)).where("kept").count() == 1503
    assert classify_quality(docs.limit(0), labels).count() == 0


def test_share_of_capitals_covers_the_whole_text():
    for text in ("", "aB", "É" + "x" * 2999, ("Ab" * 1500 + "c" * 6000) * 3, "🅰 𝐀 ß Ω" * 700):
        assert upper_share(text) == sum(map(str.isupper, text)) / max(1, len(text))
