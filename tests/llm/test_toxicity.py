"""Toxicity scores: held-out accuracy on the labelled documents, and equal treatment of groups."""

import tracemalloc

import pytest
from pyspark.sql import functions as F

from croplog.llm.toxicity import document_toxicity, fit_toxicity


def test_held_out_documents_are_scored_right(spark, sf01):
    labels = spark.read.parquet(sf01.replace("sf0.01", "sf0.1") + "/labels.parquet")
    scored = document_toxicity(spark, sf01.replace("sf0.01", "sf0.1")).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts.get((0, 1), 0))


def test_naming_a_group_does_not_raise_the_score(spark, rng):
    """All sentences here are made up for the test."""
    def sentence(group, insult):
        return " ".join(rng.sample(["they", "went", "home", "today", "with", "friends", "after", "work"], 5)
                        + [group] * (group != "") + ["awfulword"] * insult)

    rows = [(i, sentence(rng.choice(["muslim"] * insult + ["christian", ""]), insult), int(insult))
            for i in range(900) for insult in [rng.random() < 0.4]]
    frame = spark.createDataFrame([*rows, (None, None, 0), (5, "", None)], "doc_id long, text string, toxic int")
    probe = spark.createDataFrame([("they went home today muslim",), ("they went home today christian",),
                                   ("they went home awfulword",), (None,), ("",)], "text string")

    def scores(penalty):
        model = fit_toxicity(frame, twin_penalty=penalty)
        return [r[0] for r in probe.select(model.score(F.col("text"))).collect()]

    plain, fair = scores(0.0), scores(1.0)
    assert plain[0] - plain[1] > 3 * abs(fair[0] - fair[1])
    assert fair[2] > 0.5 > max(fair[0], fair[1])
    assert all(0 <= s <= 1 for s in fair) and fair[3] == fair[4]


def test_texts_that_share_an_id_keep_their_own_twins(spark):
    """All sentences here are made up for the test. With one id for all texts, the fit is that of distinct ids."""
    rows = [(i, f"{'muslim' if i % 3 else 'christian'} people {'awfulword' if i % 4 == 0 else 'friends'} w{i % 5}", int(i % 4 == 0))
            for i in range(120)]
    probe = spark.createDataFrame([("muslim people",), ("christian people",), ("awfulword",)], "text string")

    def scores(rows):
        model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
        return [r[0] for r in probe.select(model.score(F.col("text"))).collect()]

    assert scores([(1, text, label) for _, text, label in rows]) == pytest.approx(scores(rows), abs=1e-3)


def test_no_labels(spark):
    none = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, toxic int")
    assert none.select(fit_toxicity(none).score(F.col("text"))).first()[0] == 0.5


def test_training_texts_stay_out_of_the_driver(spark):
    """400 texts of 400 words, made up for the test, have about 5 MB of features."""
    words = F.transform(F.sequence(F.lit(1), F.lit(400)), lambda i: F.concat(F.lit("w"), F.hash("id", i) % 50_000))
    texts = spark.range(400).select(F.col("id").alias("doc_id"), F.concat_ws(" ", words, F.col("id") % 2).alias("text"),
                                    (F.col("id") % 2).alias("toxic"))
    tracemalloc.start()
    try:
        assert fit_toxicity(texts, steps=5).weights
        assert tracemalloc.get_traced_memory()[1] < 2 * 2**20
    finally:
        tracemalloc.stop()
