"""The corpus pipeline: each stage removes what it should, and keeps the rest whole."""

from functools import reduce

import corpus_pipeline
from croplog.llm.decontamination import benchmark_leaks
from croplog.llm.near_duplicates import near_duplicates


def test_stages(spark, sf01, scratch):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    before, ids = docs, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, before, sf01).write.parquet(f"{scratch}/{number}")
        after = spark.read.parquet(f"{scratch}/{number}")
        if number < 4:
            assert after.columns == docs.columns and after.exceptAll(before).count() == 0
            ids.append(after.count())
            kept = after
        before = after
    assert ids == sorted(ids, reverse=True) and len(set(ids)) == 5 and ids[-1] > 0.5 * ids[0]
    assert kept.select("text").distinct().count() == kept.count()
    assert near_duplicates(kept).where("id <> component").count() == 0
    assert benchmark_leaks(kept, spark.read.parquet(f"{sf01}/benchmark.parquet")).count() == 0
    assert before.select("doc_id").distinct().join(kept, "doc_id", "left_anti").count() == 0


def test_no_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").limit(0)
    assert reduce(lambda d, stage: stage[1](spark, d, sf01), corpus_pipeline.STAGES, docs).count() == 0


def test_nothing_is_toxic_without_labels(spark, sf001, scratch):
    for table in ("documents", "labels", "benchmark"):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        (rows.limit(0) if table == "labels" else rows).write.parquet(f"{scratch}/{table}.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == docs.count()
    assert corpus_pipeline.run(spark, scratch).count() > 0


def test_one_row_of_each_text_stays(spark, sf001):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "b", "x"), (2, "b", "x"), (1, "c", "x"), (3, None, "y"), (3, "", "y"),
            (None, "a", "x"), (None, "d", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, sf001)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "a"), (0, "d"), (1, "a"), (1, "c"), (2, "b"), (3, "")]
