"""Prepares a corpus for training: drops toxic, copied, nearly copied and leaked documents, then mixes the sources.

Each stage takes the documents that the one before kept and returns those it keeps, with all their columns. The last
returns the text of the mix. `run` writes every stage as Parquet under the checkpoint folder and reads it again, so a
lost executor repeats one stage at most. Documents without an id can't be named in a verdict; only their text's
toxicity removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplog.llm.decontamination import benchmark_leaks
from croplog.llm.exact_duplicates import exact_duplicates, sha256
from croplog.llm.mixing import mixed_texts
from croplog.llm.near_duplicates import near_duplicates
from croplog.llm.toxicity import fit_on_labels
from croplog.llm.words import likely_among, read
from croplog.session import work_dir


# Shorter benchmark items also arise by chance.
SHORTEST_ITEM = 8


def _written(rows: DataFrame, name: str) -> DataFrame:
    """Rows that are used more than once, computed only once."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents without the rejected ids; only those that are likely rejected are shuffled."""
    likely = likely_among(docs, docs["doc_id"], rejected)
    return (likely_among(docs, docs["doc_id"], rejected, keep=False)
            .union(likely.join(rejected, likely["doc_id"] == rejected["id"], "left_anti")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, learned from the labelled ones, scores below one half; all, if it learned nothing."""
    model = fit_on_labels(docs, read(spark, sf_dir, "labels"))
    if not model.weights:
        return docs
    return docs.where(model.score(docs["text"]) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the one with the largest id, and one row of it if it is repeated."""
    copies = _written(exact_duplicates(docs).where("id is not null and group_size > 1").groupBy("id", "keep_id", "digest")
                      .agg(F.count("*").alias("rows")).where("id <> keep_id or rows > 1"), "exact-copies")
    # An id may also stand for another text, which stays.
    own_digest = sha256(F.coalesce(docs["text"], F.lit("")))
    same = (docs["doc_id"] == copies["id"]) & (own_digest == copies["digest"])
    doubled = copies.where("id = keep_id")
    repeated = (likely_among(docs, own_digest, doubled.select("digest")).join(doubled, same).groupBy("id", "digest")
                .agg(F.min(F.struct(*(docs[name] for name in docs.columns))).alias("row")))
    return (likely_among(docs, docs["doc_id"], copies.select("id"), keep=False)
            .union(likely_among(docs, docs["doc_id"], copies.select("id")).join(copies, same, "left_anti"))
            .union(repeated.select("row.*")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return _without(docs, _written(near_duplicates(docs).where("id <> component").select("id"), "near-copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    leaks = benchmark_leaks(docs, read(spark, sf_dir, "benchmark"), shortest_item=SHORTEST_ITEM)
    return _without(docs, _written(leaks.select("id").distinct(), "leaks"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their target weights: pieces of documents with their place in the mix."""
    return mixed_texts(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of `sf_dir` through all stages."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
