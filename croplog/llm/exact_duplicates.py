"""Exact duplicates, found by a stream whose keyed state remembers every text ever seen.

Arriving documents pass through a streaming aggregation keyed by text digest. Its state lives in RocksDB, on disk, has
no expiry, and holds for each digest the identifier of the document that stays, where its content lies, and how many
copies came. A later delivery given the same state folder is compared with all earlier ones.

A digest alone doesn't prove equality. For each digest seen more than once, the content at the stored place is read
back and compared with the full bytes of every copy. Texts that share a digest but differ are grouped by their bytes.

Copies are counted where they are read, before they are sent on, so a text copied a million times is a few rows for the
state. Everything but the comparison works on ids and digests, and only texts with a repeated digest are shuffled for it.
Joins on the digest have nothing else to do, so adaptive execution can split one that is very frequent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from croplog.llm.words import id_and_text, likely_among, read
from croplog.session import work_dir
from croplog.streaming.sources import run_until_caught_up, use_rocksdb_state

ARRIVALS = "id long, place string, digest string"

# A delivery larger than this goes through the state in several micro-batches.
BATCH_BYTES = 16 * 2**30


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _remember(arrivals: DataFrame, state_dir: str) -> None:
    """Run the arrivals through the keyed state; each micro-batch writes the state of the digests that it touched."""
    def write_touched(touched: DataFrame, batch: int) -> None:
        touched.write.mode("overwrite").parquet(f"{state_dir}/touched/batch={batch}")

    use_rocksdb_state(arrivals.sparkSession)
    # Otherwise each partition's store reserves 4 MB of disk, however little it holds.
    arrivals.sparkSession.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    state = arrivals.groupBy("digest").agg(F.max(F.struct("id", "place")).alias("keeper"), F.count("*").alias("copies"))
    run_until_caught_up(state.writeStream.outputMode("update").foreachBatch(write_touched)
                        .option("checkpointLocation", f"{state_dir}/checkpoint"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256, state_dir: str | None = None) -> DataFrame:
    """For each document: id, keep_id (the largest id with the same text), group_size and digest.

    A null text counts as empty. Repeated rows count in group_size; a missing id is smaller than any other. With
    `state_dir`, the documents are one more delivery to that state, and keep_id and group_size cover all deliveries.
    Earlier deliveries must still lie where they were read as Parquet; for one that was not read from files, the digest
    alone decides.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "exact-duplicates")
    state_dir = state_dir or f"{folder}/state"

    def with_digest(table: DataFrame) -> DataFrame:
        return id_and_text(table, id_col, text_col, F.input_file_name().alias("place")).withColumn("digest", digest("text"))

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = with_digest(docs)
    arrivals = written(texts.select("id", "place", "digest"), "arrivals")
    arrivals.write.mode("append").parquet(f"{state_dir}/arrivals")
    _remember(spark.readStream.schema(ARRIVALS).option("maxBytesPerTrigger", BATCH_BYTES).parquet(f"{state_dir}/arrivals"),
              state_dir)
    state = written(spark.read.parquet(f"{state_dir}/touched").groupBy("digest")
                    .agg(F.max_by(F.struct("keeper", "copies"), "batch").alias("last"))
                    .select("digest", "last.keeper", "last.copies"), "last-state")

    hits = written(state.where("copies > 1").join(arrivals.select("digest").distinct(), "digest", "left_semi")
                   .select("digest", F.col("keeper.id").alias("kept_id"), F.col("keeper.place").alias("kept_place")), "hits")
    here = arrivals.select(F.col("place").alias("kept_place")).distinct()
    earlier = [row.kept_place for row in hits.where("kept_place <> ''").select("kept_place").distinct()
               .join(here, "kept_place", "left_anti").collect()]
    contents = texts.union(with_digest(spark.read.parquet(*earlier))) if earlier else texts
    kept = written(likely_among(contents, F.col("digest"), hits.select("digest")).alias("t")
                   .join(hits.alias("h"), (F.col("t.digest") == F.col("h.digest")) & (F.col("place") == F.col("kept_place"))
                         & F.col("id").eqNullSafe(F.col("kept_id")))
                   .groupBy("h.digest").agg(F.max("text").alias("kept_text")), "kept")
    different = written(likely_among(texts, F.col("digest"), hits.select("digest")).join(kept, "digest")
                        .where("text <> kept_text").select("id", "digest", "text"), "different")

    groups = different.groupBy("digest", "text").agg(F.max("id").alias("own_keep"), F.count("*").alias("own_size"))
    own = written(different.join(groups, ["digest", "text"]).select(F.col("id").alias("own_id"), "digest", "own_keep", "own_size")
                  .distinct(), "own-groups")
    fewer = written(different.groupBy("digest").agg(F.count("*").alias("n_different")), "fewer")
    return (arrivals.alias("a").join(state.join(fewer, "digest", "left").alias("s"), F.col("a.digest") == F.col("s.digest"))
            .join(own.alias("o"), F.col("id").eqNullSafe(F.col("own_id")) & (F.col("a.digest") == F.col("o.digest")), "left")
            .select("id", F.when(F.col("own_size").isNull(), F.col("keeper.id")).otherwise(F.col("own_keep")).alias("keep_id"),
                    F.coalesce("own_size", F.col("copies") - F.coalesce("n_different", F.lit(0))).alias("group_size"),
                    F.col("a.digest").alias("digest")))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, how many there are, and which one stays: that with the largest id."""
    found = exact_duplicates(read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
