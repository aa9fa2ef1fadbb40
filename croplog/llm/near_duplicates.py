"""Near-duplicate documents, found by a multi-index join of MinHash signatures.

Two documents are linked when the sets of their distinct five-word shingles have a Jaccard similarity of at least the
threshold. ASCII capitals count as small letters, and a document of fewer than five words is one shingle.

1. Sketch. Each document gets a digest of its shingle set and a signature of 60 MinHash values, 16 bits of each.
   Documents with equal sets form a class at once, so thousands of copies go on as one row.
2. Multi-index. A signature is cut into 12 chunks of 5 values. If two signatures differ in at most 23 places, some
   chunk differs in at most one (12 chunks with two errors each make 24). So each chunk is indexed once for each value
   left out, and every pair within 23 differences shares one of the 60 keys. At a similarity of 0.85, one pair in
   100,000 differs in more places; at 0.8, one in 2,000.
3. Families. Each key has a centre: the document there that shares the most keys with others. All documents under keys
   with the same centre are a family, so two documents with a common key are in a common family. Each is compared with
   the centre, which joins large groups in linear time.
4. The rest. Where a family still has several components, the documents outside the largest are compared with the whole
   family, in blocks of bounded size: first by one byte from each of 240 bins of their shingles, which tells a similarity
   of 0.5 from 0.8, then those that are close to one in another component by shingle set. Only documents and links leave
   a block, never the pairs that were compared.

Links are confirmed on the full shingle sets, and the confirmed links make the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from croplog.llm.components import components
from croplog.llm.words import id_and_text, likely_among, read, window_hashes, word_hashes
from croplog.session import work_dir

SHINGLE = 5
CHUNKS, CHUNK_VALUES = 12, 5
VALUES = CHUNKS * CHUNK_VALUES
MOST_DIFFERENCES = 2 * CHUNKS - 1

# At most 255, so that a byte can count differences.
BINS = 240
BIN_EDGES = np.arange(BINS, dtype=np.uint64) * np.uint64(2**64 // BINS)

# Most documents in one comparison: by bins, then by whole shingle sets.
BLOCK_BINS = 2000
BLOCK_QUERIES, BLOCK_MEMBERS = 400, 2000

_RANDOM = np.random.default_rng(20240501)
FACTORS = _RANDOM.integers(0, 2**63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _RANDOM.integers(0, 2**63, VALUES, np.uint64)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles; the whole word sequence if there are fewer words."""
    words = word_hashes(text.lower())
    if 0 < len(words) < SHINGLE:
        return np.array([xxh3_64_intdigest(words.tobytes())], np.uint64)
    return np.unique(window_hashes(words, SHINGLE))


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value of each hash function over the set, long sets in slices."""
    smallest = np.full(VALUES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        values = np.multiply.outer(FACTORS, shingles[start:start + 4096])
        values += TERMS[:, None]
        values ^= values >> np.uint64(32)
        np.minimum(smallest, values.min(axis=1), out=smallest)
    return smallest.astype(np.uint16)


def index_keys(values: np.ndarray) -> np.ndarray:
    """One key for each chunk and each value of it that is left out; the key names both, so chunks don't mix."""
    chunks = values.astype(np.uint64).reshape(CHUNKS, CHUNK_VALUES)
    packed = np.stack([np.delete(chunks, left_out, axis=1) for left_out in range(CHUNK_VALUES)], axis=1)
    keys = np.bitwise_or.reduce(packed << np.array([0, 16, 32, 48], np.uint64), axis=2).ravel()
    return (keys ^ FACTORS) * FACTORS


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in batch["text"]:
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            signatures.append(signature(shingles).tobytes() if len(shingles) else None)
        yield pa.record_batch({"id": batch["id"], "n_shingles": pa.array(sizes, pa.int64()),
                               "set_digest": pa.array(digests, pa.binary()),
                               "signature": pa.array(signatures, pa.binary())})


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(start, 2000) for start in range(0, len(batch), 2000)):
            keys = [index_keys(np.frombuffer(s.as_py(), np.uint16)) for s in part["signature"]]
            yield pa.record_batch({
                "key": pa.array(np.concatenate(keys).view(np.int64)),
                "id": pa.array(np.repeat(part["id"].to_numpy(), VALUES))})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()).tobytes() for text in batch["text"]]
        yield pa.record_batch({"set_digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                               "shingles": pa.array(sets, pa.binary())})


def _similar(threshold: int):
    """Keeps pairs whose shared shingles make at least `threshold` percent of all their shingles."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left_set"], batch["right_set"]):
                left, right = (np.frombuffer(x.as_py(), np.uint64) for x in (left, right))
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= threshold * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return similar


def _differences() -> Column:
    """In how many places two signatures differ; a value takes two bytes."""
    place = F.sequence(F.lit(0), F.lit(VALUES - 1))
    return F.size(F.filter(place, lambda i: F.substr("left_signature", i * 2 + 1, F.lit(2))
                           != F.substr("right_signature", i * 2 + 1, F.lit(2))))


def bin_values(shingles: np.ndarray) -> np.ndarray:
    """One byte of the smallest shingle in each of 240 equal ranges of the hash values, 0 where a range has none."""
    begin = np.searchsorted(shingles, BIN_EDGES)
    filled = begin < np.append(begin[1:], len(shingles))
    values = np.zeros(BINS, np.uint8)
    values[filled] = shingles[begin[filled]] % np.uint64(255) + np.uint64(1)
    return values


def most_bin_differences(filled: np.ndarray, threshold: int) -> np.ndarray:
    """In how many bins two sets may differ that reach the threshold, five standard deviations above the mean.

    `filled` is the larger number of filled bins of the two."""
    either = np.minimum(BINS, 100 * filled / threshold)
    return either * (1 - threshold / 100) + 5 * np.sqrt(either * threshold / 100 * (1 - threshold / 100))


def _bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins = [bin_values(np.frombuffer(x.as_py(), np.uint64)).tobytes() for x in batch["shingles"]]
        yield pa.record_batch({"id": batch["id"], "bins": pa.array(bins, pa.binary())})


def _close_in_block(threshold: int):
    """The members and queries of one block that are close to one of another component, by their bins."""
    def close(block: pa.Table) -> pa.Table:
        query, component = block["is_query"].to_numpy(), block["component"].to_numpy()
        bins = np.frombuffer(b"".join(block["bins"].to_pylist()), np.uint8).reshape(-1, BINS)
        filled = np.count_nonzero(bins, axis=1)
        queries = np.flatnonzero(query)
        their_bins, their_filled, their_component = bins[queries].T.copy(), filled[queries], component[queries]
        near = np.zeros(len(query), bool)
        for member in np.flatnonzero(~query):
            differences = (their_bins != bins[member][:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
            hit = ((differences <= most_bin_differences(np.maximum(their_filled, filled[member]), threshold))
                   & (their_component != component[member]))
            near[queries[hit]] = True
            near[member] = hit.any()
        return block.select(["centre", "id"]).filter(pa.array(near))
    return close


def _links_between(threshold: int):
    """Links between the queries and the members of one block, by counting shared shingles, one member at a time."""
    def links(block: pa.Table) -> pa.Table:
        query = block["is_query"].to_numpy()
        ids, component = block["id"].to_numpy(), block["component"].to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in block["shingles"]]
        sizes = np.array([len(x) for x in sets])
        queries = np.flatnonzero(query)
        found = []
        if len(queries):
            shingles = np.concatenate([sets[i] for i in queries])
            order = np.argsort(shingles, kind="stable")
            shingles, owner = shingles[order], np.repeat(np.arange(len(queries)), sizes[queries])[order]
            for member in np.flatnonzero(~query):
                low, high = (np.searchsorted(shingles, sets[member], side) for side in ("left", "right"))
                times = high - low
                at = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
                shared = np.bincount(owner[at], minlength=len(queries))
                linked = 100 * shared >= threshold * (sizes[member] + sizes[queries] - shared)
                found += [(ids[member], ids[i]) for i in queries[linked & (component[queries] != component[member])]]
        return pa.table([pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], ["a", "b"])
    return links


class _Matcher:
    """Confirms links between classes on full shingle sets, which are made again only for those that need them.

    A class is known by a number of its own, as two texts may share a document's id.
    """

    def __init__(self, docs: DataFrame, classes: DataFrame, threshold: int, folder: str):
        self.docs, self.classes, self.threshold, self.folder = docs, classes, threshold, folder

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return df.sparkSession.read.parquet(f"{self.folder}/{name}")

    def _sets_of(self, wanted: DataFrame, name: str) -> DataFrame:
        wanted = self._written(self.classes.join(wanted.distinct(), "id", "left_semi").select("id", "first", "set_digest"),
                               f"{name}-wanted")
        documents = wanted.select(F.col("first").alias("id"))
        return self._written(likely_among(self.docs, F.col("id"), documents).join(documents, "id", "left_semi")
                             .mapInArrow(_sets, "set_digest binary, shingles binary")
                             .join(wanted, "set_digest").select("id", "shingles").dropDuplicates(["id"]), name)

    def to_centres(self, families: DataFrame) -> DataFrame:
        """Links of each family's members with its centre; most others are seen from size and signature."""
        left = self.classes.select(F.col("id").alias("a"), F.col("n_shingles").alias("left_size"),
                                   F.col("signature").alias("left_signature"))
        right = self.classes.select(F.col("id").alias("b"), F.col("n_shingles").alias("right_size"),
                                    F.col("signature").alias("right_signature"))
        pairs = families.where("centre <> id").select(F.col("centre").alias("a"), F.col("id").alias("b"))
        close = self._written(pairs.join(left, "a").join(right, "b")
                              .where(100 * F.least("left_size", "right_size")
                                     >= self.threshold * F.greatest("left_size", "right_size"))
                              .where(_differences() <= MOST_DIFFERENCES).select("a", "b"), "pairs")
        sets = self._sets_of(close.select(F.explode(F.array("a", "b")).alias("id")), "sets")
        return self._written(close.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right_set")), "b")
                             .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left_set")), "a")
                             .mapInArrow(_similar(self.threshold), "a long, b long"), "links")

    def _in_blocks(self, placed: DataFrame, payload: DataFrame, block_queries: int, block_members: int) -> GroupedData:
        """The members of each family that has several components, with their `payload`, in blocks of bounded size.

        The blocks bring all members outside the family's largest component, the queries, together with all its members.
        """
        parts = placed.groupBy("centre", "component").agg(F.count("*").alias("n"))
        largest = (parts.groupBy("centre").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("members"),
                                               F.count("*").alias("parts")).where("parts > 1")
                   .select("centre", F.col("most.component").alias("largest"),
                           F.ceil(F.col("members") / block_members).alias("member_blocks"),
                           F.ceil((F.col("members") - F.col("most.n")) / block_queries).alias("query_blocks")))
        apart = placed.join(largest, "centre")
        own_block = F.xxhash64("id")
        members = apart.select("centre", "id", "component", F.lit(False).alias("is_query"),
                               F.pmod(own_block, "member_blocks").alias("member_block"),
                               F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("query_block"))
        queries = apart.where("component <> largest").select(
            "centre", "id", "component", F.lit(True).alias("is_query"),
            F.explode(F.sequence(F.lit(0), F.col("member_blocks") - 1)).alias("member_block"),
            F.pmod(own_block, "query_blocks").alias("query_block"))
        return members.unionByName(queries).join(payload, "id").groupBy("centre", "member_block", "query_block")

    def still_apart(self, families: DataFrame, found: DataFrame) -> DataFrame:
        """Links between the components of each family that has several.

        Their bins show which documents are close to one in another component; only those are compared by shingle set.
        """
        placed = families.join(found, "id", "left").select("centre", "id", F.coalesce("component", "id").alias("component"))
        several = placed.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        placed = self._written(placed.join(several, "centre", "left_semi"), "apart")
        sets = self._sets_of(placed.select("id"), "sets-apart")
        bins = sets.mapInArrow(_bins, "id long, bins binary")
        close = self._written(self._in_blocks(placed, bins, BLOCK_BINS, BLOCK_BINS)
                              .applyInArrow(_close_in_block(self.threshold), "centre long, id long").distinct(), "close")
        return self._written(self._in_blocks(placed.join(close, ["centre", "id"], "left_semi"), sets, BLOCK_QUERIES, BLOCK_MEMBERS)
                             .applyInArrow(_links_between(self.threshold), "a long, b long"), "links-apart")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 80) -> DataFrame:
    """The near-duplicate component of each document: id, n_shingles and component (the smallest id in it).

    `threshold` is the least similarity in percent. A document without words has no shingles and stays alone, as does
    one without an id, whose component is null. Rows that share an id are one document, linked through each of its texts.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    docs = id_and_text(docs, id_col, text_col)
    (docs.mapInArrow(_sketches, "id long, n_shingles long, set_digest binary, signature binary")
     .write.parquet(f"{folder}/sketches"))
    sketches = spark.read.parquet(f"{folder}/sketches")
    (sketches.where("id is not null and set_digest is not null").groupBy("set_digest")
     .agg(F.min("id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
     .withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")
    matcher = _Matcher(docs, classes, threshold, folder)

    # Keys that only one class has can't make a pair. The centre of a key is the class that shares most keys with others.
    keys = classes.select("id", "signature").mapInArrow(_keys, "key long, id long")
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
    keys.join(shared.where("first < last"), "key").select("key", "id", "n").write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    shares = keys.groupBy("id").agg(F.sum("n").alias("shares"))
    centres = keys.join(shares, "id").groupBy("key").agg(F.max_by("id", F.struct("shares", "id")).alias("centre"))
    keys.join(centres, "key").select("centre", "id").distinct().write.parquet(f"{folder}/families")
    families = spark.read.parquet(f"{folder}/families")
    found = matcher.to_centres(families)
    found = found.union(matcher.still_apart(families, components(found)))

    copies = (sketches.where("id is not null and set_digest is not null").select("id", "set_digest")
              .join(classes.select("set_digest", "first"), "set_digest"))
    links = (found.join(classes.select(F.col("id").alias("a"), F.col("first").alias("one")), "a")
             .join(classes.select(F.col("id").alias("b"), F.col("first").alias("other")), "b").select("one", "other")
             .union(copies.select("first", "id")).where("one <> other").toDF("a", "b"))
    return (sketches.select("id", "n_shingles").join(components(links), "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 percent; the smallest id of each group is kept."""
    found = near_duplicates(read(spark, folder, "documents"), threshold=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
