"""Ranked lexical search of many queries at once, with hashed max-sketches.

A term's impact in a document grows with its frequency there and shrinks with the document's length. A score is the sum
of the impacts of the query's terms, each times the term's weight in the corpus.

1. Sketch. Each document's terms are hashed to coordinates, and each coordinate keeps the greatest impact among its terms.
   It is held as the term frequency that gives it, so a sketch stays valid while the corpus grows. Longer documents
   have more coordinates.
2. Bounds. The terms of all queries are looked up in all sketches, a batch at a time. As a coordinate holds no less than
   the impact of any of its terms, the weighted sum is an upper bound of the score.
3. Threshold. The documents with the highest bounds are scored exactly. The last score among a query's first `k` is its
   threshold: nothing below it can be in the result.
4. Rest. Each task takes its documents by descending bound and scores them exactly, until the next bound is below the
   threshold, which rises on the way. Every document has a bound, so none is missed.

Queries go to the tasks in blocks of bounded size, and texts are never shuffled, apart from the few behind a threshold.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from croplog.llm.words import id_and_text, read
from croplog.session import work_dir

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are made small.
TERM_BYTES = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c >= 128 else 32 for c in range(256))

COORDINATES_PER_TERM = 8
# A coordinate of this frequency stands for any higher one too, and so for the greatest impact there is.
FULL = 255
GREATEST_IMPACT = 1_000_000

BLOCK_BYTES = 1_000_000
LOOKUPS_AT_ONCE = 4_000_000

INDEX = "id long, length long, sketch binary, text binary"


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def impact(frequency: int, norm: int) -> int:
    return 1_000_000_000 * frequency // (1000 * frequency + 8 * norm)


def sketch(counts: Counter) -> np.ndarray:
    """The greatest frequency at each coordinate; their number is a power of two."""
    out = np.zeros(1 << (COORDINATES_PER_TERM * len(counts)).bit_length(), np.uint8)
    at = np.fromiter(map(xxh3_64_intdigest, counts), np.uint64, len(counts)) & np.uint64(len(out) - 1)
    np.maximum.at(out, at, np.minimum(np.fromiter(counts.values(), np.int64, len(counts)), FULL).astype(np.uint8))
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(start, 1000) for start in range(0, len(batch), 1000)):
            counts = [Counter(terms(text.as_py())) for text in part["text"]]
            yield pa.record_batch({"id": part["id"], "length": pa.array([c.total() for c in counts], pa.int64()),
                                   "sketch": pa.array([sketch(c).tobytes() for c in counts], pa.binary()), "text": part["text"]})


class Queries:
    """One block of queries with the weights of their terms, and the corpus's average length."""

    def __init__(self, found: dict[int | None, set[bytes]], documents: int, length: int, frequencies: dict[bytes, int]):
        self.documents, self.length = documents, max(1, length)
        weights = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1))) for term, count in frequencies.items()}
        weighted = [(item, {term: weights[term] for term in own if weights.get(term)}) for item, own in found.items()]
        self.items, self.weights = zip(*[pair for pair in weighted if pair[1]] or [(None, {b"": 0})])
        hashes = [xxh3_64_intdigest(term) for own in self.weights for term in own]
        self.hashes = np.array(hashes, np.uint64)
        self.term_weights = np.array([weight for own in self.weights for weight in own.values()], np.float64)
        self.starts = np.cumsum([0] + [len(own) for own in self.weights[:-1]])
        self.thresholds = np.ones(len(self.items))

    def norm(self, length: int) -> int:
        return 10 + 90 * length * self.documents // self.length

    def bounds(self, part: pa.RecordBatch) -> np.ndarray:
        """No score is above its bound: a row for each document, a column for each query."""
        sketches = [np.frombuffer(x.as_buffer(), np.uint8) for x in part["sketch"]]
        norms = np.array([self.norm(length) for length in part["length"].to_pylist()], np.float64)
        widths = np.array([len(x) for x in sketches])
        out = np.empty((len(sketches), len(self.items)))
        for width in np.unique(widths):
            same = np.flatnonzero(widths == width)
            peaks = np.stack([sketches[i] for i in same]).astype(np.float64)
            impacts = 1_000_000_000 * peaks / (1000 * peaks + 8 * norms[same, None])
            impacts[peaks == FULL] = GREATEST_IMPACT
            looked_up = impacts[:, self.hashes & np.uint64(width - 1)] * self.term_weights
            out[same] = np.add.reduceat(looked_up, self.starts, axis=1)
        # The sums are rounded, by far less than this.
        return out * (1 + 1e-9)

    def parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, LOOKUPS_AT_ONCE // len(self.hashes))
        for batch in batches:
            yield from (batch.slice(start, size) for start in range(0, len(batch), size))

    def score(self, query: int, counts: Counter, norm: int) -> int:
        return sum(weight * impact(counts[term], norm) for term, weight in self.weights[query].items() if term in counts)


def _document_frequencies(vocabulary):
    """In how many documents each known term occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(vocabulary.value.intersection(terms(text.as_py())))
        yield pa.record_batch({"term": pa.array(found.keys(), pa.binary()), "documents": pa.array(found.values(), pa.int64())})
    return count


def _highest_bounds(queries, k: int):
    """The `k` documents with the highest bounds for each query, in one partition."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = queries.value
        rows, best = np.zeros((k, len(own.items)), np.int64), np.zeros((k, len(own.items)))
        for part in own.parts(batches):
            bounds = np.concatenate([best, own.bounds(part)])
            numbers = np.concatenate([rows, np.broadcast_to(part["row"].to_numpy()[:, None], (len(part), len(own.items)))])
            order = np.argpartition(-bounds, k - 1, axis=0)[:k]
            rows, best = np.take_along_axis(numbers, order, 0), np.take_along_axis(bounds, order, 0)
        query = np.broadcast_to(np.arange(len(own.items)), best.shape)[best > 0]
        yield pa.record_batch({"query": pa.array(query), "row": pa.array(rows[best > 0]), "bound": pa.array(best[best > 0])})
    return search


def _exact(queries):
    """Exact scores of given pairs of a query and a text."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [queries.value.score(query.as_py(), Counter(terms(text.as_py())), queries.value.norm(length.as_py()))
                      for query, text, length in zip(batch["query"], batch["text"], batch["length"])]
            yield pa.record_batch({"query": batch["query"], "score": pa.array(scores, pa.int64())})
    return score


def _rescored(queries, k: int):
    """The best `k` documents of each query in one partition: exact scores by descending bound, until the threshold."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = queries.value
        best: list[list[tuple]] = [[] for _ in own.items]
        least = own.thresholds.copy()
        for part in own.parts(batches):
            bounds, read_texts = own.bounds(part), {}
            ids, lengths = part["id"].to_pylist(), part["length"].to_pylist()
            for query in np.flatnonzero((bounds >= least).any(axis=0)):
                hopeful = np.flatnonzero(bounds[:, query] >= least[query])
                for doc in hopeful[np.argsort(-bounds[hopeful, query])].tolist():
                    if bounds[doc, query] < least[query]:
                        break
                    if doc not in read_texts:
                        read_texts[doc] = Counter(terms(part["text"][doc].as_py()))
                    score = own.score(query, read_texts[doc], own.norm(lengths[doc]))
                    if score >= least[query]:
                        # Of equal scores the smallest id is the best, and a missing id the worst.
                        last = math.inf if ids[doc] is None else ids[doc]
                        (heapq.heappush if len(best[query]) < k else heapq.heappushpop)(best[query], (score, -last))
                        if len(best[query]) == k:
                            least[query] = max(least[query], best[query][0][0])
        found = [(item, None if last == -math.inf else -last, score)
                 for item, heap in zip(own.items, best) for score, last in heap]
        yield pa.record_batch([pa.array([row[i] for row in found], pa.int64()) for i in range(3)], ["item", "id", "score"])
    return search


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The sketch of each document beside its text, written once for any number of searches."""
    path = work_dir(docs.sparkSession, "lexical-index")
    (id_and_text(docs, id_col, text_col).mapInArrow(_sketches, INDEX)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def search(index: DataFrame, queries: DataFrame, id_col: str = "item_id", text_col: str = "text", k: int = 10) -> DataFrame:
    """The `k` best documents of each query: item, rank (from 1), id and score; equal scores come by smaller id.

    Only scores above 0 count, so a query without a term of the corpus has no rows; null texts have no terms. Query rows
    that share an id are one query with the terms of all. Each document row is ranked, also where ids repeat; a missing
    id comes last among equal scores.
    """
    spark = index.sparkSession
    documents, length = index.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    items = id_and_text(queries, id_col, text_col)
    blocks = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES

    def results_of(block: int) -> DataFrame:
        asked: dict[int | None, set[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect():
            asked.setdefault(row.id, set()).update(terms(bytes(row.text)))
        vocabulary = spark.sparkContext.broadcast(frozenset().union(*asked.values()))
        counted = (index.select("text").mapInArrow(_document_frequencies(vocabulary), "term binary, documents long")
                   .groupBy("term").agg(F.sum("documents")).collect())
        own = Queries(asked, documents, length, {bytes(term): count for term, count in counted})

        shared = spark.sparkContext.broadcast(own)
        likely = (index.select("row", "length", "sketch").mapInArrow(_highest_bounds(shared, k), "query long, row long, bound double")
                  .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound"), "row")))
                  .where(F.col("place") <= k).select("query", "row"))
        # No more than `k` rows for each query of the block.
        scores = (index.select("row", "length", "text").join(F.broadcast(likely), "row").select("query", "text", "length")
                  .mapInArrow(_exact(shared), "query long, score long").groupBy("query").agg(F.min("score"), F.count("*")))
        for query, score, count in scores.collect():
            if count == k:
                own.thresholds[query] = max(1, score)
        return index.select("id", "length", "sketch", "text").mapInArrow(
            _rescored(spark.sparkContext.broadcast(own), k), "item long, id long, score long")

    found = reduce(DataFrame.union, (results_of(block) for block in range(blocks)))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "id", "score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = search(build_index(read(spark, folder, "documents")), read(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
