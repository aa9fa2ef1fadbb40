"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

A score is the inner product of two integer vectors. Anchors and candidates meet as tiles, whose scores come from
Strassen's recursive multiplication: seven products of half-sized tiles instead of eight, on 64-bit integers, so every
sum is exact. Tiles of odd sizes are padded with zeros.

The first pass keeps each anchor's best rows of its own label. Their scores set the windows in which the second pass
looks for rows of other labels. Both keep the best few of each owner in heaps: every task has its own, and they merge by
taking the best of all. Anchors go to the tasks in blocks of bounded size, so candidates are never shuffled, and a label
that a third of all rows have is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SMALLEST_SIDE = 16
ANCHOR_TILE, CANDIDATE_TILE = 512, 2048
ANCHORS_AT_ONCE = 20_000
LOWEST = np.iinfo(np.int64).min

FOUND = "anchor long, positive long, positive_score long, id long, score long"


def row_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The inner product of every row of `left` with every row of `right`, by Strassen's recursion."""
    (rows, size), columns = left.shape, len(right)
    if min(rows, size, columns) <= SMALLEST_SIDE:
        return np.einsum("ij,kj->ik", left, right)
    if rows % 2 or size % 2 or columns % 2:
        left = np.pad(left, ((0, rows % 2), (0, size % 2)))
        right = np.pad(right, ((0, columns % 2), (0, size % 2)))
        return row_products(left, right)[:rows, :columns]
    r, s, c = rows // 2, size // 2, columns // 2
    a11, a12, a21, a22 = left[:r, :s], left[:r, s:], left[r:, :s], left[r:, s:]
    # The right side is held by rows, so its lower left quarter is the upper right one of the usual notation.
    b11, b21, b12, b22 = right[:c, :s], right[:c, s:], right[c:, :s], right[c:, s:]
    p1 = row_products(a11 + a22, b11 + b22)
    p2 = row_products(a21 + a22, b11)
    p3 = row_products(a11, b12 - b22)
    p4 = row_products(a22, b21 - b11)
    p5 = row_products(a11 + a12, b22)
    p6 = row_products(a21 - a11, b11 + b12)
    p7 = row_products(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


class Heaps:
    """The best `size` entries of each owner: highest score first, then smallest id; equal entries count once."""

    def __init__(self, owners: int, size: int):
        self.size = size
        self.owner = self.score = self.id = np.empty(0, np.int64)
        self.least = np.full(owners, LOWEST)

    def add(self, owner: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Merge more entries in; those below an owner's `least` could be left out."""
        if not len(owner):
            return
        owner, score, ids = (np.concatenate(pair) for pair in ((self.owner, owner), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, ~score, owner))
        owner, score, ids = owner[order], score[order], ids[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        owner, score, ids = owner[new], score[new], ids[new]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        best = place < self.size
        self.owner, self.score, self.id = owner[best], score[best], ids[best]
        full = place == self.size - 1
        self.least[owner[full]] = score[full]


class Anchors:
    """One block of anchors, and once they are known their positives: a row for each anchor, -1 where there are fewer."""

    def __init__(self, rows: pa.Table):
        self.id, self.label = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vector = _matrix(rows["vector"].combine_chunks())
        self.positive = self.positive_score = None

    def set_positives(self, found: pa.Table, size: int) -> None:
        place = {anchor: i for i, anchor in enumerate(self.id.tolist())}
        anchor = np.array([place[x] for x in found["anchor"].to_pylist()], np.int64)
        slot = found["place"].to_numpy() - 1
        self.positive = np.zeros((len(self.id), size), np.int64)
        # A negative score has an empty window.
        self.positive_score = np.full((len(self.id), size), -1)
        self.positive[anchor, slot] = found["id"].to_numpy()
        self.positive_score[anchor, slot] = found["score"].to_numpy()


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of integers as rows, the shorter ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(1, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _tiles(batches: Iterator[pa.RecordBatch], anchors: Anchors) -> Iterator[tuple]:
    """The scores of each tile: number of the first anchor, scores, and the candidates' ids and labels."""
    for batch in batches:
        for part in (batch.slice(start, CANDIDATE_TILE) for start in range(0, len(batch), CANDIDATE_TILE)):
            vectors = _matrix(part["vector"])
            missing = vectors.shape[1] - anchors.vector.shape[1]
            vectors = np.pad(vectors, ((0, 0), (0, max(0, -missing))))
            for first in range(0, len(anchors.id), ANCHOR_TILE):
                own = np.pad(anchors.vector[first:first + ANCHOR_TILE], ((0, 0), (0, max(0, missing))))
                yield first, row_products(own, vectors), part["id"].to_numpy(), part["label"].to_numpy()


def _found(heaps: Heaps, anchor: np.ndarray, positive: np.ndarray, positive_score: np.ndarray) -> pa.RecordBatch:
    columns = (anchor[heaps.owner], positive[heaps.owner], positive_score[heaps.owner], heaps.id, heaps.score)
    return pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["anchor", "positive", "positive_score", "id", "score"])


def _positives(anchors, size: int):
    """The best rows of each anchor's own label in one partition."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = anchors.value
        heaps = Heaps(len(own.id), size)
        for first, scores, ids, labels in _tiles(batches, own):
            some = slice(first, first + len(scores))
            good = ((own.label[some, None] == labels) & (own.id[some, None] != ids) & (scores >= heaps.least[some, None]))
            anchor, candidate = np.nonzero(good)
            heaps.add(anchor + first, scores[anchor, candidate], ids[candidate])
        nothing = np.zeros_like(own.id)
        yield _found(heaps, own.id, nothing, nothing)
    return search


def _negatives(anchors, size: int, low: int, high: int):
    """The best rows of other labels in the window of each positive, in one partition."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = anchors.value
        slots = own.positive.shape[1]
        heaps = Heaps(own.positive.size, size)
        for first, scores, ids, labels in _tiles(batches, own):
            some = slice(first, first + len(scores))
            other = own.label[some, None] != labels
            for slot in range(slots):
                target = own.positive_score[some, slot, None]
                least = np.maximum(-(-low * target // 100), heaps.least.reshape(-1, slots)[some, slot, None])
                anchor, candidate = np.nonzero(other & (scores >= least) & (scores <= high * target // 100))
                heaps.add((anchor + first) * slots + slot, scores[anchor, candidate], ids[candidate])
        yield _found(heaps, np.repeat(own.id, slots), own.positive.ravel(), own.positive_score.ravel())
    return search


def _best(found: DataFrame, size: int, *owner: str) -> DataFrame:
    """Merge the heaps of all tasks; `place` counts from 1."""
    order = Window.partitionBy(*owner).orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)


def integer_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """id, label and vector, each component times `scale` and rounded down; without rows that lack a label or a number."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score `low` to `high` percent of it.

    `vectors` has id, label and vector, as `integer_vectors` makes them. Equal scores come by smaller id. Returns anchor,
    positive, place (from 1), id, positive_score and score. An anchor without positives, or a positive with an empty window,
    has no rows. Equal rows count once. Of different rows that share an anchor's id, the one with the smallest label and
    vector is the anchor; none of them is its own positive. Shorter vectors are filled up with zeros. Scores must fit
    into 64 bits.
    """
    spark = vectors.sparkSession
    chosen = vectors.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    blocks = max(1, -(-chosen.count() // ANCHORS_AT_ONCE))

    def negatives_of(block: int) -> DataFrame:
        own = Anchors(chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow())
        found = vectors.mapInArrow(_positives(spark.sparkContext.broadcast(own), positives), FOUND)
        own.set_positives(_best(found, positives, "anchor").toArrow(), positives)
        return vectors.mapInArrow(_negatives(spark.sparkContext.broadcast(own), negatives, low, high), FOUND)

    found = reduce(DataFrame.union, (negatives_of(block) for block in range(blocks)))
    return _best(found, negatives, "anchor", "positive", "positive_score").select(
        "anchor", "positive", "place", "id", "positive_score", "score")


def mine_embeddings(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth vector, by id."""
    found = hard_negatives(integer_vectors(embeddings, "vec_id", "label", "embedding"), F.col("id") % 50 == 0)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("place").alias("rank"),
                        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
