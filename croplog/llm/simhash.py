"""Near-duplicate documents by SimHash, found with a generalised pigeonhole index.

A document's fingerprint has 64 bits. Each of its three-word shingles votes with the bits of its XXH64, and a bit is set
if more than half of the votes say so. Documents are linked when their fingerprints differ in at most three bits.

The bits are dealt into parts. If two fingerprints differ in at most three bits, and each part is given a radius so that
the radii plus one add up to four, then in some part the two differ by no more than its radius. The radii may be unequal,
and a radius of -1 leaves a part out.

1. Bits that go together in the corpus come into one part, so that the other parts tell fingerprints apart better.
2. For each fingerprint, dynamic programming chooses the radii with the least cost, from how many fingerprints have each
   value of a part. A value that very many share is so probed less widely, or not at all.
3. Every fingerprint looks up all values within its radii, and each hit is verified on the full 64 bits inside the join.

Only distinct fingerprints are indexed, so copies cost nothing, and verified links make the components. Larger corpora
get fewer and wider parts. No link is lost with any choice of parts and radii.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from croplog.llm.components import components
from croplog.llm.words import id_and_text, read
from croplog.session import work_dir

BITS = 64
SHINGLE = 3
SEED = 42
MOST_DIFFERENCES = 3

LARGEST_RADIUS = 2
# Counts of part values are kept in so many buckets, a prime, whatever the size of the corpus.
BUCKETS = 65_521
# A looked-up value costs about as much as comparing this many fingerprints.
LOOKUP_COST = 100
AT_ONCE = 4096


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's shingles, repeats included; ASCII capitals count as small letters."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE)))) if len(words) >= SHINGLE else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], np.uint64)
    votes = sum(bits_of(hashes[start:start + AT_ONCE]).sum(axis=0, dtype=np.int64) for start in range(0, len(hashes), AT_ONCE))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def bits_of(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each value, the lowest bit first."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch["text"]], np.uint64)
        yield pa.record_batch({"id": batch["id"], "fingerprint": pa.array(found.view(np.int64))})


def _set_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many fingerprints have both of two bits set, for all pairs of bits."""
    both = np.zeros((BITS, BITS), np.int64)
    for batch in batches:
        bits = bits_of(batch["fingerprint"].to_numpy().view(np.uint64)).astype(np.float32)
        both += (bits.T @ bits).astype(np.int64)
    one, other = np.indices(both.shape)
    yield pa.record_batch({"one": pa.array(one.ravel()), "other": pa.array(other.ravel()), "both": pa.array(both.ravel())})


def correlations(both: np.ndarray, total: int) -> np.ndarray:
    """The absolute correlation of each pair of bits; a bit that never changes has none."""
    mean = both.diagonal() / total
    spread = np.sqrt(mean * (1 - mean))
    scale = np.outer(spread, spread)
    return np.abs(np.divide(both / total - np.outer(mean, mean), scale, out=np.zeros_like(scale), where=scale > 0))


def deal_bits(correlated: np.ndarray, parts: int) -> list[np.ndarray]:
    """Parts of about equal width, each grown from one bit by those that go with it most."""
    free, dealt = set(range(BITS)), []
    for part in range(parts):
        width = len(free) // (parts - part)
        own = [max(sorted(free), key=lambda bit: correlated[bit, sorted(free)].sum())]
        free.remove(own[0])
        while len(own) < width:
            own.append(max(sorted(free), key=lambda bit: correlated[bit, own].sum()))
            free.remove(own[-1])
        dealt.append(np.array(sorted(own), np.uint64))
    return dealt


def part_count(fingerprints: int) -> int:
    """Two to four parts, whichever needs the least work if all values were equally frequent."""
    def work(parts: int) -> float:
        width = BITS // parts
        lookups = parts + (MOST_DIFFERENCES + 1 - parts) * width
        return lookups * (LOOKUP_COST + fingerprints / 2**width)
    return min((4, 3, 2), key=work)


def part_values(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The value of one part: its bits, moved together."""
    out = np.zeros(len(fingerprints), np.uint64)
    for place, bit in enumerate(bits):
        out |= (fingerprints >> bit & np.uint64(1)) << np.uint64(place)
    return out


def changes(width: int, radius: int) -> np.ndarray:
    """All ways to change exactly `radius` of the lowest `width` bits, to be combined by exclusive or."""
    return np.array([sum(1 << bit for bit in chosen) for chosen in combinations(range(width), radius)], np.uint64)


def allocate(costs: np.ndarray) -> np.ndarray:
    """The cheapest radius of each part, by dynamic programming; `costs` is by fingerprint, part and radius plus one."""
    count, parts, steps = costs.shape
    goal = MOST_DIFFERENCES + 1
    least = np.full((count, goal + 1), np.inf)
    least[:, 0] = 0
    chosen = []
    for part in range(parts):
        options = np.full((steps, count, goal + 1), np.inf)
        for step in range(steps):
            options[step, :, step:] = least[:, :goal + 1 - step] + costs[:, part, step, None]
        chosen.append(options.argmin(axis=0))
        least = options.min(axis=0)
    radii, left = np.empty((count, parts), np.int64), np.full(count, goal)
    for part in reversed(range(parts)):
        step = chosen[part][np.arange(count), left]
        radii[:, part] = step - 1
        left -= step
    return radii


class PigeonholeIndex:
    """How fingerprints are cut into parts, and about how many of them have each value of a part."""

    def __init__(self, parts: list[np.ndarray], counts: np.ndarray | None = None):
        self.parts, self.counts = parts, counts
        self.changes = [[changes(len(bits), radius) for radius in range(LARGEST_RADIUS + 1)] for bits in parts]

    def _rows(self, found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        part = np.repeat([part for part, *_ in found], [len(values) for _, values, _ in found])
        values, owners = (np.concatenate([x[i] for x in found]).view(np.int64) for i in (1, 2))
        return pa.record_batch({"part": pa.array(part, pa.int32()), "value": pa.array(values), "fingerprint": pa.array(owners)})

    def _batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            yield from (values[start:start + AT_ONCE] for start in range(0, len(values), AT_ONCE))

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each fingerprint under its value of every part."""
        for own in self._batches(batches):
            yield self._rows([(part, part_values(own, bits), own) for part, bits in enumerate(self.parts)])

    def costs(self, values: list[np.ndarray]) -> np.ndarray:
        costs = np.zeros((len(values[0]), len(self.parts), LARGEST_RADIUS + 2))
        for part, own in enumerate(values):
            for radius, changed in enumerate(self.changes[part]):
                found = self.counts[part][(own[:, None] ^ changed) % np.uint64(BUCKETS)].sum(axis=1)
                costs[:, part, radius + 1] = costs[:, part, radius] + found + LOOKUP_COST * len(changed)
        return costs

    def lookups(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each fingerprint under all values within the radii chosen for it."""
        for own in self._batches(batches):
            values = [part_values(own, bits) for bits in self.parts]
            radii = allocate(self.costs(values))
            found = []
            for part, changed in enumerate(self.changes):
                for radius, ways in enumerate(changed):
                    wide = radii[:, part] >= radius
                    found.append((part, (values[part][wide][:, None] ^ ways).ravel(), np.repeat(own[wide], len(ways))))
            yield self._rows(found)


def close_fingerprints(distinct: DataFrame, parts: int | None = None) -> DataFrame:
    """All links (a, b), a > b, between the given distinct fingerprints that differ in at most three bits."""
    total = distinct.count()
    together = distinct.mapInArrow(_set_together, "one long, other long, both long").groupBy("one", "other").agg(F.sum("both"))
    both = np.zeros((BITS, BITS))
    for one, other, count in together.collect():
        both[one, other] = count
    index = PigeonholeIndex(deal_bits(correlations(both, max(1, total)), parts or part_count(total)))
    schema = "part int, value long, fingerprint long"
    entries = distinct.mapInArrow(index.entries, schema)

    counts = np.zeros((len(index.parts), BUCKETS), np.int64)
    frequent = entries.groupBy("part", F.pmod("value", F.lit(BUCKETS)).alias("bucket")).count().toArrow()
    counts[frequent["part"].to_numpy(), frequent["bucket"].to_numpy()] = frequent["count"].to_numpy()
    lookups = distinct.mapInArrow(PigeonholeIndex(index.parts, counts).lookups, schema)

    a, b = F.col("l.fingerprint"), F.col("e.fingerprint")
    return (lookups.alias("l").join(entries.alias("e"), (F.col("l.part") == F.col("e.part")) & (F.col("l.value") == F.col("e.value"))
                                    & (a > b) & (F.bit_count(a.bitwiseXOR(b)) <= MOST_DIFFERENCES))
            .select(a.alias("a"), b.alias("b")).distinct())


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int | None = None) -> DataFrame:
    """For each document: id, fingerprint (a signed long) and component, the smallest id that links lead to.

    A text of fewer than three words is one shingle. Without words, or null, its fingerprint is zero, which is linked like
    any other. Rows that share an id are placed each by its own text. A row without an id joins documents together, but
    never names a component; a component without any id is null.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "simhash")
    id_and_text(docs, id_col, text_col).mapInArrow(_fingerprints, "id long, fingerprint long").write.parquet(f"{folder}/documents")
    found = spark.read.parquet(f"{folder}/documents")
    found.groupBy("fingerprint").agg(F.min("id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    linked = components(close_fingerprints(distinct.select("fingerprint"), parts)).withColumnRenamed("id", "fingerprint")
    placed = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    smallest = placed.groupBy("group").agg(F.min("first").alias("component"))
    return found.join(placed.join(smallest, "group").select("fingerprint", "component"), "fingerprint").select(
        "id", "fingerprint", "component")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints lead to one another in steps of at most three bits."""
    found = simhash_groups(read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
