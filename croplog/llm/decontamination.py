"""Benchmark passages in training documents, found with spaced seeds.

A spaced seed is a fixed mask over consecutive words: only the marked positions are hashed, so a seed still matches when
words at the other positions were replaced. The seeds of the benchmark items are joined with those of every document.
Around each hit the item and the document are laid side by side, and the document is reported if in some stretch of 12
words (or the whole item, if that is shorter) at least 80 percent are the same. The masks are chosen so that every such
stretch has a hit. An inserted or missing word shifts the
alignment, which gives the passage a second hit behind it. An item too short for a seed must be repeated word for word.

In scripts that don't put blanks between words, each character counts as a word.

The benchmark is taken in blocks of bounded size. A block's seeds go to all tasks, each of which joins them with its own
documents, so texts are never shuffled and a passage found in every document is no hot key. A larger benchmark takes
more passes over the documents, not more memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from croplog.llm.words import MULTIPLIER, id_and_text, read

# For every way to replace a fifth of 8 to 12 consecutive words, one of these masks fits between the replaced words.
MASKS = ("1110111", "111001011", "1011111", "11111001", "1100101011")
STRETCH = 12
SHORTEST_SEEDED = 8

RESULT = "id long, item_id long, begin long, end long, same_words long"
FILTER_BITS = 22
DOCS_AT_ONCE = 1500
# Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
LETTERS_AND_DIGITS = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")


def plain_words(text: bytes) -> np.ndarray:
    """Hashes of the words: runs of letters and digits, without regard to case and punctuation."""
    words = LETTERS_AND_DIGITS.findall(text.decode().lower())
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the marked words at every start where the mask fits."""
    count = max(0, len(words) - len(mask) + 1)
    out = np.full(count, len(mask), np.uint64)
    for offset in (i for i, mark in enumerate(mask) if mark == "1" and count):
        out *= MULTIPLIER
        out += words[offset:offset + count]
    return out ^ (out >> np.uint64(29))


class SeedIndex:
    """The sorted seeds of one block of benchmark items, and a bit table that turns away nearly all other seeds."""

    def __init__(self, items: list[tuple[int, bytes]], shortest: int = 1):
        read_items = [(item_id, plain_words(text)) for item_id, text in items]
        read_items = [(item_id, words) for item_id, words in read_items if len(words) >= max(1, shortest)]
        self.item_ids = [item_id for item_id, _ in read_items]
        self.items = [words for _, words in read_items]
        lengths = np.array([len(words) for words in self.items], np.int64)
        # For each length of short items: the hashes of the whole items, sorted, and the items' numbers.
        self.short = {}
        for length in range(1, SHORTEST_SEEDED):
            own = np.flatnonzero(lengths == length)
            whole = np.array([seeds(self.items[i], "1" * length)[0] for i in own], np.uint64)
            if len(own):
                self.short[length] = np.sort(whole), own[np.argsort(whole, kind="stable")]
        found = [(seeds(words, mask), item) for item, words in enumerate(self.items) if lengths[item] >= SHORTEST_SEEDED
                 for mask in MASKS]
        hashes = np.concatenate([np.empty(0, np.uint64), *(h for h, _ in found)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat([item for _, item in found], [len(h) for h, _ in found])[order].astype(np.int64)
        self.start = np.concatenate([np.empty(0, np.int64), *(np.arange(len(h)) for h, _ in found)])[order]
        self.known = np.zeros(2**FILTER_BITS, bool)
        self.known[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def alignments(self, words: np.ndarray) -> np.ndarray:
        """Distinct (item, place where the item begins in `words`), from all seeds in common."""
        pairs = []
        for mask in MASKS:
            hashes = seeds(words, mask)
            at = np.flatnonzero(self.known[hashes >> np.uint64(64 - FILTER_BITS)])
            low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
            times = high - low
            entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            pairs.append(np.stack([self.item[entry], np.repeat(at, times) - self.start[entry]], axis=1))
        return np.unique(np.concatenate(pairs), axis=0)

    def verbatim(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """(document, short item, place of its first copy there), for documents that end at `ends` in `words`."""
        rows = [np.empty((0, 3), np.int64)]
        for length, (whole, items) in self.short.items():
            hashes = seeds(words, "1" * length)
            low, high = (np.searchsorted(whole, hashes, side) for side in ("left", "right"))
            at = np.flatnonzero(high > low)
            doc = np.searchsorted(ends, at, side="right")
            inside = at + length <= ends[doc]
            at, doc = at[inside], doc[inside]
            for again in range(int((high - low).max(initial=0))):
                more = low[at] + again < high[at]
                found = np.stack([doc[more], items[low[at[more]] + again], at[more]], axis=1)
                rows.append(found[np.unique(found[:, :2], axis=0, return_index=True)[1]])
        return np.concatenate(rows)


def overlap(item: np.ndarray, doc: np.ndarray, shift: int, similarity: float) -> tuple[int, int, int] | None:
    """Begin, end and number of equal words of the part of `doc` that repeats `item` laid at `shift`, if one does."""
    begin, end = max(0, shift), min(len(doc), shift + len(item))
    stretch = min(STRETCH, len(item))
    if end - begin < stretch:
        return None
    same = doc[begin:end] == item[begin - shift:end - shift]
    total = np.concatenate([[0], np.cumsum(same)])
    good = np.flatnonzero(total[stretch:] - total[:-stretch] >= similarity * stretch)
    if not len(good):
        return None
    first, last = good[0], good[-1] + stretch
    return begin + int(first), begin + int(last), int(total[last] - total[first])


def _leaks(ids: list, texts: list[bytes], index: SeedIndex, similarity: float) -> Iterator[tuple]:
    docs = [plain_words(text) for text in texts]
    ends = np.cumsum([len(words) for words in docs])
    best: dict[tuple[int, int], tuple] = {}
    for item, place in index.alignments(np.concatenate(docs)):
        # An alignment may reach over the border between two documents; each part is judged alone.
        length = len(index.items[item])
        first, last = np.searchsorted(ends, [max(0, place), place + length - 1], side="right")
        for doc in range(first, min(last + 1, len(docs))):
            found = overlap(index.items[item], docs[doc], int(place - ends[doc] + len(docs[doc])), similarity)
            if found and found[2] > best.get((doc, item), (0, 0, 0))[2]:
                best[doc, item] = found
    for doc, item, place in index.verbatim(np.concatenate(docs), ends).tolist():
        begin, length = place - int(ends[doc]) + len(docs[doc]), len(index.items[item])
        best[doc, item] = begin, begin + length, length
    for (doc, item), found in best.items():
        yield (ids[doc], index.item_ids[item], *found)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8,
                    block_words: int = 500_000, shortest_item: int = 1) -> DataFrame:
    """One row for each document and benchmark item it repeats: id, item_id, begin, end (words) and same_words.

    Where a document repeats an item several times, the place with the most equal words is given, and of several such
    places the first. Documents without a leak, empty and null texts give no row. Items of fewer than 8 words count only
    word for word. They also arise by chance; `shortest_item` leaves out those with fewer words than it says. A document
    without an id is reported under a null id, and rows that share an id each for themselves.
    """
    spark = docs.sparkSession
    items = id_and_text(benchmark, item_col, item_text_col)
    blocks = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (6 * block_words)
    texts = id_and_text(docs, id_col, text_col)

    def leaks_of(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(SeedIndex([(r.id, bytes(r.text)) for r in own.collect()], shortest_item))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), DOCS_AT_ONCE):
                    part = batch.slice(start, DOCS_AT_ONCE).to_pydict()
                    found = list(_leaks(part["id"], part["text"], index.value, similarity))
                    columns = zip(*found) if found else [[]] * 5
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                          ["id", "item_id", "begin", "end", "same_words"])

        return texts.mapInArrow(search, RESULT)

    return reduce(DataFrame.union, (leaks_of(block) for block in range(blocks)))


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that repeat a passage of a benchmark item, some words of it replaced or not."""
    leaks = benchmark_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return leaks.withColumnRenamed("id", "doc_id")
