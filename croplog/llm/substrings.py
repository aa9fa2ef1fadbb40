"""Removal of word passages that already stand earlier in the corpus.

Every window of `window` consecutive words gets a Rabin-Karp hash. A window is a repeat when the same words also start
earlier: in a document with a smaller id, or further up in the same document. All words that a repeat covers go, so
overlapping repeats merge into maximal removal intervals and one copy of each passage stays.

How the work is spread:

1. Documents are dealt into groups by a hash of their id. Each group keeps the first place of each of its distinct
   hashes, so a passage found in a third of all documents is one entry for each group.
2. The distinct hashes are cut into ranges. Whoever handles a range sees that part of every group, finds the smallest
   document id for each hash, and answers each group with one bit for each entry: first in the corpus or not.
3. The answers go back to the groups, which mark the covered words.

A group and a range hold `words_per_group` words on average, whatever the size of the corpus. The more groups there are,
the fewer hashes each has for a range. Before that makes too many small rows, groups are bundled: each bundle merges the
hashes of its groups in a wide range, asks the narrow ranges within it, and passes the answers on. Hashes travel sorted,
as differences in byte planes, which Spark's shuffle compression shrinks to about two thirds. Two different windows share
a 64-bit hash with a chance of n / 2^64 for n windows in the corpus.
"""

from __future__ import annotations

from itertools import compress
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplog.llm.words import group_count, id_and_text, read, window_hashes, word_hashes

NO_ID = np.iinfo(np.int64).max


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second bytes, and so on: equal bytes stand together."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


class _Group:
    """The windows of one group of documents, in the order of id, then text; a missing id comes last."""

    def __init__(self, docs: pa.Table, window: int):
        docs = docs.sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids, self.texts = docs["id"], docs["text"]
        per_doc = [word_hashes(text.as_py()) for text in self.texts]
        self.n_words = np.array([len(words) for words in per_doc], np.int64)
        self.first_word = np.cumsum(self.n_words) - self.n_words
        windows = [window_hashes(words, window) for words in per_doc]
        n_windows = np.array([len(w) for w in windows], np.int64)
        doc = np.repeat(np.arange(len(per_doc)), n_windows)
        before = np.cumsum(n_windows) - n_windows
        self.start = np.arange(len(doc)) - before[doc] + self.first_word[doc]
        self.distinct, self.first = np.unique(np.concatenate([*windows, np.empty(0, np.uint64)]), return_index=True)
        self.doc_of_first = doc[self.first]


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Which of the equal ranges of the upper 32 bits a hash falls into."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def _by_range(group_no: int, hashes: np.ndarray, ids: np.ndarray, ranges: int) -> pa.Table:
    """A row for each range that some of the sorted, distinct hashes of a group fall into."""
    range_no, begin = np.unique(_range_of(hashes, ranges), return_index=True)
    end = np.append(begin[1:], len(hashes))
    return pa.table({
        "range_no": pa.array(range_no.astype(np.int64)),
        "group_no": pa.array([group_no] * len(begin), pa.int64()),
        "hashes": pa.array([_planes(np.diff(hashes[a:b].view(np.int64), prepend=0)) for a, b in zip(begin, end)], pa.binary()),
        "ids": pa.array([_planes(ids[a:b]) for a, b in zip(begin, end)], pa.binary())})


def _distinct_windows(docs: pa.Table, window: int, ranges: int) -> pa.Table:
    group = _Group(docs, window)
    ids = group.ids.fill_null(NO_ID).to_numpy()[group.doc_of_first]
    return _by_range(docs["group_no"][0].as_py(), group.distinct, ids, ranges)


class _Parts:
    """The parts of several groups in one range: all hashes and ids, and which hashes an earlier id has as well."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("group_no")
        hashes = [np.cumsum(_from_planes(x.as_py())).view(np.uint64) for x in self.rows["hashes"]]
        self.sizes = np.array([len(h) for h in hashes])
        self.hashes = np.concatenate(hashes)
        self.ids = np.concatenate([_from_planes(x.as_py()) for x in self.rows["ids"]])
        order = np.lexsort((self.ids, self.hashes))
        ordered = self.hashes[order]
        again = np.concatenate([[False], ordered[1:] == ordered[:-1]])
        self.first = order[~again]
        self.repeat = np.zeros(len(order), bool)
        self.repeat[order[again]] = True

    def answers(self) -> pa.Table:
        """For each group's part, a bit for each hash: 1 if it also stands in an earlier document."""
        bits = [np.packbits(part).tobytes() for part in np.split(self.repeat, np.cumsum(self.sizes)[:-1])]
        return pa.table({"group_no": self.rows["group_no"], "range_no": self.rows["range_no"],
                         "size": pa.array(self.sizes, pa.int64()), "repeats": pa.array(bits, pa.binary())})


def _answers(rows: pa.Table) -> pa.Table:
    return _Parts(rows).answers()


def _bundled(rows: pa.Table, ranges: int) -> pa.Table:
    """The distinct hashes of a bundle, each with its smallest id, for the narrow ranges."""
    parts = _Parts(rows)
    return _by_range(rows["bundle"][0].as_py(), parts.hashes[parts.first], parts.ids[parts.first], ranges)


def _passed_on(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """The answers for the groups of a bundle, from those that the bundle got."""
    parts = _Parts(rows)
    parts.repeat[parts.first] = _bits(answers)
    return parts.answers()


def _bits(answers: pa.Table) -> np.ndarray:
    """The answers for all hashes, in the order of the hashes."""
    answers = answers.sort_by("range_no")
    return np.concatenate([np.empty(0, bool), *(
        np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=size.as_py()).astype(bool)
        for bits, size in zip(answers["repeats"], answers["size"]))])


def _without_repeats(docs: pa.Table, answers: pa.Table, window: int) -> pa.Table:
    group = _Group(docs, window)
    repeat = np.ones(len(group.start), bool)
    repeat[group.first] = _bits(answers)
    total = int(group.n_words.sum())
    change = (np.bincount(group.start[repeat], minlength=total + 1)
              - np.bincount(group.start[repeat] + window, minlength=total + 1))
    gone = np.cumsum(change)[:total] > 0
    kept, begins, ends, counts = [], [], [], []
    for text, first, n in zip(group.texts, group.first_word, group.n_words):
        mask = gone[first:first + n]
        kept.append(b" ".join(compress(text.as_py().split(), ~mask)))
        edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
        begins.append(edges[::2])
        ends.append(edges[1::2])
        counts.append(len(edges) // 2)
    spans = pa.StructArray.from_arrays([pa.array(np.concatenate(begins), pa.int64()),
                                        pa.array(np.concatenate(ends), pa.int64())], ["begin", "end"])
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    return pa.table({"id": group.ids, "n_words": pa.array(group.n_words),
                     "removed": pa.ListArray.from_arrays(offsets, spans),
                     "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                             words_per_group: int = 2_000_000, words_per_row: int = 250) -> DataFrame:
    """Each document without the passages of `window` words or more that stand earlier in the corpus.

    Returns one row for each input row: id, n_words, removed (the intervals of removed words, end exclusive) and
    kept_text (the other words, joined by one blank). A null text counts as empty; documents shorter than the window
    keep all words; of rows with the same id and text, one comes first. Rows without an id come after all others.
    Groups are bundled once they would have fewer than `words_per_row` hashes for a range.
    """
    docs = id_and_text(docs, id_col, text_col)
    groups = group_count(docs, F.octet_length("text") / 6, words_per_group)
    dealt = docs.withColumn("group_no", F.pmod(F.xxhash64("id"), F.lit(groups)))

    bundled = groups * words_per_row > words_per_group
    wide = isqrt(groups - 1) + 1

    def distinct_windows(table: pa.Table) -> pa.Table:
        return _distinct_windows(table, window, wide if bundled else groups)

    def merged(table: pa.Table) -> pa.Table:
        return _bundled(table, wide * wide)

    def without_repeats(table: pa.Table, answers: pa.Table) -> pa.Table:
        return _without_repeats(table, answers, window)

    part = "range_no long, group_no long, hashes binary, ids binary"
    answer = "group_no long, range_no long, size long, repeats binary"
    parts = dealt.groupBy("group_no").applyInArrow(distinct_windows, part)
    if bundled:
        parts = parts.withColumn("bundle", F.col("group_no") % wide * wide + F.col("range_no"))
        asked = parts.groupBy("bundle").applyInArrow(merged, part).groupBy("range_no").applyInArrow(_answers, answer)
        answers = parts.groupBy("bundle").cogroup(asked.groupBy("group_no")).applyInArrow(_passed_on, answer)
    else:
        answers = parts.groupBy("range_no").applyInArrow(_answers, answer)
    return dealt.groupBy("group_no").cogroup(answers.groupBy("group_no")).applyInArrow(
        without_repeats, "id long, n_words long, removed array<struct<begin: long, end: long>>, kept_text string")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words, and a digest of what is left."""
    result = remove_repeated_passages(read(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return result.select(F.col("id").alias("doc_id"), "n_words", removed.alias("n_removed"),
                         F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
