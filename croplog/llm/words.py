"""Words, word hashes, running totals and lookups shared by the text operators.

A word is a maximal run of characters other than blank, tab, line feed, vertical tab, form feed and carriage return.
Over UTF-8 bytes that is exactly what `bytes.split()` returns, so the operators take texts as binary columns.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD = "[^\\x20\\x09-\\x0D]+"

# An odd multiplier keeps the rolling hash invertible modulo 2^64.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def id_and_text(df: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """Only the id (as `id`) and the text's UTF-8 bytes (as `text`, empty for null), so other columns cannot clash."""
    return df.select(F.col(id_col).cast("long").alias("id"),
                     F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), *more)


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every `size` consecutive words: a polynomial in the multiplier, modulo 2^64."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for offset in range(size if count else 0):
        out *= MULTIPLIER
        out += words[offset:offset + count]
    return out


def lists(values: np.ndarray, lengths: np.ndarray, value_type: pa.DataType) -> pa.Array:
    """An Arrow list column whose i-th list has `lengths[i]` of the concatenated values."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, value_type))


def group_count(df: DataFrame, size: Column, per_group: int) -> int:
    """How many groups of about `per_group` the total of `size` makes; at least one for each shuffle partition."""
    total = df.agg(F.sum(size)).first()[0] or 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-int(total) // per_group))


# A bitmap of keys has at most this many rows of 64 bits, however many keys there are.
BITMAP_ROWS = 2**20


def likely_among(rows: DataFrame, key: Column, keys: DataFrame, keep: bool = True) -> DataFrame:
    """The rows whose key is in the only column of `keys`, and a few others; with `keep` false, the rest.

    Long texts need no shuffle to learn that they have no match. Each key sets one bit of a bitmap that is small enough
    for every executor; an exact join of the few rows left can follow.
    """
    def word(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(BITMAP_ROWS))

    def bit(value: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(value), 58).cast("int")

    own = keys.select(F.col(keys.columns[0]).alias("key"))
    bitmap = (own.groupBy(word(F.col("key")).alias("bitmap_word"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("key")))).alias("bitmap_bits")))
    found = (bitmap["bitmap_word"] == word(key)) & (F.getbit(bitmap["bitmap_bits"], bit(key)) == 1)
    return rows.join(F.broadcast(bitmap), found, "left_semi" if keep else "left_anti")


CHUNK = 128


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once, however often `use` mentions it, also inside functions of arrays."""
    return F.transform(F.array(value), use)[0]


def running_totals(numbers: Column) -> Column:
    """For each number of an array, the sum up to and including it, in time that grows with the array's length.

    Appending to an array copies it, so totals are made in short chunks, each from the sum of those before.
    """
    nothing = F.array().cast("array<long>")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda sum_, value: sum_ + value)

    def within(chunk: Column, before: Column) -> Column:
        start = F.struct(before.alias("at"), nothing.alias("totals"))
        return F.aggregate(chunk, start, lambda done, value: F.struct(
            (done["at"] + value).alias("at"), F.concat(done["totals"], F.array(done["at"] + value)).alias("totals")),
            lambda done: done["totals"])

    def of(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(CHUNK))
        return with_value(F.transform(starts, lambda start: F.slice(values, start, CHUNK)), lambda chunks: with_value(
            F.transform(chunks, total), lambda sums: F.flatten(F.transform(
                chunks, lambda chunk, place: within(chunk, total(F.slice(sums, 1, place)))))))

    return with_value(numbers, of)
