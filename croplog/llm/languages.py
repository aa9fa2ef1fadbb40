"""Language of each word of mixed-language text, from a linear-chain conditional random field.

A word scores for each language through its letter trigrams, its affixes (the first and last letters with the word's
border, and three letters of each end) and itself (the learned lexicon). Learned transitions say how likely the language
changes from one word to the next. Forward-backward gives each word's probabilities given the whole text, so a short word
that two languages share takes the language around it.

Training texts have one language each. They are cut into pieces of up to 40 words and spliced in random order, which
makes the code-switched sequences, with a known language for each word, that the transitions are learned from.

Features of all words are looked up at once over the bytes of many texts, and forward-backward steps through many texts
side by side, longest first. Whole texts are scored where they lie, without a shuffle. The more languages there are, the
fewer features get a weight of their own, so the model stays small enough for every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from croplog.llm.words import read

UNDETERMINED = "und"
BLANK = ord(" ")
ONLY_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else BLANK for c in range(256))
# Bytes of text times languages, numbers in one array of scores, and weights of a model.
TEXT_AT_ONCE = 8_000_000
SCORES_AT_ONCE = 16_000_000
MOST_WEIGHTS = 16_000_000

# Trigrams, affixes and words have a table of their own each.
TRIGRAM_BITS, AFFIX_BITS, WORD_BITS = 16, 16, 17
FEATURES = 2**TRIGRAM_BITS + 2**AFFIX_BITS + 2**WORD_BITS
_RANDOM = np.random.default_rng(11)
BYTE_CODES = _RANDOM.integers(0, 2**63, 256, np.uint64)
PLACE_CODES = _RANDOM.integers(0, 2**62, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def feature_count(languages: int) -> int:
    """How many features are told apart: all, or half of them as often as `MOST_WEIGHTS` asks."""
    count = FEATURES
    while count > 64 and count * languages > MOST_WEIGHTS:
        count //= 2
    return count


def folded(features: np.ndarray, count: int) -> np.ndarray:
    """Feature numbers among `count`: neighbours in a table fall together, the tables stay apart."""
    return features >> ((FEATURES // count).bit_length() - 1)


def pieces(text: bytes, size: int) -> Iterator[bytes]:
    """The text cut at blanks into pieces of about `size` bytes."""
    begin = 0
    while len(text) - begin > size:
        end = text.find(b" ", begin + size)
        if end < 0:
            break
        yield text[begin:end]
        begin = end
    yield text[begin:]


def letters(text: str | None) -> bytes:
    """Lower-case text with everything but letters blanked."""
    return (text or "").lower().encode().translate(ONLY_LETTERS)


def _hash3(a: np.ndarray, b: np.ndarray, c: np.ndarray, bits: int) -> np.ndarray:
    packed = (a.astype(np.uint32) << np.uint32(16)) | (b.astype(np.uint32) << np.uint32(8)) | c
    return (packed * np.uint32(2654435761)) >> np.uint32(32 - bits)


@dataclass
class Words:
    """Features of all words of some texts: one row of `single` for each word, and its trigrams from `first` on."""

    trigrams: np.ndarray
    first: np.ndarray
    single: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        data = np.frombuffer(b"  " + b"  ".join(texts) + b"    ", np.uint8)
        letter = data != BLANK
        edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
        begin, end = edges[::2], edges[1::2]
        text_end = np.cumsum([len(text) + 2 for text in texts])
        per_text = np.diff(np.searchsorted(begin, text_end + 1), prepend=0)
        at = np.flatnonzero(letter)
        lengths = end - begin
        first = np.cumsum(lengths) - lengths
        place = np.minimum(np.arange(len(at)) - np.repeat(first, lengths), len(PLACE_CODES) - 1)
        whole = (np.add.reduceat(BYTE_CODES[data[at]] * PLACE_CODES[place], first) if len(at)
                 else np.empty(0, np.uint64))
        head = _hash3(data[begin], data[begin + 1], data[begin + 2], AFFIX_BITS - 1)
        tail = _hash3(data[end - 3], data[end - 2], data[end - 1], AFFIX_BITS - 1) + 2**(AFFIX_BITS - 1)
        single = np.stack([head + 2**TRIGRAM_BITS, tail + 2**TRIGRAM_BITS,
                           (whole >> np.uint64(64 - WORD_BITS)) + np.uint64(2**TRIGRAM_BITS + 2**AFFIX_BITS)], axis=1)
        return cls(_hash3(data[at - 1], data[at], data[at + 1], TRIGRAM_BITS), first, single.astype(np.int64), per_text)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.first):
            return np.zeros((0, weights.shape[1]), np.float32)
        # Words are taken in parts, so that many languages need no more memory than a few.
        out = np.empty((len(self.first), weights.shape[1]), np.float32)
        size = max(1, SCORES_AT_ONCE // weights.shape[1])
        cuts = np.unique(np.searchsorted(self.first, np.arange(0, self.first[-1] + 1, size)))
        ends = np.append(self.first, len(self.trigrams))
        for low, high in zip(cuts, np.append(cuts[1:], len(self.first))):
            begin, end = ends[low], ends[high]
            trigrams, single = (folded(part, len(weights)) for part in (self.trigrams[begin:end], self.single[low:high]))
            out[low:high] = np.add.reduceat(weights[trigrams], self.first[low:high] - begin) + weights[single].sum(axis=1)
        return out


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's labels given its text, and of the label pairs of neighbours summed over all texts.

    `scores` has the words of all texts one after the other. Each step handles one word of every text that is long
    enough; texts are taken longest first, so those still running are always the first ones.
    """
    emit = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    change = np.exp(transitions)
    order = np.argsort(-lengths, kind="stable")
    begin = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
    before, after = emit.copy(), np.ones_like(emit)
    for step, n in enumerate(running):
        at = begin[:n] + step
        if step:
            now = (before[at - 1] @ change) * emit[at]
            before[at] = now / now.sum(axis=1, keepdims=True)
    for step in range(len(running) - 1, 0, -1):
        at = begin[:running[step]] + step
        now = (after[at] * emit[at]) @ change.T
        after[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = before * after
    both /= both.sum(axis=1, keepdims=True)
    follows = np.ones(len(emit), bool)
    follows[begin[lengths[order] > 0]] = False
    at = np.flatnonzero(follows)
    left, right = before[at - 1], emit[at] * after[at]
    total = ((left @ change) * right).sum(axis=1, keepdims=True)
    return both, change * ((left / total).T @ right)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_languages(self, text: str | None) -> list[tuple[str, str]]:
        """Each word of one text with its likeliest language."""
        clean = letters(text)
        found = Words.of([clean])
        chance, _ = forward_backward(found.scores(self.weights), found.per_text, self.transitions)
        return [(w.decode(errors="replace"), self.languages[i]) for w, i in zip(clean.split(), chance.argmax(axis=1))]

    def label_words(self, text: Column) -> Column:
        """Each word, in lower case, with its language, as an array in the order of the text; empty for a null text."""
        model = self

        @F.pandas_udf("array<struct<word: string, language: string>>")
        def labelled(texts: pd.Series) -> pd.Series:
            return pd.Series([[{"word": word, "language": language} for word, language in model.word_languages(text)]
                              for text in texts], dtype=object)

        return labelled(text)

    def word_counts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """How many words of each text are in each language, by their probabilities, and how many there are."""
        found = Words.of(texts)
        chance, _ = forward_backward(found.scores(self.weights), found.per_text, self.transitions)
        total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(chance, axis=0, dtype=float)])
        end = np.cumsum(found.per_text)
        return total[end] - total[end - found.per_text], found.per_text

    def predict(self, text: Column) -> Column:
        """(language, score): the language with the largest share of the words, and that share.

        A null text and one without letters are `und`, with a score of 0. Texts of megabytes are labelled in pieces, so
        memory does not grow with their length.
        """
        model = self

        @F.pandas_udf("language string, score double")
        def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            names = np.array([*model.languages, UNDETERMINED], object)
            for batch in batches:
                if not model.languages or not len(batch):
                    yield pd.DataFrame({"language": [UNDETERMINED] * len(batch), "score": np.zeros(len(batch))})
                    continue
                size = TEXT_AT_ONCE // len(model.languages)
                parts = [(row, piece) for row, text in enumerate(batch) for piece in pieces(letters(text), size)]
                parts.sort(key=lambda part: len(part[1]))
                block = np.cumsum([len(piece) for _, piece in parts]) // size
                counts, total = np.zeros((len(batch), len(model.languages))), np.zeros(len(batch))
                for chosen in np.split(np.arange(len(parts)), np.flatnonzero(np.diff(block)) + 1):
                    rows = [parts[i][0] for i in chosen]
                    in_language, words = model.word_counts([parts[i][1] for i in chosen])
                    np.add.at(counts, rows, in_language)
                    np.add.at(total, rows, words)
                best = np.where(counts.any(axis=1), counts.argmax(axis=1), -1)
                yield pd.DataFrame({"language": names[best],
                                    "score": np.clip(counts.max(axis=1) / np.maximum(1, total), 0, 1)})

        has_letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        return F.when(has_letters, predicted(text)).otherwise(
            F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")))


def _spliced(rows: list, languages: list[str], piece_words: int) -> tuple[list[bytes], np.ndarray]:
    """Code-switched texts of four random pieces each, and the language number of each word."""
    random = np.random.default_rng(5)
    pieces = []
    for row in rows:
        words, at = letters(row.text).split(), 0
        while at < len(words):
            size = int(random.integers(5, piece_words + 1))
            pieces.append((languages.index(row.language), words[at:at + size]))
            at += size
    random.shuffle(pieces)
    texts = [b" ".join(word for _, words in pieces[i:i + 4] for word in words) for i in range(0, len(pieces), 4)]
    return texts, np.repeat([language for language, _ in pieces], [len(words) for _, words in pieces])


def _fit(texts: list[bytes], label: np.ndarray, languages: list[str], steps: int) -> LanguageModel:
    """Weights and transitions by gradient steps over all texts, which are taken in parts to bound the memory."""
    count = len(languages)
    ends = np.cumsum([len(text.split()) for text in texts])
    cuts = [0, *(np.flatnonzero(np.diff(ends * count // SCORES_AT_ONCE)) + 1), len(texts)]
    parts = [(Words.of(texts[a:b]), label[ends[a - 1] if a else 0:ends[b - 1]]) for a, b in zip(cuts, cuts[1:]) if b > a]
    true_pairs = np.zeros((count, count))
    for words, own in parts:
        follows = np.ones(len(own), bool)
        follows[(np.cumsum(words.per_text) - words.per_text)[words.per_text > 0]] = False
        at = np.flatnonzero(follows)
        np.add.at(true_pairs, (own[at - 1], own[at]), 1)

    weights, transitions = np.zeros((feature_count(count), count), np.float32), np.zeros((count, count))
    squares = np.full(weights.shape, 1e-6, np.float32)
    for _ in range(steps):
        gradient, pairs = -0.1 * weights, np.zeros((count, count))
        for words, own in parts:
            error, own_pairs = forward_backward(words.scores(weights), words.per_text, transitions)
            error *= -1
            error[np.arange(len(own)), own] += 1
            pairs += own_pairs
            trigrams, single = folded(words.trigrams, len(weights)), folded(words.single, len(weights)).ravel()
            of_trigram = np.repeat(np.arange(len(own)), np.diff(np.append(words.first, len(words.trigrams))))
            for i in range(count):
                gradient[:, i] += (np.bincount(trigrams, error[of_trigram, i], len(weights))
                                   + np.bincount(single, np.repeat(error[:, i], 3), len(weights)))
        squares += gradient**2
        weights += 0.2 * gradient / np.sqrt(squares)
        transitions += 2.0 * (true_pairs - pairs) / max(1.0, true_pairs.sum())
    return LanguageModel(languages, weights, transitions)


def fit_languages(texts: DataFrame, text_col: str = "text", language_col: str = "lang", key_col: str = "doc_id",
                  most_texts: int = 1200, piece_words: int = 40, steps: int = 30) -> LanguageModel:
    """Fit on at most `most_texts` rows with a language, or one for each language if there are more languages.

    Every language gives equally many, or all it has: those with the smallest hash of `key_col` and text.
    """
    rows = (texts.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.xxhash64(key_col, text_col).alias("key"), F.col(text_col).alias("text"),
                    F.col(language_col).alias("language")))
    # Hashes spread evenly, so about twice `most_texts` of a frequent language lie below its limit, and at least one.
    limit = F.greatest(F.col("least").cast("double"), (2.0 * most_texts / F.col("keys") - 0.5) * 2.0**64)
    limits = (rows.groupBy("language").agg(F.approx_count_distinct("key").alias("keys"), F.min("key").alias("least"))
              .select("language", limit.alias("limit")).collect())
    if not limits:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)))
    limits = texts.sparkSession.createDataFrame(limits, "language string, limit double")
    rank = F.row_number().over(Window.partitionBy("language").orderBy("key"))
    rows = (rows.join(F.broadcast(limits), "language").where("key <= limit").dropDuplicates(["language", "key"])
            .withColumn("rank", rank).orderBy("rank", "key", "language").limit(max(most_texts, limits.count()))
            .select("key", "text", "language").collect())
    rows.sort(key=lambda r: (r.key, r.language))
    languages = sorted({row.language for row in rows})
    return _fit(*_spliced(rows, languages, piece_words), languages, steps)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id: never used for fitting."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the ones outside the held-out quarter."""
    docs = read(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))
