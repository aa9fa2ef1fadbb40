"""Language of words and documents: forward-backward against all label sequences, and held-out accuracy."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from croplog.llm import languages
from croplog.llm.languages import FEATURES, Words, document_languages, fit_languages, forward_backward, letters


def test_forward_backward_sums_over_all_label_sequences():
    random = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 4])
    scores, transitions = random.normal(size=(lengths.sum(), 3)), random.normal(size=(3, 3))
    want, want_pairs, begin = np.zeros_like(scores), np.zeros((3, 3)), 0
    for n in lengths:
        weight = {labels: np.exp(sum(scores[begin + i, a] for i, a in enumerate(labels))
                                 + sum(transitions[a, b] for a, b in zip(labels, labels[1:])))
                  for labels in product(range(3), repeat=n)}
        for labels, w in weight.items():
            for i, a in enumerate(labels):
                want[begin + i, a] += w / sum(weight.values())
            for a, b in zip(labels, labels[1:]):
                want_pairs[a, b] += w / sum(weight.values())
        begin += n
    got, pairs = forward_backward(scores, lengths, transitions)
    assert got == pytest.approx(want) and pairs == pytest.approx(want_pairs)


def test_words_of_each_text():
    words = Words.of([letters(t) for t in ("Ab, c1d", None, "  é  ", "...", "x")])
    assert words.per_text.tolist() == [3, 0, 1, 0, 1]
    assert len(words.trigrams) == len("abcdx") + len("é".encode())


def test_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("lang is not null and length(text) > 40")
    found = document_languages(spark, sf01).where("held_out").join(docs, "doc_id")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total


def test_mixed_text_and_odd_rows(spark, sf01):
    """The mixed text is made up of words that the documents of each language use."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = fit_languages(docs)
    found = model.word_languages("the reing of and that is in the tionwh der die und nicht einer schung ist das heit")
    assert [language for _, language in found].count("de") == pytest.approx(9, abs=1)
    assert found[0][1] == "en" and found[-1][1] == "de"
    odd = spark.createDataFrame([(None,), ("",), ("12 - 34",), ("the " * 60_000,)], "text string")
    got = [tuple(r[0]) for r in odd.coalesce(1).select(model.predict(F.col("text"))).collect()]
    assert got[:3] == [("und", 0.0)] * 3 and got[3][0] == "en" and 0 < got[3][1] <= 1
    labelled = odd.coalesce(1).select(model.label_words(F.col("text"))).collect()
    assert [len(r[0]) for r in labelled] == [0, 0, 0, 60_000] and labelled[3][0][0] == ("the", "en")
    none = fit_languages(docs.limit(0))
    assert tuple(odd.select(none.predict(F.lit("abc"))).first()[0]) == ("und", 0.0)


def test_rare_languages_are_learned(spark):
    """Words made up for the test; one row in 5,000 is in the rare language."""
    common = spark.range(5000).selectExpr("id AS doc_id", "concat('the house and garden ', id % 7) AS text", "'en' AS lang")
    rare = spark.createDataFrame([(5001, "zwxq qxzw wqzx", "rare")], "doc_id long, text string, lang string")
    model = fit_languages(common.union(rare), most_texts=20)
    assert model.languages == ["en", "rare"]
    assert rare.select(model.predict(F.col("text")).language).first()[0] == "rare"


def test_scores_in_parts(monkeypatch):
    words = Words.of([letters(t) for t in ("Some words of several lengths", "", "a bc d incomprehensibilities")])
    weights = np.random.default_rng(2).normal(size=(FEATURES, 3)).astype(np.float32)
    whole = words.scores(weights)
    monkeypatch.setattr(languages, "SCORES_AT_ONCE", 12)
    assert words.scores(weights) == pytest.approx(whole, abs=1e-5)


def test_two_hundred_languages_fit_into_a_hundred_megabytes(spark, rng):
    """Languages made up for the test: each has twelve words of its own, of which a text uses some."""
    syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiou"]
    words = [["".join(rng.choices(syllables, k=3)) for _ in range(12)] for _ in range(200)]
    rows = [(i, " ".join(rng.choices(words[i % 200], k=8)), f"l{i % 200:03}") for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 1200"), steps=15)
    assert len(model.languages) == 200 and model.weights.nbytes < 100_000_000
    found = docs.where("doc_id >= 1200").select((model.predict(F.col("text")).language == F.col("lang")).cast("int").alias("right"))
    assert found.agg(F.avg("right")).first()[0] > 0.95


def test_long_texts_in_pieces():
    text = b"ab cde  f " * 20 + b"x" * 50
    cut = list(languages.pieces(text, 16))
    assert b"".join(cut) == text and sum(len(piece.split()) for piece in cut) == len(text.split())
    assert max(map(len, cut[:-1])) < 24 and list(languages.pieces(b"", 16)) == [b""]
