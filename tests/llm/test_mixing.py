"""Source targets against repeated resharing, and the mix against its promises."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from croplog.llm.mixing import document_mix, mix_sources, mixed_texts, source_targets


def by_resharing(sizes):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full, left = set(), 1.5 * sum(sizes.values())
    while True:
        open_weight = sum(weight[s] for s in order if s not in full)
        rest = left - sum(2 * sizes[s] for s in full)
        over = {s for s in order if s not in full and rest * weight[s] / open_weight > 2 * sizes[s]}
        if not over:
            return {s: 2 * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        full |= over


def test_targets(spark, rng):
    for _ in range(4):
        sizes = {s: rng.choice([0, 3, 500, 9000, 80_000]) + 1 for s in ["b", "a", "Z", "é", "ab", "", None, "x"]}
        frame = spark.createDataFrame(list(sizes.items()), "source string, size long")
        got = {r.source: r.target for r in source_targets(frame).collect()}
        assert got == pytest.approx(by_resharing(sizes))


def test_mix_of_documents(spark, sf001, sf01):
    for folder in (sf001, sf01):
        rows = document_mix(spark, folder).collect()
        assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
        taken, target = defaultdict(int), {}
        for r in rows:
            assert 0 <= r.taken <= 2 * r["size"]
            taken[r.source] += r.taken
            target[r.source] = r.target
        for source in target:
            assert taken[source] == pytest.approx(target[source], rel=0.03)
    assert sorted(map(str, rows)) == sorted(map(str, document_mix(spark, sf01).repartition(3).collect()))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 5), (1, "a b c", "x", 5), (2, None, None, 1), (3, "", "y", 2),
                                  (None, "w " * 30_000, None, 3)], "doc_id long, text string, source string, size int")
    placed, pieces = mix_sources(docs)
    assert placed.count() == 5
    assert pieces.agg(F.sum("n_words")).first()[0] == pytest.approx(45_000, rel=0.03)
    placed, pieces = mix_sources(docs.limit(0))
    assert placed.count() == pieces.count() == 0


def test_pieces_put_together_are_the_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces = defaultdict(dict)
    for r in mixed_texts(docs).collect():
        assert pieces[r.id].setdefault(r.first_word, r.text) == r.text and len(r.text.encode().split()) == r.n_words
    whole = [doc for doc, parts in pieces.items() if "".join(parts[at] for at in sorted(parts)) == texts[doc]]
    assert len(whole) > 0.6 * len(texts)


def test_rows_that_share_an_id_or_have_none_keep_their_own_pieces(spark):
    """Texts made up for the test: each word names its row's text, so pieces of another text would show."""
    texts = {name: " ".join(f"{name}{i}" for i in range(n)) for name, n in [("a", 300), ("b", 500), ("c", 700), ("d", 400)]}
    rows = [(1, "a")] * 4 + [(2, "b"), (2, "c"), (None, "d"), (None, "c"), (None, "d")]
    docs = spark.createDataFrame([(i, texts[name], "x") for i, name in rows], "doc_id long, text string, source string")
    _, pieces = mix_sources(docs)
    got = mixed_texts(docs).collect()
    assert sum(r.n_words for r in got) == pieces.agg(F.sum("n_words")).first()[0]
    assert {(r.id, r.text[0]) for r in got} == set(rows)
    for r in got:
        assert r.text.split() == texts[r.text[0]].split()[r.first_word:r.first_word + r.n_words]
