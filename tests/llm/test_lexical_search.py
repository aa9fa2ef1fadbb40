"""Ranked search against scores of all pairs of an item and a document, and against SQL over the given tables."""

import math
import re
from collections import Counter
from importlib.resources import files

from croplog.llm import lexical_search
from croplog.llm.lexical_search import build_index, documents_for_benchmark, search
from tests.helpers import diff, duck_rows, same_multiset
from tests.llm.conftest import make_docs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def found_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(docs, items, k=10):
    counts = [(i, Counter(found_terms(text))) for i, text in docs]
    holders = Counter(term for _, own in counts for term in own)
    n, total = sum(bool(own) for _, own in counts), sum(own.total() for _, own in counts)
    out = set()
    for item in {i for i, _ in items}:
        asked = {term for i, text in items if i == item for term in found_terms(text)}
        scores = []
        for doc, own in counts:
            m = 100 - 90 + 90 * own.total() * n // max(1, total)
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                                for t in asked if own[t]), doc))
        best = sorted(x for x in scores if x[0] < 0)[:k]
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)}
    return out


def test_matches_all_pairs(spark, rng, monkeypatch):
    # Small limits give several blocks of queries and several batches of lookups.
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(lexical_search, "LOOKUPS_AT_ONCE", 3000)
    words = [f"{c}{i}" for i in range(60) for c in "aÉñ中B"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.choice([1, 5, 30, 300])))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)]
    docs += [(2000, None), (2001, ""), (2002, " .-\x00"), (2003, "a1 " * 70_000 + "b2"), (2004, "a1" * 40_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 20])))) for i in range(60)]
    items += [(100, None), (101, ""), (102, "unknown"), (103, docs[7][1]), (104, "a1, A1 a1"), (3, "b2 b3")]
    found = search(build_index(make_docs(spark, docs).repartition(6)), make_docs(spark, items), id_col="doc_id").collect()
    assert {tuple(r) for r in found} == ranked(docs, items)
    assert len(found) == len({(r.item, r.rank) for r in found})


def test_bounds_are_never_below_the_scores(rng):
    import pyarrow as pa
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=rng.choice([1, 20, 900]))).encode() for _ in range(200)]
    counts = [Counter(lexical_search.terms(t)) for t in texts]
    frequencies = Counter(term for own in counts for term in own)
    queries = lexical_search.Queries({i: set(rng.choices(list(frequencies), k=5)) for i in range(30)}, 200,
                                     sum(c.total() for c in counts), frequencies)
    batch = pa.record_batch({"length": pa.array([c.total() for c in counts]),
                             "sketch": pa.array([lexical_search.sketch(c).tobytes() for c in counts], pa.binary())})
    bounds = queries.bounds(batch)
    for doc, own in enumerate(counts):
        for query in range(len(queries.items)):
            assert bounds[doc, query] >= queries.score(query, own, queries.norm(own.total()))


def test_missing_ids_and_empty_tables(spark):
    docs = make_docs(spark, [(None, "x"), (5, "x"), (5, "x"), (6, "y z")])
    found = search(build_index(docs), make_docs(spark, [(None, "x"), (1, "z")]), id_col="doc_id").collect()
    assert [(r.item, r.rank, r.id) for r in sorted(found, key=lambda r: (r.item or 0, r.rank))] == [
        (None, 1, 5), (None, 2, 5), (None, 3, None), (1, 1, 6)]
    empty = make_docs(spark, [])
    assert search(build_index(empty), docs, id_col="doc_id").collect() == []
    assert search(build_index(docs), empty, id_col="doc_id").collect() == []


def test_matches_sql(spark, sf001):
    expected = duck_rows(sf001, files("croplog.llm").joinpath("documents_for_benchmark.sql").read_text())
    got = [tuple(r) for r in documents_for_benchmark(spark, sf001).collect()]
    assert same_multiset(got, expected), diff(got, expected)
