"""SimHash groups against fingerprints voted bit by bit and all pairs compared one by one."""

import numpy as np
import pytest
from xxhash import xxh64

from croplog.llm.simhash import allocate, close_fingerprints, part_count, simhash_groups
from tests.llm.conftest import make_docs
from tests.llm.test_near_duplicates import smallest_reachable


def voted(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_matches_all_pairs(spark, rng):
    rows = []
    for _ in range(8):
        base = [rng.choice("abcdefghijÄé") + str(rng.randrange(60)) for _ in range(rng.choice([5, 150, 300]))]
        for _ in range(25):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 3])):
                words[rng.randrange(len(words))] = str(rng.randrange(10**6))
            rows.append((len(rows) * 3 + 5, " ".join(words)))
    rows += [(9000, None), (9001, ""), (9002, " \n"), (9003, "One two"), (9004, "one  TWO"), (9005, "two one"),
             (9006, "word " * 50_000)]
    prints = {i: voted(text) for i, text in rows}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    roots = smallest_reachable(prints, pairs)
    got = {r.id: (r.fingerprint % 2**64, r.component) for r in simhash_groups(make_docs(spark, [*rows, rows[0]])).collect()}
    assert got == {i: (prints[i], roots[i]) for i in prints}
    assert any(prints[a] != prints[b] for a, b in pairs)


@pytest.mark.parametrize("parts", [2, 3, 4])
def test_every_choice_of_parts_finds_all_links(spark, rng, parts):
    """Many fingerprints share their lower half, so that some values are far more frequent than others."""
    prints = {rng.getrandbits(64) >> 32 << 32 | 12345 for _ in range(300)} | {rng.getrandbits(64) for _ in range(100)}
    for one in list(prints)[:200]:
        for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4])):
            one ^= 1 << bit
        prints.add(one)
    signed = [int(x) for x in np.array(list(prints), np.uint64).view(np.int64)]
    expected = {(a, b) for a in signed for b in signed if a > b and ((a ^ b) % 2**64).bit_count() <= 3}
    links = close_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), parts).collect()
    assert sorted(map(tuple, links)) == sorted(expected) and expected


def test_radii_always_cover_three_differences():
    random = np.random.default_rng(5)
    for parts in (2, 3, 4):
        costs = np.cumsum(random.integers(1, 1000, (500, parts, 4)), axis=2).astype(float)
        costs[:, :, 0] = 0
        radii = allocate(costs)
        assert (radii + 1).sum(axis=1).tolist() == [4] * 500
        assert radii.min() >= -1 and radii.max() <= 2


def test_parts_widen_with_the_corpus():
    assert [part_count(n) for n in (0, 10**5, 10**8, 10**11)] == [4, 4, 3, 2]


def test_missing_ids_and_empty_table(spark):
    got = simhash_groups(make_docs(spark, [(None, "a b c d"), (7, "a b c d"), (None, "x y"), (4, "a b c d"), (4, "q r s t")]))
    assert sorted((r.id or 0, r.component or 0) for r in got.collect()) == [(0, 0), (0, 4), (4, 4), (4, 4), (7, 4)]
    assert simhash_groups(make_docs(spark, [])).collect() == []
