"""Near-duplicate components against all pairs compared one by one."""

import numpy as np

from croplog.llm import near_duplicates as module
from croplog.llm.components import components
from croplog.llm.near_duplicates import MOST_DIFFERENCES, VALUES, index_keys, near_duplicates
from tests.llm.conftest import make_docs


def smallest_reachable(ids, pairs):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            if (root[a], root[b]) != (low, low):
                root[a] = root[b] = low
                changed = True
    return root


def shingles(text):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_matches_all_pairs(spark, rng):
    rows = []
    for family in range(6):
        base = [rng.choice("abcdefghijklmnop") + str(rng.randrange(50)) for _ in range(rng.choice([6, 40, 120]))]
        for _ in range(25):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 8])):
                words[rng.randrange(len(words))] = str(rng.randrange(10**6))
            rows.append((rng.randrange(10**6), " ".join(words)))
    rows = list(dict(rows).items())
    rows += [(2_000_000, None), (2_000_001, ""), (2_000_002, "one two"), (2_000_003, "ONE  two"), (2_000_004, "two one"),
             (2_000_005, "word " * 20_000), (2_000_006, "word word word word word word")]
    sets = {i: shingles(text) for i, text in rows}
    pairs = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    roots = smallest_reachable(sets, pairs)
    got = {r.id: (r.n_shingles, r.component)
           for r in near_duplicates(make_docs(spark, [*rows, rows[0]]), threshold=85).collect()}
    assert got == {i: (len(sets[i]), roots[i]) for i in sets}
    assert len({c for _, c in got.values()}) < len(got)


def test_documents_from_one_template(spark, rng, monkeypatch):
    """They share half of their text and many index keys, but only a few are linked; found across many small blocks."""
    monkeypatch.setattr(module, "BLOCK_BINS", 30)
    monkeypatch.setattr(module, "BLOCK_QUERIES", 5)
    monkeypatch.setattr(module, "BLOCK_MEMBERS", 8)
    template = [str(i) for i in range(120)]
    rows = [(i, " ".join(template + [str(rng.randrange(10**6)) for _ in range(60)])) for i in range(100, 300)]
    rows += [(i - 100, text.rsplit(" ", cut)[0]) for cut, (i, text) in enumerate(rows[::8], start=1)]
    sets = {i: shingles(text) for i, text in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    got = {r.id: r.component for r in near_duplicates(make_docs(spark, rows), threshold=85).collect()}
    assert got == smallest_reachable(sets, pairs)
    assert 150 < len(set(got.values())) < len(got)


def test_an_id_with_several_texts_is_linked_through_each(spark, rng):
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(100)) for _ in range(4)]
    near = [text.rsplit(" ", 2)[0] for text in texts]
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[2]), (8, near[0]), (3, near[1]), (9, near[2]), (7, texts[3]), (1, near[3])]
    got = {(r.id, r.component) for r in near_duplicates(make_docs(spark, rows)).collect()}
    assert got == {(5, 3), (8, 3), (3, 3), (9, 3), (7, 1), (1, 1)}


def test_missing_ids_and_empty_table(spark):
    got = near_duplicates(make_docs(spark, [(None, "a b c d e f"), (None, None), (3, "a b c d e f")])).collect()
    assert sorted((r.id or 0, r.component or 0) for r in got) == [(0, 0), (0, 0), (3, 3)]
    assert near_duplicates(make_docs(spark, [])).collect() == []


def test_signatures_within_the_distance_always_share_a_key():
    random = np.random.default_rng(3)
    for _ in range(200):
        one = random.integers(0, 2**16, VALUES, np.uint16)
        other = one.copy()
        other[random.choice(VALUES, MOST_DIFFERENCES, replace=False)] ^= np.uint16(1)
        assert np.intersect1d(index_keys(one), index_keys(other)).size


def test_bins_keep_similar_sets_and_part_others():
    random = np.random.default_rng(5)
    for size in (1, 7, 60, 300, 5000):
        for threshold, similar in ((80, True), (85, True), (80, False)):
            for _ in range(40):
                shared = size * threshold // 100 if similar else size // 2
                values = random.integers(0, 2**64, size, np.uint64)
                first = (size - shared) // 2
                one, other = np.sort(values[first:]), np.sort(np.concatenate([values[:first], values[size - shared:]]))
                a, b = module.bin_values(one), module.bin_values(other)
                filled = max(np.count_nonzero(a), np.count_nonzero(b))
                close = np.count_nonzero(a != b) <= module.most_bin_differences(filled, threshold)
                union, common = len(np.union1d(one, other)), len(np.intersect1d(one, other))
                if 100 * common >= threshold * union:
                    assert close
                elif size >= 300 and not similar:
                    assert 100 * common < 60 * union and not close


def test_components_of_paths_stars_and_rings(spark, rng):
    path = list(range(100, 140))
    rng.shuffle(path)
    pairs = list(zip(path, path[1:])) + [(7, i) for i in range(20, 60)] + [(3, 4), (4, 5), (5, 3), (5, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == smallest_reachable({i for pair in pairs for i in pair}, pairs)
