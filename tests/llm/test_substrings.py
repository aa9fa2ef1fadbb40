"""Removal of repeated passages against a plain dictionary of all windows."""

from croplog.llm.substrings import remove_repeated_passages
from croplog.llm.words import window_hashes, word_hashes
from tests.llm.conftest import make_docs


def by_dictionary(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0], r[1] or "")):
        words = (text or "").encode().split()
        gone = set()
        for start in range(len(words) - window + 1):
            key = tuple(words[start:start + window])
            if key in seen:
                gone.update(range(start, start + window))
            seen.add(key)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.setdefault((doc_id, len(words)), []).append((len(gone), kept))
    return {k: sorted(v) for k, v in out.items()}


def result(df):
    out = {}
    for r in df.collect():
        gone = [i for span in r.removed for i in range(span.begin, span.end)]
        assert len(set(gone)) == len(gone)
        out.setdefault((r.id, r.n_words), []).append((len(gone), r.kept_text))
    return {k: sorted(v) for k, v in out.items()}


def test_matches_a_dictionary_of_windows(spark, rng):
    passages = [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (3, 5, 9, 14)]
    rows = []
    for doc_id in rng.sample(range(10_000), 120):
        parts = [rng.choice([*passages, " ".join(rng.choice("abcdefgh") for _ in range(6))]) for _ in range(6)]
        rows.append((doc_id, rng.choice([" ", "\n", "\t "]).join(parts)))
    rows += [(10_001, None), (10_002, ""), (10_003, "  é \x1f "), (10_004, "ab " * 9_000), (None, rows[0][1])]
    rows += [rows[3], rows[3]]
    want = by_dictionary(rows, 5)
    assert any(gone for values in want.values() for gone, _ in values)
    for words_per_row in (1, 250):
        found = remove_repeated_passages(make_docs(spark, rows), window=5, words_per_group=500, words_per_row=words_per_row)
        assert result(found) == want


def test_empty_table(spark):
    assert remove_repeated_passages(make_docs(spark, [])).collect() == []


def test_equal_windows_have_equal_hashes():
    hashes = window_hashes(word_hashes(b"a b c x a b c"), 3)
    assert hashes[0] == hashes[4] and len(set(hashes.tolist())) == 4
    assert len(window_hashes(word_hashes(b"a b"), 3)) == 0
