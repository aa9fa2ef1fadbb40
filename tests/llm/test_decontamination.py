"""Benchmark passages against every item laid at every place of every document."""

from itertools import combinations

from croplog.llm.decontamination import MASKS, benchmark_leaks
from tests.llm.conftest import make_docs


def words_of(text):
    """Runs of letters and digits; a Chinese character or a kana is a word of its own."""
    spaced = "".join(f" {c} " if "\u3040" <= c <= "\u9fff" else c if c.isalnum() or c == "_" else " " for c in (text or "").lower())
    return spaced.split()


def repeats(item, doc):
    """Whether some stretch of 12 words, or the whole of a shorter item, agrees in 80 percent; all of one below 8 words."""
    size = min(12, len(item))
    needed = len(item) if len(item) < 8 else 0.8 * size
    return size > 0 and any(sum(a == b for a, b in zip(item[i:i + size], doc[j:j + size])) >= needed
                            for i in range(len(item) - size + 1) for j in range(len(doc) - size + 1))


def by_all_places(docs, items):
    docs, items = ([(i, words_of(text)) for i, text in rows] for rows in (docs, items))
    return {(i, j) for i, doc in docs for j, item in items if repeats(item, doc)}


def test_finds_what_all_places_find(spark, rng):
    def text(n):
        return [f"w{rng.randrange(400)}" for _ in range(n)]

    items = [(i, " ".join(text(rng.choice([9, 20, 45])))) for i in range(30)] + [(90, "w1, W2!"), (91, None), (92, "w7"),
                                                                                      (93, "... "), (94, "W1 w2"), (95, "今日は晴れだ"),
                                                                                      (96, "天気予報によると明日は雨が降る")]
    docs = []
    for doc_id in range(150):
        words = text(rng.choice([0, 5, 60, 200]))
        if doc_id % 3 == 0:
            passage = rng.choice(items[:30])[1].split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                passage[rng.randrange(len(passage))] = "other"
            words[len(words) // 2:len(words) // 2] = passage
        docs.append((doc_id, ", ".join(words).upper() if doc_id % 2 else " ".join(words)))
    docs += [(500, None), (None, items[1][1]), (501, items[2][1] + " " + items[3][1]),
             (502, "彼は「今日は晴れだ」と言った"), (503, "天気予報によると昨日は雨が降る"), (504, "今日は w1"), (505, "w2 晴れだ"),
             (506, "w1 w2 " * 2_000)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = by_all_places(docs, items)
    assert len(want) > 40
    for block_words in (10**6, 200):
        got = benchmark_leaks(make_docs(spark, docs), benchmark, block_words=block_words).collect()
        pairs = {(r.id, r.item_id) for r in got}
        assert len(pairs) == len(got) and pairs == want
        assert {(502, 95), (503, 96), (506, 90)} <= pairs
    long_only = benchmark_leaks(make_docs(spark, docs), benchmark, shortest_item=8).collect()
    assert {(r.id, r.item_id) for r in long_only} == {(i, j) for i, j in want if j not in (90, 92, 94, 95)}


def test_masks_fit_between_all_replaced_words():
    for length in range(8, 13):
        for replaced in combinations(range(length), length // 5):
            assert any(all(mask[place - start] == "0" for place in replaced if start <= place < start + len(mask))
                       for mask in MASKS for start in range(length - len(mask) + 1)), (length, replaced)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(make_docs(spark, [(1, "a b c")]), none).collect() == []
    assert benchmark_leaks(make_docs(spark, []), none).collect() == []
