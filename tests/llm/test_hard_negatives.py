"""Hard negatives against all scores computed one by one with Python's integers."""

import math

import numpy as np
from pyspark.sql import functions as F

from croplog.llm.hard_negatives import Heaps, hard_negatives, integer_vectors, mine_embeddings, row_products

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score double, vector string"


def mined(rows, is_anchor, positives=5, negatives=3):
    usable = {(i, label, tuple(math.floor(256 * x) for x in vector)) for i, vector, label in rows
              if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)}
    out = set()
    for anchor in {i for i, _, _ in usable if is_anchor(i)}:
        label, vector = min((lab, v) for i, lab, v in usable if i == anchor)
        scored = sorted({(-sum(a * b for a, b in zip(vector, v)), i, lab == label) for i, lab, v in usable if i != anchor})
        for ps, positive, _ in [x for x in scored if x[2]][:positives]:
            window = [x for x in scored if not x[2] and 50 * -ps <= 100 * -x[0] <= 95 * -ps][:negatives]
            out |= {(anchor, positive, rank, i, -ps, -ns) for rank, (ns, i, _) in enumerate(window, 1)}
    return out


def make(spark, rows):
    return spark.createDataFrame([(*row, "x", 0.5, "y") for row in rows], SCHEMA)


def test_strassen_gives_exact_products_of_any_shape():
    random = np.random.default_rng(1)
    for rows, size, columns in ((1, 1, 1), (17, 33, 65), (100, 64, 130), (64, 0, 3), (40, 40, 40)):
        left, right = random.integers(-2**28, 2**28, (rows, size)), random.integers(-2**28, 2**28, (columns, size))
        exact = left.astype(object) @ right.T.astype(object) if size else np.zeros((rows, columns))
        assert (row_products(left, right) == exact).all()


def test_heaps_merge_to_the_best_of_all():
    random = np.random.default_rng(2)
    entries = random.integers(0, 8, (3000, 3))
    heaps = Heaps(8, 4)
    for part in np.array_split(entries, 7):
        heaps.add(*part.T)
    best = [x for owner in range(8) for x in sorted({(o, -s, i) for o, s, i in entries.tolist() if o == owner})[:4]]
    assert list(zip(heaps.owner.tolist(), (-heaps.score).tolist(), heaps.id.tolist())) == best


def test_matches_all_scores(spark, rng):
    # Few different values make many ties; one label has a third of the rows.
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5, 0.75, 0.3]) for _ in range(18)], rng.choice([0, 0, 1, 2, 3])) for i in range(1, 900)]
    odd = [(1000, None, 1), (1050, [0.5] * 18, None), (1100, [0.5, None] * 9, 1), (1150, [float("nan")] * 18, 1),
           (1200, [float("inf")] * 18, 1), (1250, [], 1), (1300, [0.5] * 7, 1), (1350, [0.5] * 30, 2), (None, [0.5] * 18, 1),
           rows[49], rows[3], (50, [0.7] * 18, 3), (1400, [0.5] * 18, 77)]
    got = mine_embeddings(make(spark, [*rows, *odd]).repartition(5)).collect()
    assert len(got) == len({(r.anchor_id, r.positive_id, r.rank) for r in got})
    assert {tuple(r) for r in got} == mined([*rows, *odd], lambda i: i % 50 == 0)
    assert len(got) > 100


def test_anchors_in_several_blocks(spark, rng, monkeypatch):
    monkeypatch.setattr("croplog.llm.hard_negatives.ANCHORS_AT_ONCE", 20)
    rows = [(i, [rng.random() for _ in range(4)], i % 3) for i in range(150)]
    vectors = integer_vectors(make(spark, rows), "vec_id", "label", "embedding")
    got = hard_negatives(vectors, F.col("id") % 2 == 0).select("anchor", "positive", "place", "id", "positive_score", "score")
    assert {tuple(r) for r in got.collect()} == mined(rows, lambda i: i % 2 == 0)


def test_empty_table(spark):
    assert mine_embeddings(make(spark, [])).collect() == []
