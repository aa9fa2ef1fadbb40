"""Exact duplicates against reference SQL, across deliveries, and with a digest that collides."""

from collections import defaultdict
from importlib.resources import files

from pyspark.sql import functions as F

from croplog.llm.exact_duplicates import document_exact_duplicates, exact_duplicates
from tests.helpers import diff, duck_rows, rows
from tests.llm.conftest import make_docs

TEXTS = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "a "), (7, "b"), (8, "é" * 60_000), (9, "é" * 60_000)]


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    return sorted((i, max(groups[text or ""]), len(groups[text or ""])) for i, text in rows)


def test_matches_reference_sql(spark, sf001):
    got = rows(document_exact_duplicates(spark, sf001))
    want = duck_rows(sf001, files("croplog.llm").joinpath("document_exact_duplicates.sql").read_text())
    assert sorted(got) == sorted(want), diff(got, want)


def test_equal_digests_of_different_texts_are_told_apart(spark):
    got = exact_duplicates(make_docs(spark, TEXTS), digest=lambda text: F.octet_length(text).cast("string"))
    assert sorted((r.id, r.keep_id, r.group_size) for r in got.collect()) == expected(TEXTS)


def test_a_second_delivery_meets_the_first(spark, scratch):
    first = make_docs(spark, TEXTS[:4])
    assert exact_duplicates(first, state_dir=scratch + "/state").count() == 4
    got = exact_duplicates(make_docs(spark, TEXTS[4:]), state_dir=scratch + "/state").collect()
    assert sorted((r.id, r.keep_id, r.group_size) for r in got) == [r for r in expected(TEXTS) if r[0] > 4]


def test_contents_of_an_earlier_delivery_are_read_back(spark, scratch):
    """Both deliveries have a text of the same digest, but not the same bytes."""
    for name, rows in (("first", [(1, "ab"), (2, "x")]), ("second", [(3, "cd"), (4, "x"), (5, "cd")])):
        make_docs(spark, rows).write.parquet(f"{scratch}/{name}")
        found = exact_duplicates(spark.read.parquet(f"{scratch}/{name}"), state_dir=f"{scratch}/state",
                                 digest=lambda text: F.octet_length(text).cast("string"))
        got = sorted((r.id, r.keep_id) for r in found.collect())
    assert got == [(3, 5), (4, 4), (5, 5)]


def test_repeated_rows_missing_ids_and_empty_table(spark):
    got = exact_duplicates(make_docs(spark, [(1, "x"), (1, "x"), (None, "x"), (None, "y")])).collect()
    assert sorted((r.id or 0, r.keep_id or 0, r.group_size) for r in got) == [(0, 0, 1), (0, 1, 3), (1, 1, 3), (1, 1, 3)]
    assert exact_duplicates(make_docs(spark, [])).collect() == []
