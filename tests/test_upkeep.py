"""Upkeep jobs against reference SQL, and that a second run finds nothing to do."""

import pytest

from croplog.operators.upkeep import merged_varieties
from croplog.plans import upkeep as jobs
from croplog.plans.changes import start_store
from croplog.plans.reference import reference_sql
from tests.helpers import diff, duck_rows, rows, same_multiset


@pytest.mark.parametrize("name", ["merge_duplicate_varieties", "refresh_plant_links"])
def test_matches_reference_sql(spark, sf01, name):
    got, want = rows(getattr(jobs, name)(spark, sf01)), duck_rows(sf01, reference_sql(name))
    assert want and same_multiset(got, want), diff(got, want)


def test_merged_varieties_stay_merged(spark, sf01):
    store = start_store(spark, sf01, "plant_type", "plant")
    plants, types = store.read("plant").count(), store.read("plant_type").count()
    removed = jobs.merge_varieties(store).count()
    assert removed and jobs.merge_varieties(store).count() == 0
    assert store.read("plant").count() == plants and store.read("plant_type").count() == types - removed


def test_one_variety_in_many_spellings(spark):
    # Made-up catalogue entries.
    entries = [(5, "Pea", "Señor ", False), (3, "PEA", "SEÑOR", True), (9, "pea  ", "señor", False), (4, " pea", "señor", False),
               (6, "Pea", "Senor", False), (7, None, "x", False), (8, None, "x", False), (2, "Leek", "a", True), (1, "leek", "A", True)]
    table = spark.createDataFrame(entries, "plant_type_id long, plant_name string, plant_breed string, archived boolean")
    assert sorted(rows(merged_varieties(table))) == [(2, 1), (3, 5), (9, 5)]
