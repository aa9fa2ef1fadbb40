"""Crop rotation and care outcomes against reference SQL and plain loops over small made-up tables."""

import datetime as dt
import random

import pytest

from croplog.operators.successions import care_outcomes, crop_rotation, with_previous
from croplog.plans import reports as jobs
from croplog.plans.reference import reference_sql
from tests.helpers import diff, duck_rows, rows, same_multiset


def at(hour, minute=0):
    return dt.datetime(2020, 5, 1) + dt.timedelta(hours=hour, minutes=minute)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
@pytest.mark.parametrize("name", ["crop_rotation", "care_outcomes"])
def test_matches_reference_sql(spark, sf01, name, folder):
    root = sf01.replace("sf0.01", folder)
    got, want = ([tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in found]
                 for found in (rows(getattr(jobs, name)(spark, root)), duck_rows(root, reference_sql(name))))
    assert want and same_multiset(got, want), diff(got, want)


def test_previous_row_matches_a_loop(spark):
    """Several rows an hour, equal times, hours without rows, and a group of one row."""
    choice = random.Random(7)
    data = [(choice.choice([1, 1, 1, 2, 3]), at(choice.randrange(40), choice.choice([0, 0, 30, 59])), i) for i in range(300)]
    data.append((4, at(1), 300))
    last, want = {}, []
    for by, when, key in sorted(data):
        want.append((key, last.get(by)))
        last[by] = key
    found = with_previous(spark.createDataFrame(data, "g long, t timestamp_ntz, k long"), "g", "t", ["k"], ["k"])
    assert same_multiset(rows(found.select("k", "previous.k")), want)


def test_rotation_by_hand(spark):
    tended = spark.createDataFrame(
        [(1, 1, at(5)), (1, 1, at(2)), (1, 1, at(2)), (2, 1, at(2)), (3, 1, at(9)), (4, 1, at(10)), (5, 2, at(1)), (6, 1, at(3)), (7, 1, at(3))],
        "plant_id long, action_id long, recorded_date timestamp_ntz")
    actions = spark.createDataFrame([(1, True), (2, None)], "action_id long, planted boolean")
    plant = spark.createDataFrame([(1, 1, 1), (2, 2, 1), (3, 9, 1), (4, 1, 1), (5, 1, 1), (6, 1, None), (7, 1, 8)],
                                  "plant_id long, plant_type_id long, location_id long")
    types = spark.createDataFrame([(1, "Leek"), (2, "LEEK  ")], "plant_type_id long, plant_name string")
    cells = spark.createDataFrame([(1,), (2,)], "location_id long")
    assert sorted(rows(crop_rotation(tended, actions, plant, types, cells))) == [
        (1, 1, at(2), "Leek", None, None, None), (1, 2, at(2), "LEEK  ", 1, "Leek", True),
        (1, 3, at(9), None, 2, "LEEK  ", None), (1, 4, at(10), "Leek", 3, None, None)]


def test_outcomes_count_each_step_once(spark):
    visits = [(1, 1, 1, at(0), "wilted"), (2, 1, 9, at(12), "OK"), (2, 1, 9, at(12), "OK"), (3, 1, 1, at(13), "??"),
              (4, 1, None, at(36), "healthy"), (5, 2, 1, at(0), "Wilted"), (6, 2, 2, at(36), "fine"), (7, 8, 1, at(0), "ok"),
              (8, 8, 1, at(1), "ok")]
    tended = spark.createDataFrame(visits, "tended_id long, plant_id long, action_id long, recorded_date timestamp_ntz, plant_condition string")
    actions = spark.createDataFrame([(1, True, None, False), (2, False, True, True)],
                                    "action_id long, watered boolean, fertilized boolean, depested boolean")
    plant = spark.createDataFrame([(1,), (2,)], "plant_id long")
    found = {row[:5]: row[5:] for row in rows(care_outcomes(tended, actions, plant))}
    assert found == {("WILTED", True, False, False, "HEALTHY"): (2, 1.0), ("HEALTHY", False, False, False, "HEALTHY"): (1, 1.0)}
