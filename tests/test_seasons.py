"""Season histories against reference SQL, and cases worked out by hand."""

import datetime as dt
import random

import pytest

from croplog.operators import seasons
from croplog.plans import reports as jobs
from croplog.plans.reference import reference_sql
from tests.helpers import diff, duck_rows, rows, same_multiset

JOBS = ["plant_life_record", "condition_timeline", "soil_map", "growing_season_report"]


def _rounded(found):
    """Sums and means of doubles depend on the order of addition in their last digits."""
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in found]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf01, name):
    got, want = _rounded(rows(getattr(jobs, name)(spark, sf01))), _rounded(duck_rows(sf01, reference_sql(name)))
    assert want and same_multiset(got, want), diff(got, want)


def test_spells_join_across_hours_and_skip_unreadable_notes(spark):
    def at(hour, minute=0):
        return dt.datetime(2020, 5, 1, hour, minute)

    visits = [(1, 1, at(8), "HEALTHY"), (2, 1, at(8, 5), "wilted"), (3, 1, at(9), "Wilted "), (3, 1, at(9), "Wilted "),
              (4, 1, at(10), "??"), (5, 1, at(12), "WILTED"), (7, 1, at(13), "ok"), (6, 1, at(13), "BURNT"),
              (8, 9, at(8), "HEALTHY"), (9, 2, at(8), None)]
    tended = spark.createDataFrame(visits, "tended_id bigint, plant_id bigint, recorded_date timestamp_ntz, "
                                           "plant_condition string")
    plant = spark.createDataFrame([(1,), (2,)], "plant_id bigint")
    assert sorted(rows(seasons.condition_spells(tended, plant))) == [
        (1, 1, "HEALTHY", at(8), at(8), 1, at(8, 5)), (1, 2, "WILTED", at(8, 5), at(12), 3, at(13)),
        (1, 3, "BURNT", at(13), at(13), 1, at(13)), (1, 4, "HEALTHY", at(13), at(13), 1, None)]


def test_busy_and_other_plants_have_the_same_spells(spark):
    """Made-up visits: resent ones, equal and missing times, two notes under one key, missing and unknown plants."""
    choice = random.Random(5)
    times = [None, *(dt.datetime(2020, 5, 1, hour) for hour in range(9))]
    visits = [(i, choice.choice([1, 1, 2, 3, 9, None]), choice.choice(times), choice.choice(["ok", "Wilted", "burnt", None]))
              for i in range(300)]
    visits += visits[:40] + [(7, 1, dt.datetime(2020, 5, 1, 3), "BURNT"), (7, 1, dt.datetime(2020, 5, 1, 3), "OK")]
    tended = spark.createDataFrame(visits, "tended_id long, plant_id long, recorded_date timestamp_ntz, plant_condition string")
    plant = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (None,)], "plant_id long")
    busy, other = (rows(f(tended, plant).select("plant_id", "spell", "condition", "first_visit", "last_visit", "visits", "next_visit"))
                   for f in (seasons._spells_by_hour, seasons._spells_by_plant))
    assert {row[0] for row in busy} == {1, 2, 3} and same_multiset(busy, other), diff(busy, other)
