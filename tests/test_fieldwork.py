"""Frost, field work and yields: cases worked out by hand."""

import datetime as dt
from croplog.operators.intervals import frost_in_seasons, overlapping
from croplog.operators.versions import version_changes
from croplog.plans import reports as jobs
from croplog.sources.dataset import read_table
from tests.helpers import rows, same_multiset

START = dt.date(2020, 1, 1)


def day(number):
    return START + dt.timedelta(days=number)


def at(number, hour=0, minute=0):
    return dt.datetime(2020, 1, 1, hour, minute) + dt.timedelta(days=number)


def test_overlaps_match_all_pairs(spark):
    """Ranges from one day to some years, touching ends, reversed ranges and missing ends."""
    import random
    choice = random.Random(4)

    def ranges(count):
        made = [(i, day(first), day(first + choice.choice([0, 1, 5, 40, 900]))) for i, first in
                enumerate(choice.choices(range(-400, 800), k=count))]
        return made + [(count, day(5), day(4)), (count + 1, None, day(9)), (count + 2, day(9), None)]

    left, right = ranges(120), ranges(90)
    found = overlapping(spark.createDataFrame(left, "i int, a date, b date"), spark.createDataFrame(right, "j int, c date, d date"),
                        ("a", "b"), ("c", "d"))
    want = [(i, j) for i, a, b in left for j, c, d in right if None not in (a, b, c, d) and a <= b and c <= d and a <= d and c <= b]
    assert same_multiset(rows(found.select("i", "j")), want)


def test_frost_is_cut_to_the_season(spark):
    weather = [(at(n, 6), t) for n, t in [(1, 30), (2, 20), (2, 50), (3, 31), (4, 33), (5, None), (6, 32), (8, 10), (9, 12)]]
    tables = {
        "harvest": ([(1, 1, at(8, 3)), (2, 1, at(2)), (3, 2, at(9)), (4, 9, at(9))], "harvest_id long, plant_id long, recorded_date timestamp_ntz"),
        "plant": ([(1,), (2,)], "plant_id long"),
        "tended": ([(1, 1, at(0)), (1, 1, at(2, 1)), (1, 1, at(9)), (2, 2, at(0))], "plant_id long, action_id long, recorded_date timestamp_ntz"),
        "care_action": ([(1, True), (2, None)], "action_id long, planted boolean"),
        "weather": (weather, "recorded_date timestamp_ntz, temperature int")}
    found = frost_in_seasons(*(spark.createDataFrame(*table) for table in tables.values()), freezing=32)
    assert sorted(rows(found)) == [(1, 1, day(1), day(3), 2, 20), (1, 1, day(6), day(6), 1, 32), (1, 1, day(8), day(9), 1, 10),
                                   (2, 1, day(1), day(3), 2, 20)]


def test_versions_are_compared_row_by_row(spark):
    old = [(1, "a"), (1, "a"), (2, None), (3, "x"), (3, "y"), (4, "same"), (None, "n")]
    new = [(1, "a"), (2, None), (3, "x "), (3, "y"), (4, "same"), (5, "new"), (5, "new")]
    schema = "id int, text string"
    found = version_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, "id int, text string"), "id")
    assert same_multiset(rows(found), [(1, 1, 0), (3, 1, 1), (5, 0, 2), (None, 1, 0)])


def test_merged_sketches_stay_within_their_error(spark, sf01):
    visited, acidity = {}, {}
    for r in read_table(spark, sf01, "tended").select("plant_id", "recorded_date").collect():
        for period, start in (("month", r[1].date().replace(day=1)), ("year", r[1].date().replace(day=1, month=1))):
            visited.setdefault((period, start), set()).add(r[0])
    for r in read_table(spark, sf01, "soil_condition").select("ph", "recorded_date").collect():
        for period, start in (("month", r[1].date().replace(day=1)), ("year", r[1].date().replace(day=1, month=1))):
            acidity.setdefault((period, start), []).extend([] if r[0] is None else [r[0]])
    found = {(r.period, r.period_start): r for r in jobs.care_and_soil_by_period(spark, sf01).collect()}
    assert found.keys() == visited.keys() | acidity.keys() and len(found) > 30
    for key, r in found.items():
        plants, values = len(visited.get(key, ())), sorted(acidity.get(key, []))
        assert abs(r.plants - plants) <= 0.05 * plants
        for percent, value in ((10, r.ph_low), (50, r.ph_median), (90, r.ph_high)):
            if not values:
                assert value is None
                continue
            place, allowed = -(-percent * len(values) // 100) - 1, max(1, len(values) // 100)
            assert value in values[max(0, place - allowed):place + allowed + 1], (key, percent)
