"""Reports and lookups against reference SQL run by DuckDB, plus order and edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from croplog.operators import lookups, reports
from croplog.plans import reports as jobs
from croplog.plans.reference import reference_names, reference_sql
from tests.helpers import diff, duck_rows, rows, same_multiset

# These reports hold sums or means of doubles and are compared, rounded, in test_seasons and test_successions.
SEASON_JOBS = {"plant_life_record", "condition_timeline", "soil_map", "growing_season_report", "care_outcomes"}
REPORT_JOBS = [n for n in reference_names() if hasattr(jobs, n) and n not in SEASON_JOBS]
OTHER_JOBS = [n for n in reference_names() if not hasattr(jobs, n) and n in ("load_text_dates", "write_roundtrip", "load_generated_keys")]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_matches_reference_sql(spark, sf01, name):
    got = rows(getattr(jobs, name)(spark, sf01))
    want = duck_rows(sf01, reference_sql(name))
    assert same_multiset(got, want), diff(got, want)


@pytest.mark.parametrize("name", OTHER_JOBS)
def test_jobs_match_reference_sql(spark, sf01, name):
    from croplog.plans import keys, publishing
    job = getattr(publishing, name, None) or getattr(keys, name)
    got = rows(job(spark, sf01))
    want = duck_rows(sf01, reference_sql(name))
    assert same_multiset(got, want), diff(got, want)


def test_plants_sorted_order(spark, sf01):
    ids = [r.plant_id for r in jobs.plants_sorted(spark, sf01).collect()]
    assert ids == sorted(ids) and len(ids) == len(set(ids))


def test_types_sorted_order(spark, sf01):
    names = [r.plant_name for r in jobs.types_sorted(spark, sf01).collect()]
    keys = [(n is not None, (n or "").rstrip(" ").lower()) for n in names]
    assert keys == sorted(keys)


def test_grid_sorted_order(spark, sf01):
    cells = [(r.field_column, r.field_row) for r in jobs.grid_sorted(spark, sf01).collect()]
    assert cells == sorted(cells)


@pytest.fixture
def catalogue(spark):
    # Made-up catalogue rows for edge cases.
    data = [(1, "Plum", "Plum ", 10, "d", False), (2, "plum", " plum", 10, "d", False),
            (3, "Pepper", "Jalapeño", 10, "d", False), (4, None, None, 10, "d", True),
            (5, "Odd", "a\\b.c(d)", 10, "d", False), (6, "Leek", "Roma", 10, None, False)]
    return spark.createDataFrame(data, "plant_type_id bigint, plant_name string, plant_breed string, "
                                       "days_to_harvest int, description string, archived boolean")


def _breeds(df):
    return sorted((r.plant_breed for r in df.collect()), key=str)


def test_exact_ignores_case_and_trailing_blanks_only(catalogue):
    assert _breeds(lookups.find_breed(catalogue, "plum", exact=True)) == ["Plum "]
    assert _breeds(lookups.find_breed(catalogue, " plum", exact=True)) == [" plum"]
    assert _breeds(lookups.find_breed(catalogue, "PLUM   ", exact=True)) == ["Plum "]
    assert _breeds(lookups.find_breed(catalogue, "Jalapeno", exact=True)) == []
    assert _breeds(lookups.find_breed(catalogue, None, exact=True)) == []


def test_pattern_wildcards(catalogue):
    plum = ["Plum ", " plum"]
    assert _breeds(lookups.find_breed(catalogue, "p_um")) == sorted(plum)
    assert _breeds(lookups.find_breed(catalogue, "p%m")) == sorted(plum)
    assert _breeds(lookups.find_breed(catalogue, "[o-q]lum")) == sorted(plum)
    assert _breeds(lookups.find_breed(catalogue, "[^p]lum")) == []
    assert _breeds(lookups.find_breed(catalogue, "x[^p]lum")) == []


def test_pattern_literals_and_empty_terms(catalogue):
    assert _breeds(lookups.find_breed(catalogue, "a\\b.c(d)")) == ["a\\b.c(d)"]
    assert _breeds(lookups.find_breed(catalogue, ".")) == ["a\\b.c(d)"]
    everything = 5
    assert len(_breeds(lookups.find_breed(catalogue, ""))) == everything
    assert len(_breeds(lookups.find_breed(catalogue, None))) == everything


def test_range_bounds(spark):
    # Made-up readings around the bounds.
    t0 = dt.datetime(2020, 1, 1)
    data = [(1, 1, 1, 1, 1, 1, "N", t0), (2, 1, 1, 1, 1, 1, "N", dt.datetime(2020, 1, 2)),
            (3, 1, 1, 1, 1, 1, "N", dt.datetime(2020, 1, 2, 0, 0, 1))]
    weather = spark.createDataFrame(data, "weather_id bigint, humidity int, temperature int, precipitation int, "
                                          "overcast int, wind_speed int, wind_direction string, "
                                          "recorded_date timestamp_ntz")
    got = sorted(r.weather_id for r in lookups.weather_between(weather, "2020-01-01", "2020-01-02").collect())
    assert got == [1, 2]
    assert lookups.weather_between(weather, "2020-01-02", "2020-01-01").count() == 0
    assert lookups.weather_between(weather, None, "2020-01-02").count() == 0


def test_forecast_keeps_time_and_planted_only(spark):
    # Made-up plant, type, actions and visits.
    plant = spark.createDataFrame([(1, 7, None, None, None, None, 0)],
                                  "plant_id bigint, plant_type_id bigint, harvest_id bigint, tended_id bigint, "
                                  "location_id bigint, photo_id bigint, archived int")
    types = spark.createDataFrame([(7, "Pea", "Sugar", 2, "", False)],
                                  "plant_type_id bigint, plant_name string, plant_breed string, "
                                  "days_to_harvest int, description string, archived boolean")
    actions = spark.createDataFrame([(1, True, True, False, False, False), (2, False, True, False, False, False)],
                                    "action_id bigint, planted boolean, watered boolean, fertilized boolean, "
                                    "depested boolean, no_action boolean")
    when = dt.datetime(2020, 2, 28, 10, 30)
    visits = spark.createDataFrame([(1, 1, 1, 1, when, "OK"), (2, 1, 1, 1, when, "OK"), (3, 1, 2, 1, when, "OK")],
                                   "tended_id bigint, plant_id bigint, action_id bigint, soil_cond_id bigint, "
                                   "recorded_date timestamp_ntz, plant_condition string")
    forecast = reports.harvest_forecast(plant, types, visits)
    assert forecast.count() == 3
    assert {r.harvest_date for r in forecast.collect()} == {dt.datetime(2020, 3, 1, 10, 30)}
    assert reports.harvest_forecast(plant, types, visits, actions, planted_only=True).count() == 2
    assert reports.watered_events(plant, visits, actions, types).count() == 1
    assert reports.planted_events(plant, visits, actions, types).count() == 2
    due = reports.harvests_due(plant, types, visits, "2020-03-01", "2020-03-02")
    assert due.count() == 1


def test_forecast_plan_has_no_python(spark, sf001):
    plan = jobs.watered_events(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_harvest_yield_by_hand(spark):
    from decimal import Decimal
    t = dt.datetime
    types = spark.createDataFrame([(1, "Tomato", "Roma", 60, None, False), (2, "Bean", "Pole", 50, "", True)],
                                  "plant_type_id bigint, plant_name string, plant_breed string, days_to_harvest int,"
                                  " description string, archived boolean")
    plants = spark.createDataFrame([(1, 1), (2, 2), (3, 99)], "plant_id bigint, plant_type_id bigint")
    # Plant 1 takes most harvests; plant 3 has an unknown variety and plant 4 does not exist.
    harvest_rows = [(i, 1, t(2020, 1, 31, 23, 59) if i % 2 else t(2020, 2, 1), 0.1 * i, 0.2) for i in range(1, 41)]
    harvest_rows += [(41, 2, t(2020, 1, 5), None, 1.5), (42, 2, t(2020, 1, 6), 2.5, None),
                     (43, 3, t(2020, 1, 5), 9.9, 9.9), (44, 4, t(2020, 1, 5), 9.9, 9.9)]
    harvests = spark.createDataFrame(harvest_rows, "harvest_id bigint, plant_id bigint, recorded_date timestamp_ntz,"
                                                   " num_harvest double, num_waste double")
    got = {(r.plant_type_id, r.month): (r.harvests, r.total_harvest, r.total_waste)
           for r in reports.harvest_yield(harvests, plants, types).collect()}
    want = {}
    for _, plant_id, when, amount, waste in harvest_rows:
        type_id = {1: 1, 2: 2}.get(plant_id)
        if type_id is None:
            continue
        n, a, w = want.get((type_id, when.date().replace(day=1)), (0, Decimal(0), Decimal(0)))
        want[(type_id, when.date().replace(day=1))] = (
            n + 1, a + (Decimal(f"{amount:.3f}") if amount is not None else 0),
            w + (Decimal(f"{waste:.3f}") if waste is not None else 0))
    assert got == want
