"""Validated loads: violation lists against reference SQL, publishing only clean data, and defaults."""

import datetime as dt

import pytest

from croplog.operators.constraints import conform, violations
from croplog.plans import loads
from croplog.plans.reference import reference_names, reference_sql
from croplog.sources.dataset import read_table
from croplog.sources.schema import PLANT_TYPE, RECORD_TABLES, WEATHER
from croplog.sources.store import VersionedStore
from tests.helpers import diff, duck_rows, rows, same_multiset

LOAD_JOBS = [n for n in reference_names() if n.startswith("load_") and hasattr(loads, n)]


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_violations_match_reference_sql(spark, sf01, name):
    got = rows(getattr(loads, name)(spark, sf01))
    want = duck_rows(sf01, reference_sql(name))
    assert same_multiset(got, want), diff(got, want)


def _weather(spark, data):
    return spark.createDataFrame(data, WEATHER.schema)


def test_refused_load_keeps_previous_version(spark, scratch):
    store = VersionedStore(spark, scratch)
    t = dt.datetime(2020, 1, 1)
    # Made-up readings: a clean batch, then one with a repeated key, an over-wide direction and a zero key.
    clean = _weather(spark, [(1, 1, 1, 1, 1, 1, "N", t), (2, 1, 1, 1, 1, 1, "NE", t)])
    assert loads.load_table(spark, store, "weather", clean).count() == 0
    first = sorted(rows(store.read("weather")))
    assert [r[6] for r in first] == ["N ", "NE"]
    assert store.high_water_mark("weather") == 2
    dirty = _weather(spark, [(5, 1, 1, 1, 1, 1, "N", t), (5, 1, 1, 1, 1, 1, "N", t), (6, 1, 1, 1, 1, 1, "NNE", t),
                             (0, 1, 1, 1, 1, None, " SW", t)])
    found = sorted(rows(loads.load_table(spark, store, "weather", dirty)))
    assert found == sorted([("weather", 5, "weather_id", "duplicate_key"), ("weather", 6, "wind_direction", "too_wide"),
                            ("weather", 0, "weather_id", "zero_key"), ("weather", 0, "wind_speed", "not_null"),
                            ("weather", 0, "wind_direction", "too_wide")])
    assert sorted(rows(store.read("weather"))) == first
    assert store.high_water_mark("weather") == 2
    assert store.read("weather_violations").count() == len(found)


def test_defaults_fill_only_omitted_columns(spark):
    # Made-up catalogue rows: one batch omits three columns, the other passes an explicit null.
    omitted = spark.createDataFrame([(1, "Pea", "Sugar")], "plant_type_id bigint, plant_name string, plant_breed string")
    given = spark.createDataFrame([(2, "Pea", "Snow", None, None, None)], PLANT_TYPE.schema)
    assert rows(conform(omitted, PLANT_TYPE)) == [(1, "Pea", "Sugar", 0, "", False)]
    assert rows(conform(given, PLANT_TYPE)) == [(2, "Pea", "Snow", None, None, None)]
    found = sorted(r[2] for r in rows(violations(conform(given, PLANT_TYPE), PLANT_TYPE)))
    assert found == ["archived", "days_to_harvest", "description"]


def test_width_counts_characters(spark):
    # Made-up breed of 40 non-ASCII letters plus trailing blanks: fits; 41 letters: too wide.
    data = [(1, "Pea", "ñ" * 40 + "   ", 1, "", False), (2, "Pea", "ä" * 41, 1, "x" * 1000, False),
            (3, "Pea", "b", 1, "y" * 1001, False)]
    df = spark.createDataFrame(data, PLANT_TYPE.schema)
    found = sorted((r[1], r[2]) for r in rows(violations(df, PLANT_TYPE)))
    assert found == [(2, "plant_breed"), (3, "description")]


def test_dataset_load_is_all_or_nothing(spark, sf001, scratch):
    store = VersionedStore(spark, scratch)
    listed = loads.load_tables(spark, store, {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in RECORD_TABLES})
    assert listed.count() > 0
    assert store.tables() == ["load_violations"]


def test_appended_readings_match_reference_sql(spark, sf01):
    got = rows(loads.append_weather_readings(spark, sf01))
    want = duck_rows(sf01, reference_sql("append_weather_readings"))
    assert same_multiset(got, want), diff(got, want)


def test_delivery_is_added_whole_or_refused_with_every_fault(spark, scratch):
    store = VersionedStore(spark, scratch)
    t = dt.datetime(2020, 1, 1)
    loads.load_table(spark, store, "weather", _weather(spark, [(1, 1, 1, 1, 1, 1, "N", t)]))
    text = "weather_id string, humidity string, temperature int, precipitation int, overcast int, wind_speed int, " \
           "wind_direction string, recorded_date string"
    # Made-up deliveries: the first repeats key 1, has a humidity that is no number and a date that does not exist.
    faulty = spark.createDataFrame([("1", "5", 1, 1, 1, 1, "N", "1/2/2020"), ("7", "wet", 1, 1, 1, 1, "N", "1/2/2020"),
                                    ("8", "5", 1, 1, 1, 1, "N", "2/30/2020"), ("9", "5", 1, 1, 1, 1, "S", "1/2/2020")], text)
    found = sorted(r[1:] for r in rows(loads.append_rows(spark, store, "weather", faulty)))
    assert found == [(1, "weather_id", "duplicate_key"), (7, "humidity", "bad_type"), (7, "humidity", "not_null"),
                     (8, "recorded_date", "bad_type"), (8, "recorded_date", "not_null")]
    assert [r[0] for r in rows(store.read("weather"))] == [1] and store.high_water_mark("weather") == 1
    loads.append_faultless_rows(spark, store, "weather", faulty)
    assert sorted(rows(store.read("weather"))) == [(1, 1, 1, 1, 1, 1, "N ", t),
                                                   (9, 5, 1, 1, 1, 1, "S ", dt.datetime(2020, 1, 2))]
    assert store.high_water_mark("weather") == 9 and store.is_deduplicated("weather")


def test_clean_data_set_is_published_as_one_version(spark, scratch):
    store = VersionedStore(spark, scratch)
    empty = {name: spark.createDataFrame([], spec.schema) for name, spec in RECORD_TABLES.items()}
    reading = _weather(spark, [(3, 1, 1, 1, 1, 1, "N", dt.datetime(2020, 1, 1))])
    assert loads.load_tables(spark, store, {**empty, "weather": reading}).isEmpty()
    assert store.version() == 1 and set(loads.published_tables(store)) == set(RECORD_TABLES)
