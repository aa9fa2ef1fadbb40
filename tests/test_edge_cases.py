"""Hand-built command sequences and publishing failures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from croplog.sources.schema import  PLANT_TYPE, TENDED, WEATHER
from croplog.sources.store import VersionedStore

T0 = dt.datetime(2020, 1, 1)


def _store(spark, scratch, name, schema, data, mark=None):
    store = VersionedStore(spark, scratch)
    start = spark.createDataFrame(data, schema)
    store.publish(replace={name: start}, high_water={name: mark if mark is not None else max(r[0] for r in data)})
    return store


def _statuses(df):
    return [(r.seq, r.id, r.status) for r in df.orderBy("seq").collect()]


def _weather_cmd(seq, key, wind="N", when="1/2/2020", archive=None, humidity=1):
    return (seq, key, humidity, 1, 1, 1, 1, wind, when, archive)


def _plants(spark):
    types = spark.createDataFrame([(7, "Pea", "Sugar", 2, "", False), (8, "Leek", "Blue", 2, "", True)],
                                  PLANT_TYPE.schema)
    # Plant 1 has a visit, 2 only a harvest, 3 neither; plant 4 is archived and uses type 8.
    plants = [(1, 7, None, None, None, 50, 0), (2, 7, None, None, None, None, 0), (3, 7, None, None, None, None, 0),
              (4, 8, None, None, None, None, 1)]
    visits = spark.createDataFrame([(1, 1, 1, 1, T0, "OK")], TENDED.schema)
    harvests = spark.createDataFrame([(1, 2, T0, 1.0, 0.0)], "harvest_id bigint, plant_id bigint, "
                                                           "recorded_date timestamp_ntz, num_harvest double, "
                                                           "num_waste double")
    return types, plants, visits, harvests


def test_failed_publish_leaves_previous_version(spark, scratch):
    store = _store(spark, scratch, "weather", WEATHER.schema, [(1, 1, 1, 1, 1, 1, "N ", T0)])
    broken = spark.createDataFrame([(2, 1, 1, 1, 1, 1, "N ", T0)], WEATHER.schema).withColumn(
        "humidity", F.raise_error(F.lit("disk full")).cast("int"))
    with pytest.raises(Exception):
        store.publish(replace={"weather": broken})
    reader = VersionedStore(spark, scratch)
    assert [r.weather_id for r in reader.read("weather").collect()] == [1]
    assert reader.version() == 1
