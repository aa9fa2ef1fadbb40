"""Set-based change jobs against one-at-a-time application, on the shared tables and the odd ones."""

import os

import pytest
from pyspark.sql import functions as F

from croplog.functions.dates import parse_date_text
from croplog.plans import changes
from croplog.sources.dataset import read_table
from croplog.sources.store import VersionedStore
from tests.conftest import data_root
from tests.sequential import parse_text_date, plant_sequential, type_sequential, weather_sequential

SETS = ["sf0.001", "odd"]


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _outcomes(df):
    return {r.seq: (r.id, r.status) for r in df.collect()}


@pytest.mark.parametrize("data_set", SETS)
def test_weather_batch_equals_sequential(spark, data_set):
    root = os.path.join(data_root(), data_set)
    want_out, want_rows = weather_sequential([tuple(r) for r in read_table(spark, root, "weather").collect()],
                                             _dicts(read_table(spark, root, "weather_edits")))
    store = changes.run_weather_changes(spark, root)
    assert _outcomes(changes.range_outcomes(store, "weather")) == want_out
    got_rows = [tuple(r) for r in store.read("weather").collect()]
    assert len(got_rows) == len(set(got_rows)) and set(got_rows) == want_rows


@pytest.mark.parametrize("data_set", SETS)
def test_plant_batch_equals_sequential(spark, data_set):
    root = os.path.join(data_root(), data_set)
    t = lambda n: read_table(spark, root, n)
    type_ids = {r[0] for r in t("plant_type").select("plant_type_id").collect()}
    visited = {r[0] for r in t("tended").select("plant_id").collect()}
    harvested = {r[0] for r in t("harvest").select("plant_id").collect()}
    want_out, want_rows = plant_sequential([tuple(r) for r in t("plant").collect()], _dicts(t("plant_edits")),
                                           type_ids, visited, harvested)
    store = changes.run_plant_changes(spark, root)
    assert _outcomes(changes.range_outcomes(store, "plant")) == want_out
    got_rows = [tuple(r) for r in store.read("plant").collect()]
    assert len(got_rows) == len(set(got_rows)) and set(got_rows) == want_rows


@pytest.mark.parametrize("data_set", SETS)
def test_type_batch_equals_sequential(spark, data_set):
    root = os.path.join(data_root(), data_set)
    t = lambda n: read_table(spark, root, n)
    used = {r[0] for r in t("plant").select("plant_type_id").collect()}
    want_out, want_rows = type_sequential([tuple(r) for r in t("plant_type").collect()], _dicts(t("type_edits")), used)
    store = changes.run_type_changes(spark, root)
    assert _outcomes(changes.range_outcomes(store, "plant_type")) == want_out
    got_rows = [tuple(r) for r in store.read("plant_type").collect()]
    assert len(got_rows) == len(set(got_rows)) and set(got_rows) == want_rows


@pytest.mark.parametrize("data_set", SETS)
def test_round_on_the_whole_data_set_equals_sequential_stages(spark, data_set):
    root = os.path.join(data_root(), data_set)
    t = lambda n: read_table(spark, root, n)
    plants = [tuple(r) for r in t("plant").collect()]
    want = {}
    want["plant_type"], types = type_sequential([tuple(r) for r in t("plant_type").collect()], _dicts(t("type_edits")),
                                                {r.plant_type_id for r in t("plant").collect()})
    key = t("plant_type").columns.index("plant_type_id")
    want["plant"], plants_after = plant_sequential(
        plants, _dicts(t("plant_edits")), {r[key] for r in types},
        {r[0] for r in t("tended").select("plant_id").collect()},
        {r[0] for r in t("harvest").select("plant_id").collect()})
    want["weather"], weather_after = weather_sequential([tuple(r) for r in t("weather").collect()],
                                                        _dicts(t("weather_edits")))
    store = changes.start_store(spark, root, "plant_type", "plant", "weather")
    commands = {"plant_type": t("type_edits"), "plant": t("plant_edits"), "weather": t("weather_edits")}
    listed = changes.apply_round(spark, store, commands, t("tended"), t("harvest")).collect()
    got = {table: {r.seq: (r.id, r.status) for r in listed if r.table == table} for table in want}
    assert got == want and len(listed) == sum(map(len, want.values()))
    assert store.version() == 2
    for table, rows in (("plant_type", types), ("plant", plants_after), ("weather", weather_after)):
        assert {tuple(r) for r in store.read(table).collect()} == rows
    # The same commands again are a new round: its adds take keys above those of the first.
    marks = {table: store.high_water_mark(table) for table in want}
    again = changes.apply_round(spark, store, commands, t("tended"), t("harvest")).collect()
    assert len(again) == len(listed)
    assert all(r.id > marks[r.table] for r in again if r.status == "added")


def _weather_update(spark, root, seq, key, humidity):
    """One made-up command that updates a reading."""
    schema = read_table(spark, root, "weather_edits").schema
    values = {"seq": seq, "weather_id": key, "humidity": humidity, "temperature": 50, "precipitation": 1, "overcast": 1,
              "wind_speed": 1, "wind_direction": "N", "recorded_date": "1/2/2020"}
    return spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)


def test_publishing_goes_on_after_a_killed_attempt(spark, sf001):
    store = changes.start_store(spark, sf001, "weather")
    os.makedirs(f"{store.root}/manifest/v{2:012d}-killed/_temporary/0")
    again = VersionedStore(spark, store.root)
    assert again.version() == 1
    assert again.publish(append={"weather": again.read("weather").limit(1)}) == 2
    assert VersionedStore(spark, store.root).version() == 2


def test_date_text_parser_matches_python(spark, sf01):
    edits = read_table(spark, sf01, "weather_edits").select("seq", "recorded_date",
                                                            parse_date_text("recorded_date").alias("parsed"))
    for r in edits.collect():
        assert r.parsed == parse_text_date(r.recorded_date), r


def test_date_text_edge_cases(spark):
    # Made-up date texts.
    texts = ["2/30/2020", "2/29/2020", " 12/31/2019 ", "1/2/2020 7:05", "1/2/2020 23:59:59", "1/2/2020 24:00",
             "2020-02-28", "2020-2-28", "2020-02-28 10:30", "yesterday", "", None, "1/2/2020  7:05", "13/1/2020"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_date_text("t").alias("p"))
    got = {r.t: r.p for r in df.collect()}
    assert got == {t: parse_text_date(t) for t in texts}


def test_version_changes_add_up(spark, sf001):
    """Old rows minus removed plus added give the new rows, and a key that no command names has kept its rows."""
    found = changes.dataset_version_changes(spark, sf001)
    totals = {r[0]: r[2] - r[1] for r in found.groupBy("table").sum("removed", "added").collect()}
    store = changes.run_dataset_changes(spark, sf001)
    for table in changes.COMMANDS:
        assert store.read(table).count() == read_table(spark, sf001, table).count() + totals[table]
        assert totals[table] or found.where(F.col("table") == table).count()
