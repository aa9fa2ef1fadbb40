"""Report and lookup jobs over a data set folder, with the default parameters of the standing reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from croplog.operators import fieldwork, intervals, lookups, periods, reports, seasons, successions
from croplog.operators.asof import weather_at_visits
from croplog.session import keep_tasks_small, work_dir
from croplog.sources.dataset import CropTables

# Default parameters of the standing lookups.
HARVEST_WINDOW = ("2019-12-31 00:00:00", "2020-05-08 00:00:00")
OBSERVATION_WINDOW = ("2019-12-08 00:00:00", "2019-12-31 00:00:00")
PH_RANGE = (0.0, 5.0)
BREED_EXACT_TERM = "Roma"
BREED_PATTERN = "Gold"
NAME_EXACT_TERM = "Tomato"
NAME_PATTERN = "umbe"
LOCATION_PATTERN = "omat"


def active_plants(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return reports.active_plants(t.plant, t.plant_type)


def type_catalog(spark: SparkSession, root: str) -> DataFrame:
    return reports.type_catalog(CropTables(spark, root).plant_type)


def watered_events(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return reports.watered_events(t.plant, t.tended, t.care_action, t.plant_type)


def depested_events(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return reports.depested_events(t.plant, t.tended, t.care_action, t.plant_type)


def fertilized_events(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return reports.fertilized_events(t.plant, t.tended, t.care_action, t.plant_type)


def planted_events(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return reports.planted_events(t.plant, t.tended, t.care_action, t.plant_type)


def harvest_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return reports.harvest_forecast(t.plant, t.plant_type, t.tended)


def harvest_forecast_planted(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return reports.harvest_forecast(t.plant, t.plant_type, t.tended, t.care_action, planted_only=True)


def plant_locations(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return reports.plant_locations(t.plant, t.field_location)


def harvests_due(spark: SparkSession, root: str, start: object = HARVEST_WINDOW[0],
                 end: object = HARVEST_WINDOW[1]) -> DataFrame:
    t = CropTables(spark, root)
    return reports.harvests_due(t.plant, t.plant_type, t.tended, start, end)


def harvests_due_with_locations(spark: SparkSession, root: str, start: object = HARVEST_WINDOW[0],
                                end: object = HARVEST_WINDOW[1]) -> DataFrame:
    t = CropTables(spark, root)
    return reports.harvests_due_with_locations(t.plant, t.plant_type, t.tended, t.field_location, start, end)


def care_history(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return reports.care_history(t.tended, t.care_action, t.soil_condition, t.plant)


def plants_sorted(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return reports.plants_sorted(t.plant, t.plant_type)


def types_sorted(spark: SparkSession, root: str) -> DataFrame:
    return lookups.types_sorted(CropTables(spark, root).plant_type)


def grid_sorted(spark: SparkSession, root: str) -> DataFrame:
    return reports.grid_sorted(CropTables(spark, root).field_location)


def find_breed_exact(spark: SparkSession, root: str, term: str | None = BREED_EXACT_TERM) -> DataFrame:
    return lookups.find_breed(CropTables(spark, root).plant_type, term, exact=True)


def find_breed_contains(spark: SparkSession, root: str, term: str | None = BREED_PATTERN) -> DataFrame:
    return lookups.find_breed(CropTables(spark, root).plant_type, term, exact=False)


def find_type_exact(spark: SparkSession, root: str, term: str | None = NAME_EXACT_TERM) -> DataFrame:
    return lookups.find_type(CropTables(spark, root).plant_type, term, exact=True)


def find_type_contains(spark: SparkSession, root: str, term: str | None = NAME_PATTERN) -> DataFrame:
    return lookups.find_type(CropTables(spark, root).plant_type, term, exact=False)


def weather_between(spark: SparkSession, root: str, start: object = OBSERVATION_WINDOW[0],
                    end: object = OBSERVATION_WINDOW[1]) -> DataFrame:
    return lookups.weather_between(CropTables(spark, root).weather, start, end)


def conditions_between(spark: SparkSession, root: str, start: object = OBSERVATION_WINDOW[0],
                       end: object = OBSERVATION_WINDOW[1]) -> DataFrame:
    return lookups.conditions_between(CropTables(spark, root).tended, start, end)


def soil_by_ph(spark: SparkSession, root: str, low: float | None = PH_RANGE[0],
               high: float | None = PH_RANGE[1]) -> DataFrame:
    return lookups.soil_by_ph(CropTables(spark, root).soil_condition, low, high)


def locations_by_type(spark: SparkSession, root: str, term: str | None = LOCATION_PATTERN) -> DataFrame:
    t = CropTables(spark, root)
    return lookups.locations_by_type(t.plant, t.field_location, t.plant_type, term)


def locations_cross_names(spark: SparkSession, root: str, term: str | None = LOCATION_PATTERN) -> DataFrame:
    t = CropTables(spark, root)
    return lookups.locations_cross_names(t.plant, t.field_location, t.plant_type, term)


def plant_condition_messages(spark: SparkSession, root: str) -> DataFrame:
    return reports.condition_messages(CropTables(spark, root).tended)


def latest_condition_per_plant(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return reports.latest_conditions(t.tended, t.plant)


def plant_condition_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.condition_summary(CropTables(spark, root).tended)


def weather_at_visit(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return weather_at_visits(t.tended, t.weather)


def harvest_yield_by_variety(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return reports.harvest_yield(t.harvest, t.plant, t.plant_type)


def plant_life_record(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return seasons.life_records(t.plant, t.plant_type, t.field_location, t.tended, t.care_action, t.harvest)


def condition_timeline(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return seasons.condition_spells(t.tended, t.plant)


def soil_map(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return seasons.soil_of_cells(t.field_location, t.plant, t.tended, t.soil_condition)


def growing_season_report(spark: SparkSession, root: str) -> DataFrame:
    keep_tasks_small(spark)
    t = CropTables(spark, root)
    return seasons.growing_seasons(t.harvest, t.plant, t.plant_type, t.tended, t.care_action, t.weather)


def crop_rotation(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return successions.crop_rotation(t.tended, t.care_action, t.plant, t.plant_type, t.field_location)


def care_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return successions.care_outcomes(t.tended, t.care_action, t.plant)


def frost_in_growing_seasons(spark: SparkSession, root: str, freezing: int = 32) -> DataFrame:
    keep_tasks_small(spark)
    t = CropTables(spark, root)
    return intervals.frost_in_seasons(t.harvest, t.plant, t.tended, t.care_action, t.weather, freezing)


def field_work_sessions(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    t = CropTables(spark, root)
    return fieldwork.work_sessions(t.tended, t.plant, t.field_location, gap)


def yield_totals(spark: SparkSession, root: str) -> DataFrame:
    t = CropTables(spark, root)
    return fieldwork.yield_totals(t.harvest, t.plant, t.field_location)


def best_plants_by_variety(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = CropTables(spark, root)
    return fieldwork.best_plants(t.harvest, t.plant, k)


def care_and_soil_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Months and years, both from monthly summaries that are stored first."""
    t = CropTables(spark, root)
    path = work_dir(spark, "monthly-summaries")
    periods.monthly_summaries(t.tended, t.soil_condition).write.parquet(path)
    months = spark.read.parquet(path)
    return periods.by_period(months, "month").union(periods.by_period(months, "year"))
