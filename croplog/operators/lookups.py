"""Lookups: catalogue search by breed or species name, time and pH ranges, and plant locations by species."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplog.functions.patterns import contains_pattern, equals_term, name_order
from croplog.operators.joins import closed_range, timestamp_bound
from croplog.operators.reports import plant_locations, type_catalog

CATALOGUE_COLUMNS = ("plant_name", "plant_breed", "description")


def find_breed(plant_type: DataFrame, term: str | None, exact: bool = False) -> DataFrame:
    """Catalogue entries whose breed equals `term` (exact) or contains it as a wildcard pattern."""
    match = equals_term("plant_breed", term) if exact else contains_pattern("plant_breed", term)
    return plant_type.where(match).select(*CATALOGUE_COLUMNS)


def find_type(plant_type: DataFrame, term: str | None, exact: bool = False) -> DataFrame:
    """Catalogue entries whose species name equals `term` (exact) or contains it as a wildcard pattern."""
    match = equals_term("plant_name", term) if exact else contains_pattern("plant_name", term)
    return plant_type.where(match).select(*CATALOGUE_COLUMNS)


def types_sorted(plant_type: DataFrame) -> DataFrame:
    """The catalogue ordered by species name, case and trailing blanks ignored, null names first."""
    return type_catalog(plant_type).orderBy(name_order("plant_name"))


def weather_between(weather: DataFrame, start: object, end: object) -> DataFrame:
    """Weather readings with recorded_date in [start, end]; the range reaches the Parquet scan."""
    return weather.where(closed_range("recorded_date", timestamp_bound(start), timestamp_bound(end)))


def conditions_between(tended: DataFrame, start: object, end: object) -> DataFrame:
    """Conditions noted at visits in [start, end], whether or not the plant exists, text as stored."""
    return tended.where(closed_range("recorded_date", timestamp_bound(start), timestamp_bound(end))).select(
        "plant_id", "recorded_date", "plant_condition")


def soil_by_ph(soil_condition: DataFrame, low: float | None, high: float | None) -> DataFrame:
    """Soil samples with pH in [low, high]; negative readings are ordinary values."""
    lo = F.lit(low).cast("double")
    hi = F.lit(high).cast("double")
    return soil_condition.where(closed_range("ph", lo, hi))


def locations_by_type(plant: DataFrame, field_location: DataFrame, plant_type: DataFrame, term: str | None) -> DataFrame:
    """Located plants whose own variety's species name contains `term`, with that name.

    Plant, cell and type keys are unique, so each located plant yields at most one row and no distinct pass is needed.
    """
    types = plant_type.where(contains_pattern("plant_name", term)).select("plant_type_id", "plant_name")
    located = plant.select("plant_id", "plant_type_id", "location_id").join(
        field_location.select("location_id", "field_name", "field_column", "field_row"), "location_id")
    return located.join(types, "plant_type_id").select(
        "plant_id", "field_name", "field_column", "field_row", "plant_name")


def locations_cross_names(plant: DataFrame, field_location: DataFrame, plant_type: DataFrame,
                          term: str | None) -> DataFrame:
    """Every located plant paired with every distinct species name matching `term`, whatever the plant's own type.

    The matching names are distinct catalogue names, a bounded set, gathered into one array by a scalar subquery that
    Spark evaluates once; each located plant explodes that array. No name matches: no rows.
    """
    names = (plant_type.where(contains_pattern("plant_name", term)).where(F.col("plant_name").isNotNull())
             .agg(F.array_sort(F.collect_set("plant_name"))))
    located = plant_locations(plant, field_location)
    return located.select("plant_id", "field_name", "field_column", "field_row",
                          F.explode(names.scalar()).alias("plant_name"))
