"""SQL access: the record tables and reports as named views, and the catalogue lookups as SQL table functions.

`register_views` makes `SELECT ... FROM active_plants JOIN plant_locations ...` work in `spark.sql`. The views are
the same lazy DataFrames the Python API returns, so SQL and Python plans are identical.

`register_lookup_functions` defines

    find_breed(term STRING, exact BOOLEAN DEFAULT false) RETURNS TABLE (plant_name, plant_breed, description)
    find_type(term STRING, exact BOOLEAN DEFAULT false)  RETURNS TABLE (plant_name, plant_breed, description)

as SQL functions over the `plant_type` view. `register_record_functions` adds

    weather_between(first TIMESTAMP_NTZ, final TIMESTAMP_NTZ)     conditions_between(first, final)
    harvests_due(first TIMESTAMP_NTZ, final TIMESTAMP_NTZ)        soil_by_ph(low DOUBLE, high DOUBLE)
    locations_by_type(term STRING)

over the views of `register_views`, with the columns of the Python lookups of those names. Callers bind arguments with parameter markers
(`spark.sql("SELECT * FROM find_breed(:term)", args={"term": "Gold"})`), never by pasting text into SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from croplog.functions.patterns import PATTERN_REGEX_SQL
from croplog.operators import fieldwork, lookups, reports, seasons, successions
from croplog.operators.asof import weather_at_visits
from croplog.plans.reports import HARVEST_WINDOW, LOCATION_PATTERN, OBSERVATION_WINDOW, PH_RANGE
from croplog.sources.dataset import CropTables
from croplog.sources.schema import RECORD_TABLES

LIKE_REGEX_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION croplog_like_regex(term STRING) RETURNS STRING RETURN {PATTERN_REGEX_SQL}
"""

LOOKUP_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(term STRING, exact BOOLEAN DEFAULT false)
RETURNS TABLE (plant_name STRING, plant_breed STRING, description STRING)
RETURN SELECT plant_name, plant_breed, description FROM plant_type
WHERE CASE WHEN exact THEN coalesce(lower(rtrim({column})) = lower(rtrim(term)), false)
           WHEN term IS NULL OR term = '' THEN {column} IS NOT NULL
           ELSE coalesce({column} RLIKE croplog_like_regex(term), false) END
"""

REPORT_VIEWS = {
    "active_plants": lambda t: reports.active_plants(t.plant, t.plant_type),
    "type_catalog": lambda t: reports.type_catalog(t.plant_type),
    "watered_events": lambda t: reports.watered_events(t.plant, t.tended, t.care_action, t.plant_type),
    "depested_events": lambda t: reports.depested_events(t.plant, t.tended, t.care_action, t.plant_type),
    "fertilized_events": lambda t: reports.fertilized_events(t.plant, t.tended, t.care_action, t.plant_type),
    "planted_events": lambda t: reports.planted_events(t.plant, t.tended, t.care_action, t.plant_type),
    "harvest_forecast": lambda t: reports.harvest_forecast(t.plant, t.plant_type, t.tended),
    "harvest_forecast_planted": lambda t: reports.harvest_forecast(t.plant, t.plant_type, t.tended, t.care_action,
                                                                   planted_only=True),
    "plant_locations": lambda t: reports.plant_locations(t.plant, t.field_location),
    "care_history": lambda t: reports.care_history(t.tended, t.care_action, t.soil_condition, t.plant),
    "plant_condition_messages": lambda t: reports.condition_messages(t.tended),
    "plant_condition_summary": lambda t: reports.condition_summary(t.tended),
    "latest_condition_per_plant": lambda t: reports.latest_conditions(t.tended, t.plant),
    "harvest_yield_by_variety": lambda t: reports.harvest_yield(t.harvest, t.plant, t.plant_type),
    "weather_at_visit": lambda t: weather_at_visits(t.tended, t.weather),
    "plant_life_record": lambda t: seasons.life_records(t.plant, t.plant_type, t.field_location, t.tended,
                                                        t.care_action, t.harvest),
    "condition_timeline": lambda t: seasons.condition_spells(t.tended, t.plant),
    "soil_map": lambda t: seasons.soil_of_cells(t.field_location, t.plant, t.tended, t.soil_condition),
    "growing_season_report": lambda t: seasons.growing_seasons(t.harvest, t.plant, t.plant_type, t.tended,
                                                               t.care_action, t.weather),
    "crop_rotation": lambda t: successions.crop_rotation(t.tended, t.care_action, t.plant, t.plant_type, t.field_location),
    "care_outcomes": lambda t: successions.care_outcomes(t.tended, t.care_action, t.plant),
    "yield_totals": lambda t: fieldwork.yield_totals(t.harvest, t.plant, t.field_location),
    "harvests_due": lambda t: reports.harvests_due(t.plant, t.plant_type, t.tended, *HARVEST_WINDOW),
    "harvests_due_with_locations": lambda t: reports.harvests_due_with_locations(
        t.plant, t.plant_type, t.tended, t.field_location, *HARVEST_WINDOW),
    "plants_sorted": lambda t: reports.plants_sorted(t.plant, t.plant_type),
    "types_sorted": lambda t: lookups.types_sorted(t.plant_type),
    "grid_sorted": lambda t: reports.grid_sorted(t.field_location),
}


def register_views(tables: CropTables) -> list[str]:
    """Register the nine record tables and every report as temporary views; returns the view names."""
    for name in RECORD_TABLES:
        tables[name].createOrReplaceTempView(name)
    for name, build in REPORT_VIEWS.items():
        build(tables).createOrReplaceTempView(name)
    return [*RECORD_TABLES, *REPORT_VIEWS]


def register_lookup_functions(spark: SparkSession, plant_type: DataFrame) -> None:
    """Register `find_breed` and `find_type` over `plant_type` (also registered as the view of that name)."""
    plant_type.createOrReplaceTempView("plant_type")
    spark.sql(LIKE_REGEX_FUNCTION)
    spark.sql(LOOKUP_FUNCTION.format(name="find_breed", column="plant_breed"))
    spark.sql(LOOKUP_FUNCTION.format(name="find_type", column="plant_name"))


RECORD_FUNCTIONS = (
    """
CREATE OR REPLACE TEMPORARY FUNCTION weather_between(first TIMESTAMP_NTZ, final TIMESTAMP_NTZ)
RETURNS TABLE (weather_id BIGINT, humidity INT, temperature INT, precipitation INT, overcast INT, wind_speed INT,
               wind_direction STRING, recorded_date TIMESTAMP_NTZ)
RETURN SELECT * FROM weather WHERE recorded_date BETWEEN first AND final
""", """
CREATE OR REPLACE TEMPORARY FUNCTION conditions_between(first TIMESTAMP_NTZ, final TIMESTAMP_NTZ)
RETURNS TABLE (plant_id BIGINT, recorded_date TIMESTAMP_NTZ, plant_condition STRING)
RETURN SELECT plant_id, recorded_date, plant_condition FROM tended WHERE recorded_date BETWEEN first AND final
""", """
CREATE OR REPLACE TEMPORARY FUNCTION harvests_due(first TIMESTAMP_NTZ, final TIMESTAMP_NTZ)
RETURNS TABLE (plant_id BIGINT, harvest_date TIMESTAMP_NTZ)
RETURN SELECT DISTINCT plant_id, harvest_date FROM harvest_forecast WHERE harvest_date BETWEEN first AND final
""", """
CREATE OR REPLACE TEMPORARY FUNCTION soil_by_ph(low DOUBLE, high DOUBLE)
RETURNS TABLE (soil_cond_id BIGINT, recorded_date TIMESTAMP_NTZ, ph DOUBLE, moisture_lvl DOUBLE, nitrogen_lvl DOUBLE,
               phosphorus_lvl DOUBLE)
RETURN SELECT soil_cond_id, recorded_date, ph, moisture_lvl, nitrogen_lvl, phosphorus_lvl FROM soil_condition
WHERE ph BETWEEN low AND high
""", """
CREATE OR REPLACE TEMPORARY FUNCTION locations_by_type(term STRING)
RETURNS TABLE (plant_id BIGINT, field_name STRING, field_column INT, field_row INT, plant_name STRING)
RETURN SELECT p.plant_id, l.field_name, l.field_column, l.field_row, y.plant_name
FROM plant p JOIN field_location l ON p.location_id = l.location_id JOIN plant_type y ON p.plant_type_id = y.plant_type_id
WHERE CASE WHEN term IS NULL OR term = '' THEN y.plant_name IS NOT NULL
           ELSE coalesce(y.plant_name RLIKE croplog_like_regex(term), false) END
""")


def register_record_functions(tables: CropTables) -> None:
    """Register the weather, condition, harvest, soil and location lookups over the views of `tables`."""
    register_views(tables)
    for definition in (LIKE_REGEX_FUNCTION, *RECORD_FUNCTIONS):
        tables.spark.sql(definition)


LIVE_PLANT_CELLS_SQL = """
SELECT a.plant_id, a.plant_name, l.field_name, l.field_column, l.field_row
FROM active_plants a JOIN plant_locations l ON a.plant_id = l.plant_id
"""


def sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    """Live plants with their field cell, written in SQL over the report views."""
    register_views(CropTables(spark, root))
    return spark.sql(LIVE_PLANT_CELLS_SQL)


LOOKUP_CALLS_SQL = """
SELECT 'find_breed_contains' AS call, * FROM find_breed(:breed_pattern)
UNION ALL SELECT 'find_breed_exact' AS call, * FROM find_breed(:breed_term, true)
UNION ALL SELECT 'find_type_contains' AS call, * FROM find_type(:name_pattern)
UNION ALL SELECT 'find_type_exact' AS call, * FROM find_type(term => :name_term, exact => true)
"""


def sql_lookup_function(spark: SparkSession, root: str, breed_pattern: str = "Gold", breed_term: str = "Roma",
                        name_pattern: str = "umbe", name_term: str = "Tomato") -> DataFrame:
    """The four standing lookups called from SQL, tagged by call."""
    register_lookup_functions(spark, CropTables(spark, root).plant_type)
    return spark.sql(LOOKUP_CALLS_SQL, args={"breed_pattern": breed_pattern, "breed_term": breed_term,
                                             "name_pattern": name_pattern, "name_term": name_term})


RECORD_CALLS_SQL = """
SELECT 'weather_between' AS call, weather_id AS id, recorded_date AS event_time, CAST(NULL AS STRING) AS detail
FROM weather_between(:observed_from, :observed_to)
UNION ALL SELECT 'conditions_between', plant_id, recorded_date, plant_condition
FROM conditions_between(:observed_from, :observed_to)
UNION ALL SELECT 'harvests_due', plant_id, harvest_date, NULL FROM harvests_due(:due_from, :due_to)
UNION ALL SELECT 'soil_by_ph', soil_cond_id, recorded_date, NULL FROM soil_by_ph(:ph_low, :ph_high)
UNION ALL SELECT 'locations_by_type', plant_id, NULL, plant_name FROM locations_by_type(:name_pattern)
"""


def sql_record_lookups(spark: SparkSession, root: str) -> DataFrame:
    """The five record lookups called from SQL with the standing reports' parameters, tagged by call."""
    register_record_functions(CropTables(spark, root))
    observed_from, observed_to, due_from, due_to = (
        dt.date.fromisoformat(bound[:10]) for bound in (*OBSERVATION_WINDOW, *HARVEST_WINDOW))
    return spark.sql(RECORD_CALLS_SQL, args={
        "observed_from": observed_from, "observed_to": observed_to, "due_from": due_from, "due_to": due_to,
        "ph_low": PH_RANGE[0], "ph_high": PH_RANGE[1], "name_pattern": LOCATION_PATTERN})
