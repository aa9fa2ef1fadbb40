"""Histories over whole seasons: a plant's life record, its condition over time, the soil of each field cell, and how
every harvest grew.

The shared bed collects a large share of all visits, so nothing here orders the visits of such a plant in one task. Their
histories are cut into hours: rows are ordered within a plant's hour, each hour is reduced to one row, and only those
hourly rows, which the recorded time span bounds, are ordered per plant.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from croplog.functions.text import standard_condition
from croplog.operators.reports import plant_days, split_by_workload, visits_by

# How facts add up over time: the aggregate, and how the total of earlier hours joins that of the current one.
Running = tuple[Callable[[str], Column], Callable[[Column, Column], Column]]
TOTAL: Running = (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
LATEST: Running = (F.max, F.greatest)


def up_to(rows: DataFrame, at: Column, facts: DataFrame, columns: list[str], running: Running,
          by: tuple[str, ...] = ()) -> DataFrame:
    """`rows` with `columns` of `facts` aggregated over all facts at or before `at`, among those with equal `by`.

    `facts` holds `by`, `at` and `columns`. No pairs of rows and facts are formed."""
    aggregate, combine = running
    probes = rows.select(*by, at.alias("at"), F.struct(*rows.columns).alias("_row"))
    line = (facts.select(*by, "at", *columns).unionByName(probes, allowMissingColumns=True)
            .withColumn("_hour", F.date_trunc("hour", "at")))
    in_hour = (Window.partitionBy(*by, "_hour").orderBy("at")
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    current = line.select(*by, "_hour", "_row", *[aggregate(c).over(in_hour).alias(c) for c in columns]).where(
        F.col("_row").isNotNull())
    hours_before = Window.partitionBy(*by).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (line.groupBy(*by, "_hour").agg(*[aggregate(c).alias(c) for c in columns])
               .select(*by, "_hour", *[aggregate(c).over(hours_before).alias(f"_earlier_{c}") for c in columns]))
    return current.join(earlier, [*by, "_hour"], "left").select(
        "_row.*", *[combine(F.col(f"_earlier_{c}"), F.col(c)).alias(c) for c in columns])


def growing_seasons(harvest: DataFrame, plant: DataFrame, plant_type: DataFrame, tended: DataFrame,
                    care_action: DataFrame, weather: DataFrame) -> DataFrame:
    """Every harvest of a known plant with its latest planting, the days it grew and the weather it grew in.

    Weather is averaged over the readings from planting to harvest, both included, as the difference of two running
    totals. A harvest without a planting has no days and no weather."""
    harvests = harvest.select("harvest_id", "plant_id", "recorded_date", "num_harvest").join(
        plant_days(plant, plant_type), "plant_id")
    plantings = (tended.join(care_action.where("planted").select("action_id"), "action_id", "left_semi")
                 .select("plant_id", F.col("recorded_date").alias("at"), F.col("recorded_date").alias("planted_date")))
    planted = up_to(harvests, F.col("recorded_date"), plantings, ["planted_date"], LATEST, by=("plant_id",))

    readings = weather.distinct()

    def totals(prefix: str) -> DataFrame:
        return readings.select(
            F.col("recorded_date").alias("at"), F.lit(1).alias(f"{prefix}_readings"),
            *[column.alias(f"{prefix}_{name}") for value in ("temperature", "precipitation")
              for name, column in ((value, F.col(value)), (f"{value}_count", F.col(value).isNotNull().cast("int")))])

    until, before = totals("until"), totals("before")
    # A harvest without a planting is looked up at its own time, which spreads such rows; its weather is blanked below.
    just_before = F.timestamp_add("MICROSECOND", F.lit(-1), F.coalesce("planted_date", "recorded_date"))
    grown = up_to(planted, F.col("recorded_date"), until, until.columns[1:], TOTAL)
    grown = up_to(grown, just_before, before, before.columns[1:], TOTAL)

    def between(name: str) -> Column:
        return F.when(F.col("planted_date").isNotNull(), F.col(f"until_{name}") - F.col(f"before_{name}"))

    def mean(name: str) -> Column:
        return F.try_divide(between(name).cast("double"), between(f"{name}_count"))

    return grown.select(
        "harvest_id", "plant_id", "recorded_date", "num_harvest", "planted_date",
        F.timestamp_diff("DAY", F.col("planted_date"), F.col("recorded_date")).cast("int").alias("days_grown"),
        "days_to_harvest", F.coalesce(between("readings"), F.lit(0)).cast("bigint").alias("readings"),
        mean("temperature").alias("mean_temperature"), mean("precipitation").alias("mean_precipitation"))


def condition_spells(tended: DataFrame, plant: DataFrame) -> DataFrame:
    """Each known plant's successive spells of one standard condition, numbered from 1.

    Resent visits count once; visits whose note names no standard condition are left out and interrupt nothing. The
    busiest plants' visits are ordered by the hour, those of any other plant all at once."""
    busiest, others = split_by_workload(tended)
    return _spells_by_hour(busiest, plant).unionByName(_spells_by_plant(others, plant))


def _with_condition(visits: DataFrame, *columns: str) -> DataFrame:
    return (visits.select("plant_id", "tended_id", "recorded_date", standard_condition("plant_condition").alias("condition"), *columns)
            .where(F.col("condition").isNotNull()))


def _spells_by_plant(tended: DataFrame, plant: DataFrame) -> DataFrame:
    """Spells of plants with few visits each: one shuffle by plant finds resent visits and serves every later step."""
    noted = _with_condition(tended.repartition("plant_id").distinct())
    in_order = Window.partitionBy("plant_id").orderBy("recorded_date", "tended_id", "condition")
    opens_spell = F.coalesce(F.col("condition") != F.lag("condition").over(in_order), F.lit(True))
    spells = (noted.withColumn("opens_spell", opens_spell.cast("bigint"))
              .withColumn("spell", F.sum("opens_spell").over(in_order)).groupBy("plant_id", "spell")
              .agg(F.max("condition").alias("condition"), F.min("recorded_date").alias("first_visit"),
                   F.max("recorded_date").alias("last_visit"), F.count("*").alias("visits")))
    next_visit = F.lead("first_visit").over(Window.partitionBy("plant_id").orderBy("spell"))
    return spells.withColumn("next_visit", next_visit).join(plant.select("plant_id").distinct(), "plant_id")


def _spells_by_hour(tended: DataFrame, plant: DataFrame) -> DataFrame:
    """Spells of plants with very many visits: runs of one condition are found within each hour, then hours that continue
    the previous one's condition are joined.

    Unknown plants drop out with their hours, so visits are never brought together by plant."""
    hour = F.coalesce(F.date_trunc("hour", "recorded_date"), F.lit("0001-01-01").cast("timestamp"))
    noted = _with_condition(visits_by(tended, "hour", hour), "hour")
    in_hour = Window.partitionBy("plant_id", "hour").orderBy("recorded_date", "tended_id", "condition")
    changed = F.coalesce(F.col("condition") != F.lag("condition").over(in_hour), F.lit(False))
    runs = (noted.withColumn("changed", changed.cast("bigint")).withColumn("run", F.sum("changed").over(in_hour))
            .groupBy("plant_id", "hour", "run")
            .agg(F.max("condition").alias("condition"), F.min("recorded_date").alias("first_visit"),
                 F.max("recorded_date").alias("last_visit"), F.count("*").alias("visits")))

    by_hour = Window.partitionBy("plant_id").orderBy("hour")
    opens_spell = F.coalesce(F.col("opening") != F.lag("closing").over(by_hour), F.lit(True))
    hours = (runs.groupBy("plant_id", "hour")
             .agg(F.max("run").alias("last_run"), F.min_by("condition", "run").alias("opening"),
                  F.max_by("condition", "run").alias("closing"))
             .join(plant.select("plant_id"), "plant_id", "left_semi")
             .withColumn("opens_spell", opens_spell.cast("bigint"))
             .select("plant_id", "hour", (F.sum(F.col("opens_spell") + F.col("last_run")).over(by_hour)
                                          - F.col("last_run")).alias("first_spell")))
    spells = (runs.join(hours, ["plant_id", "hour"])
              .groupBy("plant_id", (F.col("first_spell") + F.col("run")).alias("spell"))
              .agg(F.max("condition").alias("condition"), F.min("first_visit").alias("first_visit"),
                   F.max("last_visit").alias("last_visit"), F.sum("visits").alias("visits")))
    following = spells.select("plant_id", (F.col("spell") - 1).alias("spell"), F.col("first_visit").alias("next_visit"))
    return spells.join(following, ["plant_id", "spell"], "left")


def life_records(plant: DataFrame, plant_type: DataFrame, field_location: DataFrame, tended: DataFrame,
                 care_action: DataFrame, harvest: DataFrame) -> DataFrame:
    """One record per plant: variety, field cell, first planting, latest care of each kind, and amounts harvested.

    Visits are reduced to one row per visit key, then to one per plant, so resent visits change nothing and a plant
    with very many visits is summed in parts. Missing amounts count as 0."""
    actions = care_action.select("action_id", "planted", "watered", "fertilized", "depested")

    def when(flag: str) -> Column:
        return F.when(F.col(flag), F.col("recorded_date"))

    times = ("last_watered", "last_fertilized", "last_depested")
    visits = (tended.select("tended_id", "plant_id", "action_id", "recorded_date").join(actions, "action_id", "left")
              .groupBy("plant_id", "tended_id")
              .agg(F.min(when("planted")).alias("first_planted"),
                   *[F.max(when(t.removeprefix("last_"))).alias(t) for t in times]))
    care = visits.groupBy("plant_id").agg(
        F.count("tended_id").alias("visits"), F.min("first_planted").alias("first_planted"),
        *[F.max(t).alias(t) for t in times])
    amounts = harvest.groupBy("plant_id").agg(
        F.count("*").alias("harvests"), F.sum("num_harvest").alias("total_harvest"),
        F.sum("num_waste").alias("total_waste"))
    return (plant.select("plant_id", "plant_type_id", "location_id")
            .join(plant_type.select("plant_type_id", "plant_name", "plant_breed"), "plant_type_id", "left")
            .join(field_location, "location_id", "left")
            .join(care, "plant_id", "left").join(amounts, "plant_id", "left")
            .select("plant_id", "plant_name", "plant_breed", "field_name", "field_column", "field_row",
                    F.coalesce("visits", F.lit(0)).alias("visits"), "first_planted", *times,
                    F.coalesce("harvests", F.lit(0)).alias("harvests"),
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("total_harvest", "total_waste")]))


def soil_of_cells(field_location: DataFrame, plant: DataFrame, tended: DataFrame, soil_condition: DataFrame) -> DataFrame:
    """Every field cell with the newest soil sample taken at a visit to a plant standing there, null where none was.

    The sample's own time decides, then the larger sample key. Its values are shown as stored."""
    sampled = (tended.select("plant_id", "soil_cond_id").distinct()
               .join(plant.select("plant_id", "location_id").where(F.col("location_id").isNotNull()), "plant_id")
               .select("location_id", "soil_cond_id").distinct())
    measures = ("ph", "moisture_lvl", "nitrogen_lvl", "phosphorus_lvl")
    newest = (sampled.join(soil_condition, "soil_cond_id").groupBy("location_id")
              .agg(F.max(F.struct("recorded_date", "soil_cond_id", *measures)).alias("sample")))
    return field_location.join(newest, "location_id", "left").select(
        "location_id", "field_name", "field_column", "field_row", "sample.soil_cond_id", "sample.recorded_date",
        *[f"sample.{m}" for m in measures])
