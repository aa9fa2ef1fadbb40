"""What follows what: plants in the same field cell, and a plant's condition from one visit to the next.

The shared bed holds a large share of all plants and visits, so no cell or plant is ordered whole. Rows are ordered within
an hour, and only the last row of each hour, which the recorded time span bounds, is handed on to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croplog.functions.text import standard_condition
from croplog.operators.reports import visits_by


def with_previous(rows: DataFrame, by: str, at: str, ties: list[str], columns: list[str],
                  known: DataFrame | None = None) -> DataFrame:
    """`rows` with `previous`: `columns` of the row before it in the order of `at`, then `ties`, among those with equal
    `by`; null for the first. `by` and `at` must not be null.

    With `known`, only rows whose `by` is in it are returned; this is looked up for each hour, not for each row. Rows that
    are already dealt out by `by` and `_hour`, the hour of `at`, are not shuffled again."""
    if "_hour" not in rows.columns:
        rows = rows.withColumn("_hour", F.date_trunc("hour", at))
    in_hour = Window.partitionBy(by, "_hour").orderBy(at, *ties)
    hours = rows.groupBy(by, "_hour").agg(F.max_by(F.struct(*columns), F.struct(at, *ties)).alias("_last"))
    if known is not None:
        hours = hours.join(known.select(by), by, "left_semi")
    earlier = hours.select(by, "_hour", F.lag("_last").over(Window.partitionBy(by).orderBy("_hour")).alias("_earlier"))
    return (rows.withColumn("_before", F.lag(F.struct(*columns)).over(in_hour)).join(earlier, [by, "_hour"])
            .withColumn("previous", F.coalesce("_before", "_earlier")).drop("_hour", "_before", "_earlier"))


def crop_rotation(tended: DataFrame, care_action: DataFrame, plant: DataFrame, plant_type: DataFrame,
                  field_location: DataFrame) -> DataFrame:
    """Every plant that was planted in a known field cell, with the plant that was planted there before it.

    A plant counts from its first planting. `same_species` marks a species that follows itself, which wears out the soil;
    it is null where either name is unknown."""
    planted = (tended.join(care_action.where("planted").select("action_id"), "action_id", "left_semi")
               .where("recorded_date is not null").groupBy("plant_id").agg(F.min("recorded_date").alias("planted")))
    placed = (plant.select("plant_id", "plant_type_id", "location_id")
              .join(field_location.select("location_id"), "location_id", "left_semi").join(planted, "plant_id")
              .join(plant_type.select("plant_type_id", "plant_name"), "plant_type_id", "left"))
    in_turn = with_previous(placed, "location_id", "planted", ["plant_id"], ["plant_id", "plant_name"])
    return in_turn.select(
        "location_id", "plant_id", "planted", "plant_name", F.col("previous.plant_id").alias("previous_plant_id"),
        F.col("previous.plant_name").alias("previous_name"),
        (F.lower(F.rtrim("plant_name")) == F.lower(F.rtrim("previous.plant_name"))).alias("same_species"))


def care_outcomes(tended: DataFrame, care_action: DataFrame, plant: DataFrame) -> DataFrame:
    """How often each condition turned into each other one by a plant's next visit, split by the care given in between.

    Only visits whose note names a standard condition count, resent ones once. Missing flags and unknown actions count as
    no care. Times are added up as whole microseconds, so the mean doesn't depend on the order of addition."""
    care = ["watered", "fertilized", "depested"]
    visits = (visits_by(tended, "_hour", F.date_trunc("hour", "recorded_date"))
              .withColumn("condition", standard_condition("plant_condition"))
              .where("plant_id is not null and condition is not null and recorded_date is not null")
              .select("plant_id", "tended_id", "recorded_date", "condition", "action_id", "_hour"))
    pairs = with_previous(visits, "plant_id", "recorded_date", ["tended_id"], ["recorded_date", "condition", "action_id"],
                          known=plant)
    between = F.timestamp_diff("MICROSECOND", F.col("previous.recorded_date"), F.col("recorded_date"))
    changes = pairs.where("previous is not null").select(
        "previous.condition", "previous.action_id", F.col("condition").alias("next_condition"), between.alias("micros"))
    return (changes.join(care_action.select("action_id", *care), "action_id", "left")
            .groupBy("condition", *[F.coalesce(flag, F.lit(False)).alias(flag) for flag in care], "next_condition")
            .agg(F.count("*").alias("visits"), F.sum(F.col("micros").cast("decimal(28,0)")).alias("micros"))
            .select("condition", *care, "next_condition", "visits",
                    (F.col("micros").cast("double") / F.col("visits") / 86_400_000_000).alias("mean_days")))
