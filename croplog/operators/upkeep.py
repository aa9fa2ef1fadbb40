"""Upkeep of the catalogue and the plant table: merging entries of one variety, and true links to last visits and harvests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_varieties(plant_type: DataFrame) -> DataFrame:
    """Catalogue entries to remove and the entry that each merges into: plant_type_id and merged_into.

    Entries are the same variety when name and breed are equal but for case and trailing blanks; one without a name or breed
    is never merged. The lowest key stays, of those not archived if there are any."""
    same = Window.partitionBy(F.lower(F.rtrim("plant_name")), F.lower(F.rtrim("plant_breed")))
    stays = F.coalesce(F.min(F.when(~F.col("archived"), F.col("plant_type_id"))).over(same), F.min("plant_type_id").over(same))
    return (plant_type.where("plant_name is not null and plant_breed is not null")
            .select("plant_type_id", stays.alias("merged_into")).where("plant_type_id <> merged_into"))


def moved_plants(plant: DataFrame, merged: DataFrame) -> DataFrame:
    """The plants, with each removed variety replaced by the one that stays."""
    return plant.join(merged, "plant_type_id", "left").withColumn(
        "plant_type_id", F.coalesce("merged_into", "plant_type_id")).select(*plant.columns)


def relinked_plants(plant: DataFrame, tended: DataFrame, harvest: DataFrame) -> DataFrame:
    """The plants with the keys of their latest visit and latest harvest, null where there is none.

    Of rows at the same time the largest key counts. A plant with very many visits is reduced to one row in every task."""
    def latest(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy("plant_id").agg(F.max(F.struct("recorded_date", key)).alias("last")).select("plant_id", f"last.{key}")

    return (plant.drop("tended_id", "harvest_id").join(latest(tended, "tended_id"), "plant_id", "left")
            .join(latest(harvest, "harvest_id"), "plant_id", "left").select(*plant.columns))
