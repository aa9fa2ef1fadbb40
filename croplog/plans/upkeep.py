"""Upkeep jobs over a data set folder: each publishes the changed tables as one version or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplog.operators import upkeep
from croplog.plans.changes import start_store
from croplog.sources.dataset import read_table
from croplog.sources.schema import RECORD_TABLES
from croplog.sources.store import VersionedStore


def merge_varieties(store: VersionedStore) -> DataFrame:
    """Merge catalogue entries of the same variety, and move their plants. Returns the removed entries with their plants."""
    plant_type, plant = (store.read(name, RECORD_TABLES[name].schema) for name in ("plant_type", "plant"))
    merged = upkeep.merged_varieties(plant_type)
    plants = plant.groupBy("plant_type_id").agg(F.count("*").alias("plants"))
    removed = merged.join(plants, "plant_type_id", "left").select("plant_type_id", "merged_into", F.coalesce("plants", F.lit(0)).alias("plants"))
    store.publish(replace={"plant_type": plant_type.join(merged, "plant_type_id", "left_anti"),
                           "plant": upkeep.moved_plants(plant, merged), "merged_varieties": removed})
    return store.read("merged_varieties")


def merge_duplicate_varieties(spark: SparkSession, root: str) -> DataFrame:
    return merge_varieties(start_store(spark, root, "plant_type", "plant"))


def refresh_plant_links(spark: SparkSession, root: str) -> DataFrame:
    """The plant table after its links to last visits and harvests were replaced by the true ones."""
    store = start_store(spark, root, "plant")
    plant = store.read("plant", RECORD_TABLES["plant"].schema)
    store.publish(replace={"plant": upkeep.relinked_plants(plant, read_table(spark, root, "tended"), read_table(spark, root, "harvest"))})
    return store.read("plant", RECORD_TABLES["plant"].schema)
