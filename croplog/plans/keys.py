"""Key assignment jobs: appending rows without keys, and keys that stay unique after deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplog.operators.changes import TYPE_PAYLOAD, classify_types
from croplog.operators.constraints import conform, highest_key
from croplog.operators.keys import assign_keys
from croplog.plans.changes import start_store
from croplog.sources.dataset import read_table
from croplog.sources.schema import PLANT_TYPE
from croplog.sources.store import VersionedStore


def append_with_new_keys(spark: SparkSession, store: VersionedStore, new_rows: DataFrame) -> DataFrame:
    """Append catalogue rows that carry no key, in `seq` order.

    Rows that break a catalogue rule (a required value missing, name or breed over 40 characters, description over
    1,000) are refused and take no key; the k-th accepted row gets the stored high-water mark plus k. The appended
    catalogue and the new mark are published together. Returns (seq, plant_type_id, accepted)."""
    checked = classify_types(new_rows.withColumn("plant_type_id", F.lit(0).cast("bigint")).withColumn(
        "archived", F.lit(0)))
    mark = store.high_water_mark("plant_type")
    current = store.read("plant_type", PLANT_TYPE.schema)
    if mark is None:
        mark = highest_key(current, "plant_type_id") or 0
    keyed = assign_keys(checked.where("valid").select("seq"), "seq", "plant_type_id", mark)
    result = checked.select("seq", "valid").join(keyed, "seq", "left").select(
        "seq", "plant_type_id", F.col("valid").alias("accepted"))
    staged = spark.read.parquet(store.stage("plant_type_new_keys", result))
    added = staged.where("accepted").join(checked.select("seq", *TYPE_PAYLOAD), "seq").drop("seq", "accepted")
    new_mark = staged.agg(F.max("plant_type_id")).first()[0]
    store.publish(replace={"plant_type": current.unionByName(conform(added, PLANT_TYPE))},
                  high_water={"plant_type": max(mark, new_mark or 0)})
    return staged


def load_generated_keys(spark: SparkSession, root: str) -> DataFrame:
    """The add commands of the variety command batch appended to the catalogue with fresh keys."""
    store = start_store(spark, root, "plant_type")
    new_rows = read_table(spark, root, "type_edits").where(F.col("plant_type_id") == 0).select(
        "seq", "plant_name", "plant_breed", "days_to_harvest", "description")
    return append_with_new_keys(spark, store, new_rows)
