"""Reports kept current while care visits stream in.

Visits are joined to the plant, action and variety tables as they are now (stream-static joins, no state). The
watering list drops repeated (plant, time) pairs with a state-store deduplication that has no watermark: a visit may
arrive any number of days late and must still be matched against everything seen before, so the state keeps every
distinct pair; RocksDB holds it on local disk. The forecast and the condition window keep every row and need no state.
They append to Parquet sinks whose commit log makes each micro-batch visible exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplog.operators.joins import closed_range, timestamp_bound
from croplog.operators.reports import named_events, plant_days
from croplog.streaming.sources import run_until_caught_up, use_rocksdb_state


def keep_watered_events(spark: SparkSession, visits: DataFrame, plant: DataFrame, care_action: DataFrame,
                        plant_type: DataFrame, sink: str, checkpoint: str) -> None:
    """Append the watering list until the stream has caught up; rerunning with the checkpoint continues.

    The stream itself only drops repeats, on plant and time, which spreads a plant with very many visits. Each
    micro-batch's new pairs are written down and joined to the plants by an ordinary job, where adaptive execution
    splits such a plant. A replayed micro-batch overwrites its own folders."""
    use_rocksdb_state(spark)
    watering = care_action.where("watered").select("action_id")
    pairs = (visits.select("plant_id", "action_id", "recorded_date").join(watering, "action_id", "left_semi")
             .select("plant_id", "recorded_date").dropDuplicates(["plant_id", "recorded_date"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        new_pairs = f"{sink}/waterings/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(new_pairs)
        events = named_events(spark.read.parquet(new_pairs), plant, plant_type, "watered")
        events.write.mode("overwrite").parquet(f"{sink}/events/batch_id={batch_id}")

    run_until_caught_up(pairs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))


def watered_events(spark: SparkSession, sink: str) -> DataFrame:
    """The watering list kept by `keep_watered_events`."""
    return spark.read.parquet(f"{sink}/events").drop("batch_id")


def forecast_stream(visits: DataFrame, plant: DataFrame, plant_type: DataFrame) -> DataFrame:
    return (visits.select("plant_id", "recorded_date").join(plant_days(plant, plant_type), "plant_id")
            .select("plant_id", "days_to_harvest", F.col("recorded_date").alias("date_planted"),
                    F.timestamp_add("DAY", F.col("days_to_harvest"), F.col("recorded_date")).alias("harvest_date")))


def conditions_stream(visits: DataFrame, start: object, end: object) -> DataFrame:
    return visits.where(closed_range("recorded_date", timestamp_bound(start), timestamp_bound(end))).select(
        "plant_id", "recorded_date", "plant_condition")


def append_to_parquet(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append the stream to a Parquet folder until it has caught up; rerunning with the checkpoint continues."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)
