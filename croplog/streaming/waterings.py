"""Alerts for plants that go too long without watering, raised and withdrawn while visits stream in.

A wait begins with a plant's first visit and with each watering. Time passes with the visits: the latest one tells which
waits have run out. Late visits may end a wait that has already led to an alert, or begin an earlier one.

The state has one row for each plant and day, with the first and last watering of that day, so a plant with very many
visits stays small and resent visits change nothing. Each plant's open wait is its timer. A micro-batch looks only at
plants that it visits and at those whose timer runs out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from croplog.operators.joins import timestamp_bound
from croplog.streaming.sources import run_until_caught_up
from croplog.streaming.tables import BatchTable

ALERT = ("plant_id", "dry_since", "alert_time", "withdrawn")


def _waits(days: DataFrame, span: dt.timedelta) -> DataFrame:
    """Each plant's waits that last beyond their day: dry_since, alert_time (when it runs out) and the next watering."""
    by_day = Window.partitionBy("plant_id").orderBy("day")
    waterings = (days.groupBy("plant_id", "day").agg(F.min("first_visit").alias("first_visit"), F.min("first_watered").alias("first_watered"),
                                                     F.max("last_watered").alias("last_watered"))
                 .withColumn("is_first", F.row_number().over(by_day) == 1).where("is_first or last_watered is not null"))
    return waterings.select("plant_id", F.coalesce("last_watered", "first_visit").alias("dry_since"),
                            F.lead("first_watered").over(by_day).alias("watered")).select(
        "plant_id", "dry_since", (F.col("dry_since") + F.lit(span)).alias("alert_time"), F.col("watered").alias("withdrawn"))


def _latest(alerts: BatchTable, timers: DataFrame) -> DataFrame:
    """The alerts of each plant as of the last micro-batch that looked at it."""
    looked_at = timers.groupBy("plant_id").agg(F.max("batch_id").alias("batch_id"))
    return alerts.all().join(looked_at, ["plant_id", "batch_id"], "left_semi").select(*ALERT)


def keep_watering_alerts(spark: SparkSession, visits: DataFrame, plant: DataFrame, care_action: DataFrame, sink: str,
                         checkpoint: str, days: int = 14) -> None:
    """Keep the alerts current until the stream has caught up; rerunning with the checkpoint continues.

    `notices` says what each micro-batch changed: an alert `raised`, `withdrawn` by a watering, or `revoked` as a late visit
    showed that it was none. Only plants that are not archived count; `days` is at least 1."""
    span = dt.timedelta(days=days)
    watering = care_action.where("watered").select("action_id", F.lit(True).alias("watered"))
    alive = plant.where("archived = 0").select("plant_id")
    clock, history, timers, alerts, notices = (
        BatchTable(spark, f"{sink}/{name}") for name in ("clock", "days", "timers", "alerts", "notices"))

    def write(batch: DataFrame, batch_id: int) -> None:
        clock.write(batch.agg(F.max("recorded_date").alias("latest")), batch_id)
        before, now = clock.up_to(batch_id).agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("latest"))), F.max("latest")).first()
        before, now = timestamp_bound(before), timestamp_bound(now)
        watered = F.when(F.col("watered"), F.col("recorded_date"))
        new = history.write(
            batch.where("recorded_date is not null").join(watering, "action_id", "left")
            .groupBy("plant_id", F.to_date("recorded_date").alias("day"))
            .agg(F.min("recorded_date").alias("first_visit"), F.min(watered).alias("first_watered"), F.max(watered).alias("last_watered"))
            .join(alive, "plant_id", "left_semi"), batch_id)

        concerned = new.select("plant_id")
        if batch_id > 0:
            earlier = timers.up_to(batch_id - 1)
            last = earlier.groupBy("plant_id").agg(F.max_by("runs_out", "batch_id").alias("runs_out"))
            ran_out = (F.col("runs_out") <= now) & (before.isNull() | (F.col("runs_out") > before))
            concerned = concerned.union(last.where(ran_out).select("plant_id"))
        waits = _waits(history.up_to(batch_id).join(concerned.distinct(), "plant_id", "left_semi"), span)
        ended_late = F.col("withdrawn").isNull() | (F.col("withdrawn") > F.col("alert_time"))
        found = alerts.write(waits.where(ended_late & (F.col("alert_time") <= now)).select(*ALERT), batch_id)
        own = timers.write(waits.groupBy("plant_id").agg(F.max("alert_time").alias("runs_out")), batch_id)

        known = found.limit(0) if batch_id == 0 else _latest(alerts, earlier).join(own, "plant_id", "left_semi")
        both = known.select("plant_id", "dry_since", F.struct(*ALERT).alias("old")).join(
            found.select("plant_id", "dry_since", F.struct(*ALERT).alias("new")), ["plant_id", "dry_since"], "full")
        notice = (F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "revoked").otherwise("withdrawn"))
        notices.write(both.where(~F.col("old").eqNullSafe(F.col("new")))
                      .select(F.coalesce("new", "old").alias("alert"), notice.alias("notice")).select("alert.*", "notice"), batch_id)

    run_until_caught_up(visits.select("plant_id", "action_id", "recorded_date").writeStream
                        .option("checkpointLocation", checkpoint).foreachBatch(write))


def watering_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts so far; `withdrawn` is the time of the watering that ended one."""
    return _latest(BatchTable(spark, f"{sink}/alerts"), BatchTable(spark, f"{sink}/timers").all())
