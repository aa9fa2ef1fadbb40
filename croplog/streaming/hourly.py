"""Hourly weather averages from a stream of readings.

An hour closes when a reading arrives that is `open_for` later than its end, and is then reported. Readings that arrive
after that are listed apart and lead to a corrected report, however late they are. Every micro-batch adds one row of sums
for each hour it touches, so reports never read old readings again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from croplog.operators.joins import timestamp_bound
from croplog.streaming.sources import run_until_caught_up, use_rocksdb_state
from croplog.streaming.tables import BatchTable

MEASURES = ("humidity", "temperature", "precipitation", "overcast", "wind_speed")


def _hour(column: str) -> Column:
    return F.date_trunc("hour", F.col(column)).cast("timestamp_ntz")


def _averages(sums: DataFrame) -> DataFrame:
    means = [F.try_divide(F.sum(m).cast("double"), F.sum(f"{m}_count")).alias(f"mean_{m}") for m in MEASURES]
    return sums.groupBy("hour_start").agg(F.sum("readings").alias("readings"), *means)


def keep_hourly_weather(spark: SparkSession, readings: DataFrame, sink: str, checkpoint: str,
                        open_for: dt.timedelta = dt.timedelta(hours=2)) -> None:
    """Report hours until the stream has caught up; rerunning with the checkpoint continues.

    Resent readings are dropped against all that ever came, which the state keeps on disk. Readings without a time are
    left out."""
    use_rocksdb_state(spark)
    arrived, sums, late, reports = (BatchTable(spark, f"{sink}/{name}") for name in ("readings", "sums", "late", "reports"))

    def closed(latest: dt.datetime | None) -> Column:
        """Whether an hour had closed when the latest reading was that of `latest`."""
        return F.lit(False) if latest is None else F.col("hour_start") <= timestamp_bound(latest - open_for - dt.timedelta(hours=1))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = arrived.write(batch.withColumn("hour_start", _hour("recorded_date")), batch_id)
        counted = [c for m in MEASURES for c in (F.sum(m).alias(m), F.count(m).alias(f"{m}_count"))]
        sums.write(new.groupBy("hour_start").agg(F.count("*").alias("readings"), F.max("recorded_date").alias("latest"), *counted),
                   batch_id)
        known = sums.up_to(batch_id)
        before, now = known.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("latest"))), F.max("latest")).first()
        late.write(new.where(closed(before)), batch_id)
        corrected = new.where(closed(before)).select("hour_start").distinct().withColumn("corrected", F.lit(True))
        due = known.join(corrected, "hour_start", "left").where(closed(now) & (~closed(before) | F.col("corrected")))
        reports.write(_averages(due), batch_id)

    run_until_caught_up(readings.where("recorded_date is not null").dropDuplicates().writeStream
                        .option("checkpointLocation", checkpoint).foreachBatch(write))


def hourly_weather(spark: SparkSession, sink: str) -> DataFrame:
    """Every hour with a reading so far, those still open included."""
    return _averages(BatchTable(spark, f"{sink}/sums").all()).select("hour_start", "readings", *[f"mean_{m}" for m in MEASURES])


def late_readings(spark: SparkSession, sink: str) -> DataFrame:
    """The readings that arrived after their hour had been reported."""
    return BatchTable(spark, f"{sink}/late").all().drop("hour_start", "batch_id")
