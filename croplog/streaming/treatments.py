"""Harvests gathered too soon after a pest treatment of the same plant, from a stream of harvests and one of visits.

Both streams run in one query, and either side may come first. Both sides are kept, as a harvest or a visit may arrive at
any later time. A micro-batch looks only at its own harvests and at earlier ones near a treatment that it brings.

Treatments are counted as the difference of two running totals, so no harvest is paired with each treatment, and the
shared bed, which has very many of both, costs no more than its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from croplog.operators.seasons import LATEST, TOTAL, up_to
from croplog.streaming.sources import run_until_caught_up
from croplog.streaming.tables import BatchTable


def _treated(harvests: DataFrame, treatments: DataFrame, span: dt.timedelta) -> DataFrame:
    """The harvests with a treatment at their time or at most `span` before, the last one and how many there were."""
    facts = treatments.select("plant_id", F.col("recorded_date").alias("at"), F.col("recorded_date").alias("last_treated"),
                              F.lit(1).alias("until"), F.lit(1).alias("before"))
    too_early = F.col("recorded_date") - F.lit(span + dt.timedelta(microseconds=1))
    found = up_to(harvests, F.col("recorded_date"), facts, ["last_treated"], LATEST, by=("plant_id",))
    found = up_to(found, F.col("recorded_date"), facts, ["until"], TOTAL, by=("plant_id",))
    found = up_to(found, too_early, facts, ["before"], TOTAL, by=("plant_id",))
    return found.select("harvest_id", "plant_id", "recorded_date", "last_treated",
                        (F.col("until") - F.col("before")).cast("bigint").alias("treatments")).where("treatments > 0")


def keep_treated_harvests(spark: SparkSession, harvests: DataFrame, visits: DataFrame, care_action: DataFrame, sink: str,
                          checkpoint: str, days: int = 14) -> None:
    """Keep the list current until both streams have caught up; rerunning with the checkpoint continues."""
    span = dt.timedelta(days=days)
    depesting = care_action.where("depested").select("action_id")
    gathered, treatments, results = (BatchTable(spark, f"{sink}/{name}") for name in ("harvests", "treatments", "results"))

    def period(at: Column) -> Column:
        return F.floor(F.datediff(at, F.lit("1970-01-01").cast("date")) / max(1, days))

    # A treatment bears on harvests of its own period and of the next two, as the span may begin and end within a day.
    reach = F.explode(F.sequence(period(F.col("recorded_date")), period(F.col("recorded_date")) + 2)).alias("period")
    back = F.explode(F.sequence(period(F.col("recorded_date")) - 2, period(F.col("recorded_date")))).alias("period")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("recorded_date is not null")
        new = gathered.write(rows.where("harvest_id is not null").select("harvest_id", "plant_id", "recorded_date").distinct(), batch_id)
        brought = treatments.write(rows.where("tended_id is not null").join(depesting, "action_id", "left_semi")
                                   .select("tended_id", "plant_id", "recorded_date").distinct(), batch_id)
        earlier = gathered.up_to(batch_id - 1).drop("batch_id").withColumn("period", period(F.col("recorded_date")))
        concerned = new.union(earlier.join(brought.select("plant_id", reach).distinct(), ["plant_id", "period"], "left_semi")
                              .select(*new.columns)).distinct()
        near = (treatments.up_to(batch_id).drop("batch_id").distinct().withColumn("period", period(F.col("recorded_date")))
                .join(concerned.select("plant_id", back).distinct(), ["plant_id", "period"], "left_semi"))
        results.write(_treated(concerned, near, span), batch_id)

    either = harvests.select("harvest_id", "plant_id", "recorded_date").unionByName(
        visits.select("tended_id", "plant_id", "action_id", "recorded_date"), allowMissingColumns=True)
    run_until_caught_up(either.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))


def treated_harvests(spark: SparkSession, sink: str) -> DataFrame:
    """The list so far: each harvest as the last micro-batch that looked at it left it."""
    columns = ("plant_id", "recorded_date", "last_treated", "treatments")
    return (BatchTable(spark, f"{sink}/results").all().groupBy("harvest_id")
            .agg(F.max_by(F.struct(*columns), "batch_id").alias("row")).select("harvest_id", "row.*"))
