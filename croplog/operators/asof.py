"""The latest weather reading at or before each care visit: an as-of join composed from built-in operators.

Visits and readings are unioned into one time line and cut into hour slices. Inside a slice, a window ordered by time
carries the last reading forward to each visit (`last(..., ignorenulls)`), so each visit meets exactly one reading
and no pairs are formed. A visit whose slice has no earlier reading takes the last reading of an earlier slice: the
readings are reduced to their latest per hour (a partially aggregated `max`), and a running maximum over the hours
gives, for every hour, the latest reading before it. The records' time span is fixed, so that hourly table is bounded
(about 24,000 rows for three years); adaptive execution broadcasts it by its measured size.

Readings are ordered by time, then key, then their values, so equal times are settled the same way on every run: at
one instant a reading counts as before a visit, and among readings of one instant the larger key (then the larger
values) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE_COLUMNS = ("humidity", "temperature", "precipitation", "overcast", "wind_speed", "wind_direction")


def weather_at_visits(tended: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per visit row: tended_id, plant_id, recorded_date, then the reading's key, values and time
    (`reading_date`), all null when no reading precedes the visit."""
    reading = F.struct(F.col("recorded_date").alias("reading_date"), F.col("weather_id"),
                       *[F.col(c) for c in VALUE_COLUMNS])
    slice_of = F.date_trunc("hour", F.col("recorded_date"))
    readings = weather.where(F.col("recorded_date").isNotNull()).select(
        slice_of.alias("slice"), F.col("recorded_date").alias("at"), F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("tended_id"), F.lit(None).cast("bigint").alias("plant_id"),
        reading.alias("reading"))
    visits = tended.select(
        slice_of.alias("slice"), F.col("recorded_date").alias("at"), F.lit(1).alias("kind"), "tended_id", "plant_id",
        F.lit(None).cast(readings.schema["reading"].dataType).alias("reading"))

    in_slice = (Window.partitionBy("slice").orderBy("at", "kind", "reading")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (readings.unionByName(visits)
               .withColumn("latest", F.last("reading", ignorenulls=True).over(in_slice))
               .where(F.col("kind") == 1))

    hourly = readings.groupBy("slice").agg(F.max("reading").alias("last_in_slice"))
    slices = visits.select("slice").distinct().unionByName(hourly.select("slice")).distinct()
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.join(hourly, "slice", "left").select("slice", F.max("last_in_slice").over(before).alias("earlier"))

    chosen = F.coalesce(F.col("latest"), F.col("earlier"))
    return (carried.join(carry, "slice", "left")
            .select("tended_id", "plant_id", F.col("at").alias("recorded_date"), chosen["weather_id"].alias("weather_id"),
                    *[chosen[c].alias(c) for c in VALUE_COLUMNS], chosen["reading_date"].alias("reading_date")))
