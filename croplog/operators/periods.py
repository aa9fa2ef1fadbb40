"""Plants cared for and soil acidity by month and year, from sketches that merge.

A month's summary is two sketches of a few kilobytes: one estimates how many plants were visited, the other holds ph
values from which percentiles are read. Longer periods merge the months' sketches and never read the records again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard error of the plant count: 0.8 percent. Percentiles are off by at most about 0.3 percent of the values.
PLANT_SKETCH_BITS = 14
PH_SKETCH_SIZE = 1600
PERCENTILES = {"ph_low": 0.1, "ph_median": 0.5, "ph_high": 0.9}


def monthly_summaries(tended: DataFrame, soil_condition: DataFrame) -> DataFrame:
    """One row for each month with a visit or a soil sample; a sketch is null where nothing was recorded."""
    def by_month(rows: DataFrame, *sketches: Column) -> DataFrame:
        return rows.where("recorded_date is not null").groupBy(F.trunc("recorded_date", "month").alias("month")).agg(*sketches)

    visits = by_month(tended, F.hll_sketch_agg("plant_id", PLANT_SKETCH_BITS).alias("plants"))
    samples = by_month(soil_condition, F.when(F.count("ph") > 0, F.kll_sketch_agg_double("ph", PH_SKETCH_SIZE)).alias("ph"))
    return visits.join(samples, "month", "full")


def by_period(months: DataFrame, period: str) -> DataFrame:
    """Summaries of months merged into those of a longer period: `period` is month, quarter or year."""
    return (months.groupBy(F.trunc("month", period).alias("period_start"))
            .agg(F.hll_union_agg("plants").alias("plants"), F.count("plants").alias("months_visited"),
                 F.when(F.count("ph") > 0, F.kll_merge_agg_double("ph", PH_SKETCH_SIZE)).alias("ph"))
            .select(F.lit(period).alias("period"), "period_start",
                    F.when(F.col("months_visited") > 0, F.hll_sketch_estimate("plants")).otherwise(0).cast("double").alias("plants"),
                    *[F.kll_sketch_get_quantile_double("ph", F.lit(rank)).alias(name) for name, rank in PERCENTILES.items()]))
