"""Joins of day ranges that overlap, and the frost that each harvested crop went through.

Two closed ranges are compared only where both touch the same period of fixed length. A range of any length is listed under
each period it touches, and a pair is kept in the period where the later of the two begins, so it is found once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from croplog.operators.seasons import LATEST, up_to

PERIOD_DAYS = 32


def _day_number(day: Column) -> Column:
    return F.datediff(day, F.lit("1970-01-01").cast("date"))


def _period(day: Column) -> Column:
    return F.floor(_day_number(day) / PERIOD_DAYS)


def overlapping(left: DataFrame, right: DataFrame, left_range: tuple[str, str], right_range: tuple[str, str]) -> DataFrame:
    """Each pair of a left and a right row whose closed day ranges have a day in common, with the columns of both.

    A range with a null end, or one that ends before it begins, overlaps nothing."""
    def by_period(rows: DataFrame, first: str, last: str) -> DataFrame:
        return rows.where(F.col(first) <= F.col(last)).withColumn(
            "_period", F.explode(F.sequence(_period(F.col(first)), _period(F.col(last)))))

    (a, b), (c, d) = left_range, right_range
    pairs = by_period(left, a, b).join(by_period(right, c, d), "_period")
    return pairs.where((F.col(a) <= F.col(d)) & (F.col(c) <= F.col(b))
                       & (F.col("_period") == _period(F.greatest(a, c)))).drop("_period")


def frost_spells(weather: DataFrame, freezing: int) -> DataFrame:
    """The longest runs of consecutive days with a reading at or below `freezing`: first day, last day, and each day's low.

    Readings are reduced to one row for each frost day, which the recorded time span bounds, before these are put in order.
    The few spells then go to the tasks that hold the seasons, so those are not shuffled for them."""
    days = (weather.where(F.col("temperature") <= freezing).groupBy(F.to_date("recorded_date").alias("day"))
            .agg(F.min("temperature").alias("low")).where("day is not null"))
    spells: list[tuple[dt.date, dt.date, list[int]]] = []
    for day, low in sorted(map(tuple, days.collect())):
        if spells and day - spells[-1][1] == dt.timedelta(days=1):
            first, _, lows = spells.pop()
            spells.append((first, day, [*lows, low]))
        else:
            spells.append((day, day, [low]))
    return weather.sparkSession.createDataFrame(spells, "spell_start date, spell_end date, lows array<int>")


def frost_in_seasons(harvest: DataFrame, plant: DataFrame, tended: DataFrame, care_action: DataFrame, weather: DataFrame,
                     freezing: int) -> DataFrame:
    """One row for each harvest of a known plant and each frost spell between its latest planting and the harvest.

    Both end days belong to the season. A harvest without a planting has no season. `spell_start` and `spell_end` are those
    of the whole spell; the days counted and the lowest temperature are those within the season."""
    harvests = harvest.select("harvest_id", "plant_id", "recorded_date").join(plant.select("plant_id"), "plant_id", "left_semi")
    plantings = (tended.join(care_action.where("planted").select("action_id"), "action_id", "left_semi")
                 .select("plant_id", F.col("recorded_date").alias("at"), F.col("recorded_date").alias("planted_date")))
    seasons = up_to(harvests, F.col("recorded_date"), plantings, ["planted_date"], LATEST, by=("plant_id",)).select(
        "harvest_id", "plant_id", F.to_date("planted_date").alias("first_day"), F.to_date("recorded_date").alias("last_day"))
    found = overlapping(seasons, frost_spells(weather, freezing), ("first_day", "last_day"), ("spell_start", "spell_end"))
    first = F.greatest("first_day", "spell_start")
    common = F.datediff(F.least("last_day", "spell_end"), first) + 1
    return found.select("harvest_id", "plant_id", "spell_start", "spell_end", common.alias("frost_days"),
                        F.array_min(F.slice("lows", F.datediff(first, F.col("spell_start")) + 1, common)).alias("lowest_temperature"))
