"""The standing reports: live plants, the catalogue, care-event lists, harvest forecasts and plant locations.

Every report is a lazy DataFrame over the tables it is given. The planner chooses every join from measured sizes: it
broadcasts small sides such as the variety catalogue, and elsewhere shuffles on the key and splits hot keys (plant 1
takes about a tenth of all visits) under adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from croplog.functions.text import standard_condition
from croplog.operators.joins import closed_range, timestamp_bound

CARE_FLAGS = ("planted", "watered", "fertilized", "depested")


def visits_by(tended: DataFrame, name: str, period: Column) -> DataFrame:
    """Every distinct visit with its `period` as column `name`, dealt out by plant and period.

    This one shuffle finds resent visits and serves whatever then orders or groups visits by plant and period. It also
    spreads a plant with very many visits."""
    return tended.withColumn(name, period).repartition("plant_id", name).distinct()


def split_by_workload(tended: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The visits of the busiest plants, and those of all others.

    The busiest take too many visits for one task (the shared bed has a tenth of all); any other plant's can be put in order
    at once. Visits are counted in 4,096 groups of plants, however many plants there are, so the list of busy groups is
    always small enough to broadcast. A group is busy with more than twice the usual visits. The counts are exact: each
    visit is in one of the two parts, also when Spark counts anew for each."""
    group = F.pmod(F.xxhash64("plant_id"), F.lit(4096))
    usual = F.avg("visits").over(Window.partitionBy(F.col("group") % 64))
    busy = F.broadcast(tended.groupBy(group.alias("group")).agg(F.count("*").alias("visits"))
                       .withColumn("usual", usual).where("visits > 2 * usual").select("group"))
    return tended.join(busy, group == F.col("group"), "left_semi"), tended.join(busy, group == F.col("group"), "left_anti")


def active_plants(plant: DataFrame, plant_type: DataFrame) -> DataFrame:
    """Plants with archived 0 whose type exists, with the type's name, breed and description as stored."""
    live = plant.where(F.col("archived") == 0).select("plant_id", "plant_type_id")
    types = plant_type.select("plant_type_id", "plant_name", "plant_breed", "description")
    return live.join(types, "plant_type_id").select("plant_id", "plant_name", "plant_breed", "description")


def type_catalog(plant_type: DataFrame) -> DataFrame:
    """Every catalogue entry, archived ones and repeats included, without its key."""
    return plant_type.select("plant_name", "plant_breed", "description")


def _flagged_visits(tended: DataFrame, care_action: DataFrame, flag: str) -> DataFrame:
    """Visits whose action has `flag` true; a null flag counts as false and an unknown action drops the visit."""
    actions = care_action.where(F.col(flag)).select("action_id")
    return tended.select("plant_id", "action_id", "recorded_date").join(actions, "action_id", "left_semi")


def care_events(plant: DataFrame, tended: DataFrame, care_action: DataFrame, plant_type: DataFrame, flag: str,
                distinct: bool = True) -> DataFrame:
    """Visits of known plants whose action sets `flag`, with the plant's variety name and breed.

    With `distinct`, repeated visits of one plant at one instant give one row. Name and breed depend on the plant
    alone, so the visits are made distinct on (plant, time) before the plant join: the shuffle for that runs on both
    columns, which spreads a hot plant over many tasks, and the joins then see fewer rows.
    """
    if flag not in CARE_FLAGS:
        raise ValueError(f"unknown care flag {flag!r}")
    visits = _flagged_visits(tended, care_action, flag).select("plant_id", "recorded_date")
    if distinct:
        visits = visits.distinct()
    return named_events(visits, plant, plant_type, flag)


def named_events(visits: DataFrame, plant: DataFrame, plant_type: DataFrame, flag: str) -> DataFrame:
    """(plant_id, recorded_date) rows of known plants with the plant's variety name and breed, marked with `flag`."""
    return (visits.join(plant.select("plant_id", "plant_type_id"), "plant_id")
            .join(plant_type.select("plant_type_id", "plant_name", "plant_breed"), "plant_type_id", "left")
            .select("plant_id", "plant_name", "plant_breed", "recorded_date", F.lit(True).alias(flag)))


def watered_events(plant, tended, care_action, plant_type) -> DataFrame:
    return care_events(plant, tended, care_action, plant_type, "watered")


def depested_events(plant, tended, care_action, plant_type) -> DataFrame:
    return care_events(plant, tended, care_action, plant_type, "depested")


def fertilized_events(plant, tended, care_action, plant_type) -> DataFrame:
    return care_events(plant, tended, care_action, plant_type, "fertilized")


def planted_events(plant, tended, care_action, plant_type) -> DataFrame:
    """Planting visits, one row per visit row: repeats and resends are kept."""
    return care_events(plant, tended, care_action, plant_type, "planted", distinct=False)


def plant_days(plant: DataFrame, plant_type: DataFrame) -> DataFrame:
    """(plant_id, days_to_harvest) for every plant; days are null when the type is unknown."""
    types = plant_type.select("plant_type_id", "days_to_harvest")
    return plant.select("plant_id", "plant_type_id").join(types, "plant_type_id", "left").select(
        "plant_id", "days_to_harvest")


def harvest_forecast(plant: DataFrame, plant_type: DataFrame, tended: DataFrame, care_action: DataFrame | None = None,
                     planted_only: bool = False, visits: DataFrame | None = None) -> DataFrame:
    """One row per visit of a known plant: the visit time plus the variety's days to harvest, time of day kept.

    By default every visit counts as a planting; with `planted_only` only visits whose action records a planting do.
    `visits` may replace the visit rows, for example with a pre-filtered selection of `tended`.
    """
    rows = (visits if visits is not None else tended).select("plant_id", "action_id", "recorded_date")
    if planted_only:
        if care_action is None:
            raise ValueError("planted_only needs care_action")
        rows = rows.join(care_action.where(F.col("planted")).select("action_id"), "action_id", "left_semi")
    return (rows.join(plant_days(plant, plant_type), "plant_id")
            .select("plant_id", "days_to_harvest", F.col("recorded_date").alias("date_planted"),
                    F.timestamp_add("DAY", F.col("days_to_harvest"), F.col("recorded_date")).alias("harvest_date")))


def harvests_due(plant: DataFrame, plant_type: DataFrame, tended: DataFrame, start: object, end: object) -> DataFrame:
    """Distinct (plant_id, harvest_date) of forecast rows whose harvest date lies in [start, end].

    The range is on a derived date, which cannot reach the scan. Days to harvest lie within the catalogue's smallest
    and largest value, so visits outside [start - largest, end - smallest] cannot qualify; that visit-time range is
    added as a filter, which Parquet row-group statistics can use. The one-row min/max read of the bounded catalogue
    is the only driver-side value.
    """
    low, high = timestamp_bound(start), timestamp_bound(end)
    span = plant_type.agg(F.min("days_to_harvest").alias("lo"), F.max("days_to_harvest").alias("hi")).first()
    visits = tended
    if span is not None and span["lo"] is not None and start is not None and end is not None:
        visits = tended.where(closed_range(
            "recorded_date",
            F.timestamp_add("DAY", F.lit(-int(span["hi"])), low),
            F.timestamp_add("DAY", F.lit(-int(span["lo"])), high)))
    forecast = harvest_forecast(plant, plant_type, tended, visits=visits)
    return forecast.where(closed_range("harvest_date", low, high)).select("plant_id", "harvest_date").distinct()


def plant_locations(plant: DataFrame, field_location: DataFrame) -> DataFrame:
    """Each plant's field cell; plants with a null or dangling location drop out."""
    return (plant.select("plant_id", "location_id")
            .join(field_location, "location_id")
            .select("plant_id", "field_name", "field_column", "field_row"))


def harvests_due_with_locations(plant: DataFrame, plant_type: DataFrame, tended: DataFrame,
                                field_location: DataFrame, start: object, end: object) -> DataFrame:
    """Harvest rounds: plants due in [start, end] with the cell where each stands."""
    due = harvests_due(plant, plant_type, tended, start, end)
    return (due.join(plant_locations(plant, field_location), "plant_id")
            .select("plant_id", "harvest_date", "field_name", "field_column", "field_row"))


def care_history(tended: DataFrame, care_action: DataFrame, soil_condition: DataFrame, plant: DataFrame) -> DataFrame:
    """Every distinct visit of a known plant with its action flags and soil reading (null when the link dangles).

    Visits are dealt out by action, which serves both to find resent ones and to join the actions. The samples come last,
    so their readings aren't shuffled again."""
    actions = care_action.select("action_id", *CARE_FLAGS, "no_action")
    soil = soil_condition.select("soil_cond_id", "ph", "moisture_lvl")
    visits = tended.repartition("action_id").distinct().join(actions, "action_id", "left").drop("action_id")
    return (visits.join(plant.select("plant_id").distinct(), "plant_id").join(soil, "soil_cond_id", "left")
            .select("tended_id", "plant_id", "recorded_date", "plant_condition", *CARE_FLAGS, "no_action", "ph",
                    "moisture_lvl"))


def plants_sorted(plant: DataFrame, plant_type: DataFrame) -> DataFrame:
    """Live plants with their variety, in ascending plant_id order (a range-partitioned global sort)."""
    return active_plants(plant, plant_type).orderBy("plant_id")


def grid_sorted(field_location: DataFrame) -> DataFrame:
    """All field cells ordered by grid column, then grid row."""
    return field_location.select("location_id", "field_column", "field_row", "field_name").orderBy(
        "field_column", "field_row")


def condition_messages(tended: DataFrame) -> DataFrame:
    """Free-text condition notes of distinct visits mapped to the five standard conditions.

    `condition` is the standard condition the note names once case, blanks and punctuation are ignored ('Wilted ',
    ' INFESTED', 'DEHYDRATED!!'), or that a common word stands for ('ok' means HEALTHY); it is null when the note is
    missing or names none, and `recognized` says which."""
    visits = tended.select("tended_id", "plant_id", "recorded_date", "plant_condition").distinct()
    condition = standard_condition("plant_condition")
    return visits.select("tended_id", "plant_id", "recorded_date", "plant_condition",
                         condition.alias("condition"), condition.isNotNull().alias("recognized"))


def condition_summary(tended: DataFrame) -> DataFrame:
    """At how many visits (resent copies count once) each raw note occurs and which standard condition it maps to: the normalisation table of a data set."""
    visits = tended.select("tended_id", "plant_condition").distinct()
    return (visits.groupBy("plant_condition").agg(F.count("*").alias("visits"))
            .withColumn("condition", standard_condition("plant_condition")))


def latest_conditions(tended: DataFrame, plant: DataFrame) -> DataFrame:
    """Each known plant's condition at its most recent visit (ties on time broken by the larger visit key), as noted
    and as a standard condition. `max_by` is aggregated partially before the shuffle, so the plant with the most
    visits costs one row per task, not one row per visit."""
    latest = (tended.join(plant.select("plant_id"), "plant_id", "left_semi")
              .groupBy("plant_id")
              .agg(F.max_by(F.struct("recorded_date", "plant_condition"),
                            F.struct("recorded_date", "tended_id")).alias("last")))
    return latest.select("plant_id", F.col("last.recorded_date").alias("last_visit"),
                         F.col("last.plant_condition").alias("plant_condition"),
                         standard_condition("last.plant_condition").alias("condition"))


# Amounts are recorded in tenths; summing them as decimals keeps totals exact whatever order the tasks add them in.
AMOUNT = "decimal(38,3)"


def harvest_yield(harvest: DataFrame, plant: DataFrame, plant_type: DataFrame) -> DataFrame:
    """Harvest and waste totals per variety and calendar month.

    Harvests are first summed per plant and month, aggregated partially before the shuffle, so a plant that collects
    a large share of all harvests (the shared bed) costs one row per month, not one per harvest, in the join with
    plants. Harvests of unknown plants and plants of unknown varieties are left out; missing amounts count as none.
    """
    per_plant = (harvest.select("plant_id", F.trunc(F.col("recorded_date").cast("date"), "month").alias("month"),
                                F.col("num_harvest").cast(AMOUNT).alias("num_harvest"),
                                F.col("num_waste").cast(AMOUNT).alias("num_waste"))
                 .groupBy("plant_id", "month")
                 .agg(F.count("*").alias("harvests"), F.sum("num_harvest").alias("total_harvest"),
                      F.sum("num_waste").alias("total_waste")))
    typed = per_plant.join(plant.select("plant_id", "plant_type_id"), "plant_id")
    return (typed.join(plant_type.select("plant_type_id", "plant_name", "plant_breed"), "plant_type_id")
            .groupBy("plant_type_id", "plant_name", "plant_breed", "month")
            .agg(F.sum("harvests").alias("harvests"),
                 F.coalesce(F.sum("total_harvest"), F.lit(0)).cast(AMOUNT).alias("total_harvest"),
                 F.coalesce(F.sum("total_waste"), F.lit(0)).cast(AMOUNT).alias("total_waste")))
