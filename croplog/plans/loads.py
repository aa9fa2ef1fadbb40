"""Validated, all-or-nothing bulk loads that keep the caller's keys.

A load conforms the rows to the table (defaults for omitted columns), lists every broken rule, writes that list as the
side table `<table>_violations`, and publishes the table only when the list is empty. The violation list is staged
once and read back, so the emptiness test and the caller's result do not recompute the checks. A refused load
publishes only the side table, so readers keep the previous version of the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplog.operators.constraints import conform, highest_key, stored_form, type_violations, violations
from croplog.plans.changes import start_store
from croplog.session import work_dir
from croplog.sources.dataset import read_table, table_path
from croplog.sources.schema import RECORD_TABLES, VIOLATION
from croplog.sources.store import VersionedStore


def _keep_highest(store: VersionedStore, name: str, rows: DataFrame) -> int | None:
    previous = store.high_water_mark(name)
    loaded = highest_key(rows, RECORD_TABLES[name].key)
    marks = [m for m in (previous, loaded) if m is not None]
    return max(marks) if marks else None


def load_tables(spark: SparkSession, store: VersionedStore, inputs: dict[str, DataFrame],
                parents: dict[str, DataFrame] | None = None, side_table: str = "load_violations") -> DataFrame:
    """Validate several tables as one set and publish all of them as one version, or none.

    References are checked against `parents` (by default the inputs themselves, as given) whether or not a parent has
    violations of its own. Returns the violation rows.
    """
    conformed = {name: conform(df, RECORD_TABLES[name]) for name, df in inputs.items()}
    lookup = {**conformed, **(parents or {})}
    mistyped = [type_violations(df, RECORD_TABLES[name]) for name, df in inputs.items()]
    found = reduce(DataFrame.unionByName,
                   [violations(df, RECORD_TABLES[name], lookup) for name, df in conformed.items()]
                   + [listed for listed in mistyped if listed is not None])
    staged = store.stage(side_table, found)
    listed = spark.read.schema(VIOLATION).parquet(staged)
    if listed.isEmpty():
        store.publish(replace={name: stored_form(df, RECORD_TABLES[name]) for name, df in conformed.items()},
                      adopt={side_table: [staged]},
                      high_water={name: _keep_highest(store, name, df) for name, df in conformed.items()},
                      deduplicated=set(conformed))
    else:
        store.publish(adopt={side_table: [staged]})
    return listed


def load_table(spark: SparkSession, store: VersionedStore, name: str, rows: DataFrame,
               parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Validate and publish one table; see `load_tables`."""
    return load_tables(spark, store, {name: rows}, parents, side_table=f"{name}_violations")


def append_rows(spark: SparkSession, store: VersionedStore, name: str, rows: DataFrame,
                parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add a delivery of keyed rows to a published table, whole or not at all; returns its faults.

    Besides the rules of a load, no key may occur in the table already (duplicate_key). Earlier rows and their files
    stay as they are. A refused delivery publishes only the fault list, `<table>_violations`."""
    spec, side_table = RECORD_TABLES[name], f"{name}_violations"
    delivered = conform(rows, spec)
    # An inner join lets the planner broadcast the delivery's keys instead of shuffling the table.
    taken = (store.read(name, spec.schema).select(spec.key).join(delivered.select(spec.key).distinct(), spec.key)
             .select(F.lit(name).alias("table"), F.col(spec.key).alias("row_key"), F.lit(spec.key).alias("column_name"),
                     F.lit("duplicate_key").alias("rule")))
    found = violations(delivered, spec, parents).unionByName(taken)
    mistyped = type_violations(rows, spec)
    if mistyped is not None:
        found = found.unionByName(mistyped)
    staged = store.stage(side_table, found.distinct())
    listed = spark.read.schema(VIOLATION).parquet(staged)
    if listed.isEmpty():
        store.publish(append={name: stored_form(delivered, spec)}, adopt={side_table: [staged]},
                      high_water={name: _keep_highest(store, name, delivered)},
                      deduplicated={name} if store.is_deduplicated(name) else frozenset())
    else:
        store.publish(adopt={side_table: [staged]})
    return listed


def append_faultless_rows(spark: SparkSession, store: VersionedStore, name: str, rows: DataFrame,
                          parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Offer the whole delivery; if it is refused, offer its faultless rows. Returns the faults of the first offer."""
    listed = append_rows(spark, store, name, rows, parents)
    if not listed.isEmpty():
        key = RECORD_TABLES[name].key
        faulty = listed.select(F.col("row_key").alias(key)).distinct()
        delivered = conform(rows, RECORD_TABLES[name])
        append_rows(spark, store, name, delivered.where(F.col(key).isNotNull()).join(faulty, key, "left_anti"), parents)
    return listed


# Jobs over a data set folder: each loads into a fresh store under the checkpoint root and returns the violations.

def _load_one(spark: SparkSession, root: str, name: str) -> DataFrame:
    spec = RECORD_TABLES[name]
    parents = {ref.parent: read_table(spark, root, ref.parent) for ref in spec.references}
    store = VersionedStore(spark, work_dir(spark, f"load_{name}"))
    return load_table(spark, store, name, read_table(spark, root, name), parents)


def load_weather(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, "weather")


def load_soil_conditions(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, "soil_condition")


def load_plant_types(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, "plant_type")


def load_care_actions(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, "care_action")


def load_field_locations(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, "field_location")


def load_photos(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, "photo")


def load_plants(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, "plant")


def load_harvests(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, "harvest")


def load_tendings(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, "tended")


def append_weather_readings(spark: SparkSession, root: str) -> DataFrame:
    """The weather table after a delivery of new readings, which bring their own keys and times as text."""
    store = start_store(spark, root, "weather")
    append_faultless_rows(spark, store, "weather", read_table(spark, root, "weather_edits"))
    return store.read("weather", RECORD_TABLES["weather"].schema)


def load_crop_dataset(spark: SparkSession, root: str) -> DataFrame:
    """All nine record tables validated together and published as one version, or none."""
    store = VersionedStore(spark, work_dir(spark, "load_crop_dataset"))
    inputs = {name: read_table(spark, root, name) for name in RECORD_TABLES}
    return load_tables(spark, store, inputs)


def published_tables(store: VersionedStore) -> dict[str, DataFrame]:
    """The record tables of the store's latest version."""
    return {name: store.read(name, RECORD_TABLES[name].schema) for name in store.tables() if name in RECORD_TABLES}


def violation_counts(listed: DataFrame) -> DataFrame:
    """Violations per table and rule, for a load report."""
    return listed.groupBy("table", "rule").agg(F.count("*").alias("rows"))


# Integrity reports: the rules of a full load, without publishing anything.

def integrity_report(spark: SparkSession, root: str, rules: tuple[str, ...]) -> DataFrame:
    """Violations of the given rules in all nine record tables, each reference checked against its parent as given."""
    inputs = {name: conform(read_table(spark, root, name), RECORD_TABLES[name]) for name in RECORD_TABLES}
    return reduce(DataFrame.unionByName,
                  [violations(df, RECORD_TABLES[name], inputs, rules) for name, df in inputs.items()])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity_report(spark, root, ("not_null",))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return integrity_report(spark, root, ("duplicate_key", "zero_key"))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return integrity_report(spark, root, ("orphan",))


def check_types_widths(spark: SparkSession, root: str) -> DataFrame:
    """Values of the wrong type and text longer than its column allows, in the tables as delivered."""
    delivered = {name: spark.read.parquet(table_path(root, name)) for name in RECORD_TABLES}
    mistyped = [type_violations(df, RECORD_TABLES[name]) for name, df in delivered.items()]
    too_wide = [violations(conform(df, RECORD_TABLES[name]), RECORD_TABLES[name], rules=("too_wide",))
                for name, df in delivered.items()]
    return reduce(DataFrame.unionByName, [found for found in (*too_wide, *mistyped) if found is not None])


def scan_harvest(spark: SparkSession, root: str) -> DataFrame:
    """The harvest table read with its declared schema."""
    return read_table(spark, root, "harvest")
