"""Change jobs: apply a command batch to a published table and publish the result as a new version.

One version holds the changed table, the outcome rows and the new high-water mark, so a reader sees either all of a
batch or none of it. The resolved commands are written once and read back: the outcomes, the new table and the new
mark all come from that one materialized result instead of recomputing the joins.

Long batches can run as consecutive seq ranges (`apply_in_ranges`); each range publishes its own version and records
its number as progress, so a rerun after a stop continues after the last published range and no command is applied
twice or lost. A range writes only the rows it changes, beside the table (`read_current` puts them together). The table is
rewritten once, after the last range.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from croplog.operators.changes import ChangeRules, changed_rows, keyed_commands, outcomes, plant_rules, resolve, \
    table_after, type_rules, valid_adds, weather_rules, with_changes
from croplog.operators.constraints import highest_key
from croplog.operators.keys import rank_by
from croplog.operators.versions import version_changes
from croplog.session import keep_tasks_small, work_dir
from croplog.sources.dataset import read_table, table_path
from croplog.sources.schema import OUTCOME, RECORD_TABLES
from croplog.sources.store import VersionedStore

NO_PROGRESS = -1
# Ranges a batch is cut into when no range size is given.
DEFAULT_RANGES = 10
ROUND_OUTCOMES = "round_outcomes"


def _outcome_table(table: str) -> str:
    return f"{table}_outcomes"


def _changed_table(table: str) -> str:
    return f"{table}_changed"


def read_current(store: VersionedStore, table: str) -> DataFrame:
    """A record table with the changes of all ranges and micro-batches published so far."""
    spec = RECORD_TABLES[table]
    start = store.read(table, spec.schema)
    if not store.has(_changed_table(table)):
        return start
    changed = store.read(_changed_table(table))
    last = changed.groupBy(spec.key).agg(F.max("step").alias("step"))
    return with_changes(start, changed.join(last, [spec.key, "step"], "left_semi"), spec.key)


def merge_changes(store: VersionedStore, rules: ChangeRules) -> None:
    """Rewrite the table with the changes that lie beside it, if there are any."""
    table = rules.table
    if not store.has(_changed_table(table)) or store.read(_changed_table(table)).isEmpty():
        return
    after = read_current(store, table)
    if rules.collapse_repeats and not store.is_deduplicated(table):
        after = after.distinct()
    store.publish(replace={table: after, _changed_table(table): store.read(_changed_table(table)).limit(0)},
                  deduplicated={table} if rules.collapse_repeats else frozenset())


def _resolved_batch(spark: SparkSession, store: VersionedStore, rules: ChangeRules, commands: DataFrame, start: DataFrame,
                    add_ranks: DataFrame | None = None) -> tuple[DataFrame, int]:
    """The batch's commands with their outcomes, and the highest key after them."""
    keep_tasks_small(spark)
    table = rules.table
    mark = store.high_water_mark(table)
    if mark is None:
        mark = highest_key(start, rules.key) or 0

    def materialize(name: str, df: DataFrame) -> DataFrame:
        return spark.read.parquet(store.stage(f"{table}_{name}", df))

    keyed = materialize("commands", keyed_commands(commands, rules, mark, add_ranks))
    resolved = materialize("resolved", resolve(keyed, start, rules, materialize))
    added = resolved.where(F.col("status") == "added").agg(F.max("id")).first()[0]
    return resolved, max(mark, added or 0)


def resolve_batch(spark: SparkSession, store: VersionedStore, rules: ChangeRules,
                  commands: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """The batch's outcomes, the table after it and its new highest key, without publishing anything."""
    merge_changes(store, rules)
    start = store.read(rules.table, RECORD_TABLES[rules.table].schema)
    resolved, new_mark = _resolved_batch(spark, store, rules, commands, start)
    collapse = rules.collapse_repeats and not store.is_deduplicated(rules.table)
    return outcomes(resolved), table_after(resolved, start, rules, collapse), new_mark


def apply_step(spark: SparkSession, store: VersionedStore, rules: ChangeRules, commands: DataFrame, progress: dict[str, int],
               add_ranks: DataFrame | None = None) -> None:
    """Apply one range or micro-batch and publish its outcomes and the rows it changed, beside the table."""
    start = read_current(store, rules.table)
    resolved, new_mark = _resolved_batch(spark, store, rules, commands, start, add_ranks)
    changed = changed_rows(resolved, start, rules).withColumn("step", F.lit(store.version()).cast("bigint"))
    store.publish(append={_outcome_table(rules.table): outcomes(resolved), _changed_table(rules.table): changed},
                  high_water={rules.table: new_mark}, progress=progress)


def apply_round(spark: SparkSession, store: VersionedStore, commands: dict[str, DataFrame], tended: DataFrame,
                harvest: DataFrame) -> DataFrame:
    """Apply variety, plant and weather commands to the whole data set and publish all three tables as one version.

    `commands` holds the commands of `plant_type`, `plant` and `weather`. Varieties change first, judged by the plants
    as they stood; plants then see the changed catalogue. Returns one outcome row per command of this round (table,
    seq, id, status, success). A round that fails publishes nothing, and every call applies its commands in full."""
    type_outcomes, types_after, type_mark = resolve_batch(
        spark, store, type_rules(store.read("plant", RECORD_TABLES["plant"].schema)), commands["plant_type"])
    catalogue = store.stage("plant_type", types_after)
    plants = plant_rules(spark.read.schema(RECORD_TABLES["plant_type"].schema).parquet(catalogue), tended, harvest)
    plant_outcomes, plants_after, plant_mark = resolve_batch(spark, store, plants, commands["plant"])
    weather_outcomes, weather_after, weather_mark = resolve_batch(spark, store, weather_rules(), commands["weather"])
    result = reduce(DataFrame.unionByName, [
        rows.select(F.lit(table).alias("table"), "seq", "id", "status", "success")
        for table, rows in (("plant_type", type_outcomes), ("plant", plant_outcomes), ("weather", weather_outcomes))])
    store.publish(adopt={"plant_type": [catalogue]},
                  replace={"plant": plants_after, "weather": weather_after, ROUND_OUTCOMES: result},
                  high_water={"plant_type": type_mark, "plant": plant_mark, "weather": weather_mark},
                  deduplicated={"weather"})
    return store.read(ROUND_OUTCOMES)


def apply_changes(spark: SparkSession, store: VersionedStore, rules: ChangeRules, commands: DataFrame) -> DataFrame:
    """Apply one whole batch; returns its outcome rows (seq, id, status, success, message)."""
    table = rules.table
    result, after, new_mark = resolve_batch(spark, store, rules, commands)
    store.publish(replace={table: after, _outcome_table(table): result}, high_water={table: new_mark},
                  deduplicated={table} if rules.collapse_repeats else frozenset())
    return store.read(_outcome_table(table), OUTCOME)


def command_ranges(commands: DataFrame, rules: ChangeRules, range_size: int) -> DataFrame:
    """The commands with `range_id` (consecutive seq ranges of `range_size` commands) and `add_rank`, the rank of a
    valid add among the valid adds of its range (null for other commands).

    Valid adds are ranked once over the whole batch; since ranges are consecutive in seq, the adds of one range hold
    consecutive ranks, and subtracting the range's first rank (one row per range) makes them count from 1."""
    ranked = rank_by(commands, "seq", "_rank").withColumn(
        "range_id", F.floor((F.col("_rank") - 1) / F.lit(range_size)).cast("bigint")).drop("_rank")
    with_adds = ranked.join(rank_by(valid_adds(commands, rules), "seq", "_add"), "seq", "left")
    firsts = with_adds.groupBy("range_id").agg(F.min("_add").alias("_first"))
    return (with_adds.join(firsts, "range_id")
            .withColumn("add_rank", (F.col("_add") - F.col("_first") + 1).cast("bigint"))
            .drop("_add", "_first"))


def batch_name(commands: DataFrame, rules: ChangeRules) -> str:
    """A name for the batch from its commands, whatever their order in the table."""
    row = F.xxhash64(*commands.columns)
    count, mixed, low = commands.agg(F.count("*"), F.bit_xor(row), F.min(row)).first()
    return f"{rules.table}_batch_{count}_{(mixed or 0) % 2**64:016x}{(low or 0) % 2**64:016x}"


def apply_in_ranges(spark: SparkSession, store: VersionedStore, rules: ChangeRules, commands: DataFrame,
                    range_size: int | None = None, max_ranges: int | None = None) -> bool:
    """Apply commands as consecutive ranges of `range_size` commands in seq order, one published version per range.

    Without a size the batch is cut into `DEFAULT_RANGES` ranges. Ranges and progress belong to the batch, known by its
    content: a further batch on the same store is cut and applied anew, the same one again continues. The ranges and
    each valid add's rank inside its range are fixed on the first run and stored, laid out by range; a later run
    resumes after the last published range, and each range adds its stored ranks to the highest key the previous range
    left. At most `max_ranges` ranges run per call. Returns True once every range is applied and the table rewritten."""
    job = batch_name(commands, rules)
    ranges_table = f"{job}_ranges"
    if not store.has(ranges_table):
        size = range_size or max(1, math.ceil(commands.count() / DEFAULT_RANGES))
        path = store.stage(ranges_table, command_ranges(commands, rules, size), partition_by=("range_id",))
        store.publish(adopt={ranges_table: [path]}, progress={job: NO_PROGRESS})
    ranges = store.read(ranges_table, T.StructType(
        commands.schema.fields + [T.StructField("add_rank", T.LongType()), T.StructField("range_id", T.LongType())]))
    last_range = ranges.agg(F.max("range_id")).first()[0]
    done = store.progress(job)
    done = NO_PROGRESS if done is None else done
    ran = 0
    for range_id in range(done + 1, (NO_PROGRESS if last_range is None else last_range) + 1):
        if max_ranges is not None and ran >= max_ranges:
            return False
        batch = ranges.where(F.col("range_id") == range_id).drop("range_id")
        apply_step(spark, store, rules, batch.drop("add_rank"), {job: range_id}, batch.select("seq", "add_rank"))
        ran += 1
    merge_changes(store, rules)
    return True


def range_outcomes(store: VersionedStore, table: str) -> DataFrame:
    """The outcome rows published so far; none when no range has run (an empty batch)."""
    if not store.has(_outcome_table(table)):
        return store.spark.createDataFrame([], OUTCOME)
    return store.read(_outcome_table(table), OUTCOME)


# Jobs over a data set folder -----------------------------------------------------------------------------------------

def start_store(spark: SparkSession, root: str, *tables: str) -> VersionedStore:
    """A fresh store whose first version is the data set's tables as they are (registered in place, not copied)."""
    store = VersionedStore(spark, work_dir(spark, "-".join(["changes", *tables])))
    store.publish(adopt={table: [table_path(root, table)] for table in tables},
                  high_water={table: highest_key(read_table(spark, root, table), RECORD_TABLES[table].key) or 0
                              for table in tables})
    return store


def run_weather_changes(spark: SparkSession, root: str) -> VersionedStore:
    store = start_store(spark, root, "weather")
    apply_changes(spark, store, weather_rules(), read_table(spark, root, "weather_edits"))
    return store


def plant_change_rules(spark: SparkSession, root: str) -> ChangeRules:
    return plant_rules(read_table(spark, root, "plant_type"), read_table(spark, root, "tended"),
                       read_table(spark, root, "harvest"))


def run_plant_changes(spark: SparkSession, root: str) -> VersionedStore:
    store = start_store(spark, root, "plant")
    apply_changes(spark, store, plant_change_rules(spark, root), read_table(spark, root, "plant_edits"))
    return store


def run_type_changes(spark: SparkSession, root: str) -> VersionedStore:
    store = start_store(spark, root, "plant_type")
    apply_changes(spark, store, type_rules(read_table(spark, root, "plant")), read_table(spark, root, "type_edits"))
    return store


def apply_weather_changes(spark: SparkSession, root: str) -> DataFrame:
    return range_outcomes(run_weather_changes(spark, root), "weather")


def weather_after_changes(spark: SparkSession, root: str) -> DataFrame:
    return run_weather_changes(spark, root).read("weather", RECORD_TABLES["weather"].schema)


def apply_plant_changes(spark: SparkSession, root: str) -> DataFrame:
    return range_outcomes(run_plant_changes(spark, root), "plant")


def plant_after_changes(spark: SparkSession, root: str) -> DataFrame:
    return run_plant_changes(spark, root).read("plant", RECORD_TABLES["plant"].schema)


def apply_type_changes(spark: SparkSession, root: str) -> DataFrame:
    return range_outcomes(run_type_changes(spark, root), "plant_type")


def type_after_changes(spark: SparkSession, root: str) -> DataFrame:
    return run_type_changes(spark, root).read("plant_type", RECORD_TABLES["plant_type"].schema)


def apply_weather_changes_in_batches(spark: SparkSession, root: str, range_size: int | None = None) -> DataFrame:
    """The weather batch applied range by range (any range size gives the same outcomes as one whole batch)."""
    store = start_store(spark, root, "weather")
    apply_in_ranges(spark, store, weather_rules(), read_table(spark, root, "weather_edits"), range_size)
    return range_outcomes(store, "weather")


def resume_weather_changes(spark: SparkSession, root: str, range_size: int | None = None,
                           store_root: str | None = None) -> DataFrame:
    """Finish the ranged weather job of the store at `store_root`, which an earlier run may have left halfway.

    Without a store a new job starts. Each range runs on a newly opened store, as after a stop, so all that is known
    of earlier ranges comes from what they published."""
    store_root = store_root or start_store(spark, root, "weather").root
    commands = read_table(spark, root, "weather_edits")
    while not apply_in_ranges(spark, VersionedStore(spark, store_root), weather_rules(), commands, range_size,
                              max_ranges=1):
        pass
    return range_outcomes(VersionedStore(spark, store_root), "weather")


COMMANDS = {"plant_type": "type_edits", "plant": "plant_edits", "weather": "weather_edits"}


def run_dataset_changes(spark: SparkSession, root: str) -> VersionedStore:
    store = start_store(spark, root, *COMMANDS)
    apply_round(spark, store, {table: read_table(spark, root, name) for table, name in COMMANDS.items()},
                read_table(spark, root, "tended"), read_table(spark, root, "harvest"))
    return store


def apply_dataset_changes(spark: SparkSession, root: str) -> DataFrame:
    """One round of variety, plant and weather commands on the whole data set; returns an outcome per command."""
    return run_dataset_changes(spark, root).read(ROUND_OUTCOMES)


def dataset_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """The rows that a round of commands added, removed or replaced, by table and key."""
    store = run_dataset_changes(spark, root)
    return reduce(DataFrame.unionByName, [
        version_changes(read_table(spark, root, table), store.read(table, RECORD_TABLES[table].schema), RECORD_TABLES[table].key)
        .select(F.lit(table).alias("table"), "row_key", "removed", "added") for table in COMMANDS])
