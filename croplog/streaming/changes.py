"""Weather change commands arriving on a stream, applied micro-batch by micro-batch.

Every micro-batch is one step for `croplog.plans.changes.apply_step`: it publishes the rows it changed, the outcome rows and
the high-water mark as one version, recording the micro-batch id as the progress of this checkpoint. The table itself is
rewritten once the stream has caught up. A micro-batch whose id is already recorded (it was published, but the stream stopped before its checkpoint commit) is skipped, so a restart
neither repeats nor skips a command. Commands arrive in seq order, so applying micro-batches one after another equals
applying the whole batch at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from croplog.operators.changes import ChangeRules
from croplog.plans.changes import apply_step, merge_changes
from croplog.sources.store import VersionedStore
from croplog.streaming.sources import run_until_caught_up


def apply_stream(spark: SparkSession, commands: DataFrame, store: VersionedStore, rules: ChangeRules,
                 checkpoint: str) -> None:
    job = f"stream {checkpoint}"

    def each(batch: DataFrame, batch_id: int) -> None:
        done = store.progress(job)
        if done is not None and done >= batch_id:
            return
        apply_step(batch.sparkSession, store, rules, batch, {job: batch_id})

    run_until_caught_up(commands.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each))
    merge_changes(store, rules)
