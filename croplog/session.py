"""Session settings and the shared work folder.

`build_session` makes a session for local runs and tests. `configure` sets the runtime SQL options every job in this
library relies on (adaptive execution with skew handling, UTC session time) on any session, including one a cluster
manager made. `keep_tasks_small` sets the one that bounds a task's memory; jobs that need it call it themselves.
`work_dir` hands out a fresh folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Adaptive execution merges shuffled partitions up to this size, as compressed. Rows of keys and times compress to a few
# bytes each, so Spark's default of 64 MB would give one task many million rows to sort.
PARTITION_SIZE = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}

# Runtime SQL options: adaptive execution re-plans joins and partition counts from real sizes, splits skewed join
# partitions (plant 1 alone holds about a tenth of all visits) and coalesces small shuffle partitions.
RUNTIME_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    **PARTITION_SIZE,
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime options this library expects; returns the same session."""
    for key, value in RUNTIME_OPTIONS.items():
        spark.conf.set(key, value)
    return spark


def keep_tasks_small(spark: SparkSession) -> None:
    """Merge shuffled partitions only up to 8 MB, so that tasks don't take more rows as tables grow.

    Partitions are never cut smaller than `spark.sql.shuffle.partitions` makes them."""
    for key, value in PARTITION_SIZE.items():
        spark.conf.set(key, value)


def build_session(master: str = "local[*]", app_name: str = "croplog", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session for local runs and tests: UI off, UTC, adaptive execution on."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RUNTIME_OPTIONS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this setting names storage every executor can reach, and it is used as it is. Only when it is unset
    (a local session or a test) is a fresh local folder made and set, for both SQL and RDD checkpoints.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="croplog-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
