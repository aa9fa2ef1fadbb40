"""Streaming reads of Parquet files with a declared schema and each row's arrival position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from croplog.sources.dataset import table_path
from croplog.sources.schema import schema_of

# Arrival order inside a micro-batch: file modification time, file path, then the row's position in its file. Later
# micro-batches arrive after earlier ones.
ARRIVAL_COLUMNS = ("_file_time", "_file_path", "_row_index")

# Stateful operators keep their state in RocksDB, which spills to local disk instead of holding all keys in memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet",
                files_per_batch: int | None = None, with_arrival: bool = False) -> DataFrame:
    """Stream the Parquet files of `folder` that match `file_glob`, new files as they appear."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(folder)
    if with_arrival:
        df = df.select("*", F.col("_metadata.file_modification_time").alias("_file_time"),
                       F.col("_metadata.file_path").alias("_file_path"),
                       F.col("_metadata.row_index").alias("_row_index"))
    return df


def read_table_stream(spark: SparkSession, root: str, name: str, with_arrival: bool = False) -> DataFrame:
    """Stream one table of a data set folder, whether it is a single file or a folder of files.

    Streams take a plain path for a folder, but a pattern may match either. This one matches only the table itself."""
    path = table_path(root, name)
    return read_stream(spark, f"{path[:-1]}[{path[-1]}]", schema_of(name), file_glob="*", with_arrival=with_arrival)


def run_until_caught_up(writer) -> None:
    """Start a stream writer with an available-now trigger and wait until it has processed everything present."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
