"""Tables that a streaming job keeps, with one partition for each micro-batch.

A micro-batch overwrites only its own partition and reads only earlier ones besides. If it is replayed after a failure, it
writes the same rows again instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write this micro-batch's rows, and return them as written."""
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        return self.up_to(batch_id).where(F.col("batch_id") == batch_id).drop("batch_id")

    def up_to(self, batch_id: int) -> DataFrame:
        """All rows up to a micro-batch that has been written, with their `batch_id`."""
        return self.all().where(F.col("batch_id") <= batch_id)

    def all(self) -> DataFrame:
        return self.spark.read.parquet(self.path).withColumn("batch_id", F.col("batch_id").cast("bigint"))
