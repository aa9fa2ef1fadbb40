"""Reading the record tables of a data set folder (one Parquet file or folder per table) with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from croplog.sources.schema import schema_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so a drifted file fails loudly instead of changing types."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class CropTables:
    """Lazy accessor for the tables of one data set folder: `CropTables(spark, root).tended`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            try:
                self._cache[name] = read_table(self.spark, self.root, name)
            except KeyError as err:
                raise AttributeError(name) from err
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
