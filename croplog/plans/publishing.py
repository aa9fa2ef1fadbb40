"""Publishing table versions safely, and text-date parsing for command batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from croplog.functions.dates import parse_date_text
from croplog.session import work_dir
from croplog.sources.dataset import read_table
from croplog.sources.schema import RECORD_TABLES
from croplog.sources.store import VersionedStore


def publish_and_read(spark: SparkSession, store: VersionedStore, name: str, rows: DataFrame) -> DataFrame:
    """Write `rows` as the next version of table `name` at a new location and read that version back.

    The input location is never written, so a plan that reads it is safe; until the manifest of the new version is
    committed, readers see the previous version."""
    store.publish(replace={name: rows})
    return store.read(name, RECORD_TABLES[name].schema if name in RECORD_TABLES else None)


def write_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    store = VersionedStore(spark, work_dir(spark, "write_roundtrip"))
    return publish_and_read(spark, store, "harvest", read_table(spark, root, "harvest"))


def load_text_dates(spark: SparkSession, root: str) -> DataFrame:
    """Reading times typed into weather commands, parsed; `valid` is false where the text names no real time."""
    parsed = parse_date_text("recorded_date")
    return read_table(spark, root, "weather_edits").select(
        "seq", parsed.alias("parsed"), parsed.isNotNull().alias("valid"))
