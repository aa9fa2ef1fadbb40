"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """For each key whose rows differ: how many old rows have no equal new one (`removed`), and the other way round.

    A row counts as often as it occurs, so a repeat that is gone is one removed row. Nulls equal each other. The versions
    are counted together in one pass, without joining them."""
    each = old.withColumn("_more", F.lit(-1)).unionByName(new.select(*old.columns).withColumn("_more", F.lit(1)))
    counts = each.groupBy(*old.columns).agg(F.sum("_more").alias("_more")).where("_more <> 0")
    return counts.groupBy(F.col(key).alias("row_key")).agg(
        F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("removed"), F.sum(F.greatest(F.col("_more"), F.lit(0))).alias("added"))
