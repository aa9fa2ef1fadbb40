"""Join helpers: time-range bounds as timestamp literals, and which keys a table names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def timestamp_bound(value: object) -> Column:
    """A range bound as a TIMESTAMP_NTZ literal. Strings such as '2019-12-31' mean midnight; None stays null so that
    a comparison with it matches nothing."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def closed_range(column: str | Column, low: Column, high: Column) -> Column:
    """low <= column <= high; null when any side is null, so such rows are filtered out."""
    col = F.col(column) if isinstance(column, str) else column
    return (col >= low) & (col <= high)


def keys_named_by(child: DataFrame, column: str, keys: DataFrame, key: str = "target") -> DataFrame:
    """The distinct values of `keys[key]` that some row of `child` names in `column`.

    The child's values are made distinct first, map-side, so a value named by millions of child rows (a hot key)
    reaches the shuffle once per task."""
    return child.select(F.col(column).alias(key)).distinct().join(keys.select(key), key)
