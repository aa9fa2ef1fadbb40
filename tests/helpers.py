"""Comparing DataFrames with independently computed rows."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def same_multiset(left: list[tuple], right: list[tuple]) -> bool:
    return Counter(left) == Counter(right)


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    a, b = Counter(left), Counter(right)
    return f"only left: {list((a - b).items())[:limit]} only right: {list((b - a).items())[:limit]}"
