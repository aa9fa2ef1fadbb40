"""Versioned tables: a new version becomes visible only after all of its files are written.

Layout under a root folder that every executor can reach:

    data/<table>/<version>-<token>/   Parquet files of one table version (never overwritten)
    manifest/v<version>-<token>/      one JSON file listing, for every table, its Parquet folders, its highest key
                                      ever used and how far each job has come

Readers take the highest manifest version. A job that fails before writing its manifest leaves only unreferenced data
folders behind, so readers keep seeing the previous version. A manifest is one small file written by a one-task Spark
job whose commit renames it into place; each attempt has a folder of its own, so one that was killed halfway holds no
file and is passed over. One writer per root is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("table", T.StringType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("high_water_mark", T.LongType()),
    T.StructField("progress", T.MapType(T.StringType(), T.LongType())),
    T.StructField("deduplicated", T.BooleanType()),
])


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The latest manifest, read once and then kept current by this (the only) writer.
        self._latest: dict[str, dict] | None = None

    # Reading -------------------------------------------------------------------------------------------------------

    def refresh(self) -> None:
        """Forget the remembered manifest, for example after another process published."""
        self._latest = None

    def _manifest_rows(self) -> dict[str, dict]:
        if self._latest is None:
            self._latest = self._read_manifest()
        return self._latest

    def _read_manifest(self) -> dict[str, dict]:
        """The latest version's manifest: one small row per table."""
        try:
            manifests = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/manifest/v*")
        except AnalysisException:
            return {}
        latest = manifests.agg(F.max("version")).first()[0]
        if latest is None:
            return {}
        rows = manifests.where(F.col("version") == latest).collect()
        return {r["table"]: r.asDict() for r in rows}

    def version(self) -> int:
        rows = self._manifest_rows()
        return max((r["version"] for r in rows.values()), default=0)

    def tables(self) -> list[str]:
        return sorted(self._manifest_rows())

    def has(self, table: str) -> bool:
        return table in self._manifest_rows()

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        entry = self._manifest_rows().get(table)
        if entry is None:
            raise KeyError(f"table {table!r} is not published under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*entry["paths"])

    def high_water_mark(self, table: str) -> int | None:
        entry = self._manifest_rows().get(table)
        return None if entry is None else entry["high_water_mark"]

    def is_deduplicated(self, table: str) -> bool:
        """True when the published version was written free of exact repeated rows."""
        entry = self._manifest_rows().get(table)
        return bool(entry and entry.get("deduplicated"))

    def progress(self, job: str) -> int | None:
        """The last step (range or micro-batch) of `job` that was published; None before the first."""
        return self._progress().get(job)

    def _progress(self) -> dict[str, int]:
        return next((dict(r["progress"] or {}) for r in self._manifest_rows().values()), {})

    # Writing -------------------------------------------------------------------------------------------------------

    def publish(self, replace: dict[str, DataFrame] | None = None, append: dict[str, DataFrame] | None = None,
                adopt: dict[str, list[str]] | None = None, high_water: dict[str, int | None] | None = None,
                progress: dict[str, int] | None = None, deduplicated: set[str] | frozenset[str] = frozenset()) -> int:
        """Write a new version and make it visible.

        `replace` tables get new data, `append` tables keep their folders and gain one more, `adopt` registers existing
        Parquet paths as they are (no copy), and every other table carries over unchanged. `progress` records the step
        that each job named in it has reached; other jobs keep theirs. Returns the new version.
        """
        current = self._manifest_rows()
        version = max((r["version"] for r in current.values()), default=0) + 1
        entries = {name: {"paths": list(r["paths"]), "high_water_mark": r["high_water_mark"],
                          "deduplicated": bool(r.get("deduplicated"))} for name, r in current.items()}

        def mark_of(name: str) -> int | None:
            return entries.get(name, {}).get("high_water_mark")

        for name, paths in (adopt or {}).items():
            entries[name] = {"paths": list(paths), "high_water_mark": mark_of(name), "deduplicated": False}
        for name, df in (replace or {}).items():
            path = self._write(name, version, df)
            entries[name] = {"paths": [path], "high_water_mark": mark_of(name), "deduplicated": False}
        for name, df in (append or {}).items():
            path = self._write(name, version, df)
            old = entries.get(name, {"paths": [], "high_water_mark": None})
            entries[name] = {"paths": old["paths"] + [path], "high_water_mark": old["high_water_mark"],
                             "deduplicated": False}
        for name, mark in (high_water or {}).items():
            entries.setdefault(name, {"paths": [], "high_water_mark": None, "deduplicated": False})[
                "high_water_mark"] = mark
        for name in deduplicated:
            entries[name]["deduplicated"] = True
        reached = {**self._progress(), **(progress or {})}
        rows = [(version, name, e["paths"], e["high_water_mark"], reached, e["deduplicated"])
                for name, e in sorted(entries.items())]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/manifest/v{version:012d}-{uuid.uuid4().hex[:8]}"))
        self._latest = {name: {"version": version, "table": name, "paths": paths, "high_water_mark": mark,
                               "progress": prog, "deduplicated": dedup}
                        for version, name, paths, mark, prog, dedup in rows}
        return version

    def stage(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Write `df` to a new data folder without publishing it; pass the path to `publish(adopt=...)` later.
        `partition_by` lays the folder out by those columns, so reads filtered on them open only matching folders."""
        return self._write(name, self.version() + 1, df, partition_by)

    def _write(self, name: str, version: int, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        path = f"{self.root}/data/{name}/{version:012d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path
