"""Integrity rules driven by table metadata: required columns, keys, text widths and references.

`violations` lists every broken rule as (table, row_key, column_name, rule) rows, one per distinct triple:

    not_null       a required column is null
    zero_key       the key is 0, which change commands reserve for "add"
    duplicate_key  a key occurs on more than one row (reported once, on the key column)
    too_wide       text without trailing blanks is longer than the column's width (characters, not bytes)
    orphan         a reference names no key of its parent table
    bad_type       a value can't be read as its column's type (`type_violations`, on the rows as delivered)

Row checks run in one pass over the table. Duplicate keys come from a partially aggregated count per key, so a key
repeated on millions of rows is counted map-side before any shuffle. Orphans are found on the distinct referenced
values first; only those values go back against the rows, so the hot keys of a child table never meet in one task.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from croplog.functions.dates import parse_date_text
from croplog.functions.text import fits
from croplog.sources.schema import VIOLATION, TableSpec

ROW_RULES = ("not_null", "zero_key", "too_wide")
ALL_RULES = (*ROW_RULES, "duplicate_key", "orphan")


def _typed(df: DataFrame, field: T.StructField) -> Column:
    """A delivered value as the column's type, null where it can't be read. Times may come as date text."""
    if isinstance(field.dataType, T.TimestampNTZType) and isinstance(df.schema[field.name].dataType, T.StringType):
        return parse_date_text(field.name)
    return F.col(field.name).try_cast(field.dataType)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's columns in declared order and types; a column the input omits takes its declared default (or
    null when it has none). A column that is present keeps its values, nulls included; a value of the wrong type
    becomes null, and `type_violations` names it."""
    present = set(df.columns)
    cols = []
    for field in spec.schema.fields:
        if field.name in present:
            cols.append(_typed(df, field).alias(field.name))
        else:
            default = spec.defaults.get(field.name)
            cols.append(F.lit(default).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def type_violations(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """Delivered values that can't be read as their column's type; None when all types are as declared. In a required
    column such a value is listed as not_null too, since nothing of it can be stored."""
    delivered = {f.name: f.dataType for f in df.schema.fields}
    doubtful = [f for f in spec.schema.fields if delivered.get(f.name, f.dataType) != f.dataType]
    if not doubtful:
        return None
    hits = F.array(*[F.when(F.col(f.name).isNotNull() & _typed(df, f).isNull(), F.lit(f.name)) for f in doubtful])
    return df.select(
        F.lit(spec.name).alias("table"), _typed(df, spec.schema[spec.key]).alias("row_key"),
        F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("column_name"), F.lit("bad_type").alias("rule")).distinct()


def _row_rule_checks(spec: TableSpec, rules: Collection[str]) -> list:
    checks = [(F.col(column).isNull(), column, "not_null") for column in spec.required]
    checks.append((F.col(spec.key) == 0, spec.key, "zero_key"))
    checks += [(~fits(column, width), column, "too_wide") for column, width in spec.widths.items()]
    return [check for check in checks if check[2] in rules]


def row_violations(df: DataFrame, spec: TableSpec, rules: Collection[str] = ROW_RULES) -> DataFrame | None:
    """not_null, zero_key and too_wide, found in one pass over the rows; None when no such rule is asked for."""
    checks = _row_rule_checks(spec, rules)
    if not checks:
        return None
    hits = F.array(*[F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))
                     for cond, column, rule in checks])
    return df.select(F.col(spec.key).alias("row_key"), F.inline(F.filter(hits, lambda h: h.isNotNull())))


def duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    return (df.where(F.col(spec.key).isNotNull()).groupBy(spec.key).count().where(F.col("count") > 1)
            .select(F.col(spec.key).alias("row_key"), F.lit(spec.key).alias("column_name"),
                    F.lit("duplicate_key").alias("rule")))


def orphans(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null reference names no key of its parent table, for all references of the table at once: one
    pass finds the distinct values referenced, a second one the rows that hold a missing value."""
    named = df.select(F.col(spec.key).alias("row_key"), F.inline(F.array(*[
        F.struct(F.lit(ref.column).alias("column_name"), F.col(ref.column).cast("bigint").alias("value"))
        for ref in spec.references]))).where(F.col("value").isNotNull())
    known = reduce(DataFrame.unionByName, [
        parents[ref.parent].select(F.lit(ref.column).alias("column_name"),
                                   F.col(ref.parent_key).cast("bigint").alias("value")) for ref in spec.references])
    missing = named.select("column_name", "value").distinct().join(known, ["column_name", "value"], "left_anti")
    return (named.join(missing, ["column_name", "value"], "left_semi")
            .select("row_key", "column_name", F.lit("orphan").alias("rule")))


def violations(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame] | None = None,
               rules: Collection[str] = ALL_RULES) -> DataFrame:
    """Every breach of `rules` in `df` under `spec`; references are checked against `parents` as given."""
    parts = [row_violations(df, spec, rules)]
    if "duplicate_key" in rules:
        parts.append(duplicate_keys(df, spec))
    if "orphan" in rules and spec.references:
        for ref in spec.references:
            if parents is None or ref.parent not in parents:
                raise ValueError(f"{spec.name}.{ref.column} needs parent table {ref.parent!r}")
        parts.append(orphans(df, spec, parents))
    found = [part for part in parts if part is not None]
    if not found:
        return df.sparkSession.createDataFrame([], VIOLATION)
    return (reduce(DataFrame.unionByName, found)
            .select(F.lit(spec.name).alias("table"), "row_key", "column_name", "rule").distinct())


def stored_form(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows as the table stores them: fixed-width codes padded to their width (wind direction to two characters)."""
    if spec.name == "weather":
        return df.withColumn("wind_direction", F.rpad(F.rtrim("wind_direction"), 2, " "))
    return df


def highest_key(df: DataFrame, key: str) -> int | None:
    """The largest key in `df`, read as one aggregated row."""
    return df.agg(F.max(key)).first()[0]
