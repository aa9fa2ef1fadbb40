"""Secrets in documents, told apart from widely copied examples by who owns them.

Three patterns find credentials: values assigned to a name like `token`, access keys that begin with AKIA, and long
hexadecimal strings. A fourth finds long mixed strings without such a sign (`key`): most are no secrets.

The hash of each candidate is counted over the whole corpus by distinct repositories and owners. A value that many
owners have is an example copied from a manual. One that only its owner has looks live, and only such `key` values are
reported. The three patterns are always reported, with their counts.

Everything runs on built-in functions. Candidates are few against the text, so only they are shuffled, as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from croplog.llm.words import read, running_totals, with_value
from croplog.session import work_dir

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# The kinds of spans in the order in which they are listed where they begin together: name, pattern, group of the value.
KINDS = (("assign", ASSIGN, 2),
         ("access", r"AKIA[A-Z0-9]{12,}", 0),
         ("hex", r"[0-9a-f]{32,}", 0),
         ("key", r"[A-Za-z0-9+/_-]{24,}", 0))
BASE_KINDS = ("assign", "access", "hex")
SHORTEST_ASSIGNED = 8


def _found(text: Column, number: int) -> Column:
    """The matches of one kind as (begin, number, end, digest), from the lengths of the matches and of the text between."""
    _, pattern, group = KINDS[number]
    between = F.split(text, pattern, -1)
    hits = F.arrays_zip(F.slice(between, 1, F.size(between) - 1).alias("before"),
                        F.regexp_extract_all(text, F.lit(pattern), 0).alias("hit"))

    def spans_of(hits: Column) -> Column:
        ends = running_totals(F.transform(hits, lambda h: F.length(h["before"]) + F.length(h["hit"])))
        return F.transform(F.arrays_zip(hits.alias("found"), ends.alias("end")), lambda h: F.struct(
            (h["end"] - F.length(h["found"]["hit"])).cast("int").alias("begin"), h["end"].cast("int").alias("end"),
            F.regexp_extract(h["found"]["hit"], pattern, group).alias("value")))

    spans = with_value(hits, spans_of)
    if number == 0:
        spans = F.filter(spans, lambda s: F.length(s["value"]) >= SHORTEST_ASSIGNED)
    elif KINDS[number][0] == "key":
        spans = F.filter(spans, lambda s: s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]") & s["value"].rlike("[0-9]"))
    return F.transform(spans, lambda s: F.struct(s["begin"].alias("begin"), F.lit(number).alias("number"),
                                                 s["end"].alias("end"), F.sha2(s["value"], 256).alias("digest")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "source",
                 owner_col: str = "source", most_owners: int = 1) -> DataFrame:
    """One row for each document: id and secrets, an array of (begin, number, end, repositories, owners, live).

    Spans are in characters, the end exclusive, in the order of begin, then kind; `number` is the kind's place in KINDS.
    A secret looks live if at most `most_owners` owners have its value; documents without an owner count as one more.
    A null or empty text has an empty array.
    """
    folder = work_dir(docs.sparkSession, "secrets")
    text = F.coalesce(F.col("text"), F.lit(""))
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                 F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
                 F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"))
     .select(F.monotonically_increasing_id().alias("row"), "id", "repository", "owner",
             F.concat(*(_found(text, number) for number in range(len(KINDS)))).alias("found"))
     .write.parquet(f"{folder}/candidates"))
    rows = docs.sparkSession.read.parquet(f"{folder}/candidates")
    each = rows.select("row", "repository", "owner", F.explode("found").alias("span")).select(
        "row", "repository", "owner", "span.*")
    owners = (each.select("digest", "repository", "owner").distinct().groupBy("digest")
              .agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")))
    live = F.col("owners") <= most_owners
    secrets = (each.join(owners, "digest").where(live | (F.col("number") < len(BASE_KINDS))).groupBy("row")
               .agg(F.array_sort(F.collect_list(F.struct("begin", "number", "end", "repositories", "owners",
                                                         live.alias("live")))).alias("secrets")))
    return rows.select("row", "id").join(secrets, "row", "left").select("id", F.coalesce("secrets", F.array()).alias("secrets"))


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(name) for name, *_ in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["number"] + 1), s["begin"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of each document: how many of each kind, where they are, and how many look live."""
    found = find_secrets(read(spark, folder, "documents"))

    def count(number: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["number"] == number)).cast("long")

    counts = [count(number).alias(f"n_{name}") for number, name in enumerate(BASE_KINDS)]
    base = F.filter("secrets", lambda s: s["number"] < len(BASE_KINDS))
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
