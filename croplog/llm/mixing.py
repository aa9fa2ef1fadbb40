"""Mixing sources to target weights with a low-discrepancy schedule.

The words of each source, its documents in a hashed order, are cut into blocks of equal size. The mix is a row of slots,
each of which takes one block. Slot n looks up the fractional part of n times the golden ratio in the cumulative weights
of the sources. These points spread evenly at every length, so any stretch of the mix has close to the right shares, and
each source gets its number of slots to within a few. The slots of a source are ranked and take its blocks in turn,
starting over after the last.

Running totals, over the words of a source or its slots, are summed for runs of rows first and then within each run, so
a source that holds a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from croplog.llm.words import WORD, read
from croplog.session import work_dir

GOLDEN = (5**0.5 - 1) / 2
BLANKS = "[\\x20\\x09-\\x0D]"
ROWS_PER_RUN = 50_000
CELLS = 1024


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple = (3, 1, 2)) -> DataFrame:
    """Words to take from each source: (source, source_size, source_no, target), from rows of (source, size).

    Sources in code point order, a missing one last, have the weights in turn and share `share` times all words. None
    gives more than `most` times its own words; what is over goes to the others by weight. Sources that reach the limit
    are those with the fewest words for their weight, so one pass in that order finds them. One row for each source
    goes through a single task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    poorest = Window.orderBy("richness", "source_no")
    before = poorest.rowsBetween(Window.unboundedPreceding, -1)
    everything = poorest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "source_no", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1)
    shared = (totals.withColumn("weight", weight.cast("double"))
              .withColumn("richness", most * F.col("source_size") / F.col("weight"))
              .withColumn("to_share", share * F.sum("source_size").over(everything)
                          - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0)))
              .withColumn("of_weight", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.col("to_share") / F.col("of_weight")))
    # The first source that stays below its limit sets the level for all after it.
    level = F.min(F.when(F.col("richness") > F.col("level"), F.struct("richness", "source_no", "level"))).over(everything)
    return shared.select("source", "source_size", "source_no", F.least(
        most * F.col("source_size"), F.coalesce(level["level"] * F.col("weight"), most * F.col("source_size"))).alias("target"))


def _running_total(rows: DataFrame, run: Column, order: list[str], amount: Column) -> DataFrame:
    """Adds `before`: the sum of `amount` over the earlier rows of the same source_no, by run, then `order`."""
    rows = rows.withColumn("run", run)
    earlier = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (rows.groupBy("source_no", "run").agg(F.sum(amount).alias("total"))
            .select("source_no", "run", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source_no", "run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(runs, ["source_no", "run"])
            .withColumn("before", F.col("offset") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .drop("run", "offset"))


def _slots(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """(slot, source_no, block): what each slot of the mix takes."""
    wanted = F.col("target") / F.col("block_words")
    so_far = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sources = (sources.where("target > 0").withColumn("wanted", wanted).withColumn("high", F.sum("wanted").over(so_far))
               .withColumn("low", F.col("high") - F.col("wanted")))
    slots = round(sources.agg(F.max("high")).first()[0] or 0)
    if not slots:
        return spark.createDataFrame([], "slot long, source_no int, block long")
    cell = F.floor(F.col("point") / slots * CELLS)
    points = (spark.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1 * slots).alias("point"))
              .withColumn("cell", cell))
    # Sources are listed under each cell of the line that they touch, the last also for rounding at the end.
    parts = (sources.withColumn("high", F.when(F.col("high") >= F.max("high").over(Window.partitionBy()), slots + 1.0)
                                .otherwise(F.col("high")))
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / slots * CELLS),
                                                      F.floor(F.col("high") / slots * CELLS)))))
    taken = points.join(parts, "cell").where("point >= low and point < high").select("slot", "source_no", "blocks")
    ranked = _running_total(taken, F.floor(F.col("slot") / ROWS_PER_RUN), ["slot"], F.lit(1))
    return ranked.where("before < 2 * blocks").select("slot", "source_no", (F.col("before") % F.col("blocks")).alias("block"))


def _shuffled(own_id: Column, text: Column) -> Column:
    """The hash that orders documents: of the id, or of the text where there is none."""
    return F.xxhash64(own_id, F.when(own_id.isNull(), text))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                block_words: int = 8192) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes, and the pieces of them that the mix takes.

    Documents: id, source, size (words; null text: 0), digest (of the text), source_size, target, source_no, `begin`, the
    document's place in its source, and `shuffled`, the hash that orders them. Pieces: slot, source_no, begin (the document's), first_word and n_words; a piece is the part of a
    document that lies in the block of that slot. Blocks have `block_words` words, or a 256th of a small source. No
    block is taken more than twice. The same rows give the same mix.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "mix")
    (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                 F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                 F.sha2(F.col(text_col), 256).alias("digest"), _shuffled(F.col(id_col), F.col(text_col)).alias("shuffled"))
     .write.parquet(f"{folder}/sizes"))
    sizes = spark.read.parquet(f"{folder}/sizes")
    source_targets(sizes).withColumn(
        "block_words", F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("source_size") / 256)))).withColumn(
        "blocks", F.ceil(F.col("source_size") / F.col("block_words"))).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")

    runs = 1 + sizes.count() // ROWS_PER_RUN
    placed = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "id", sizes["source"], "size", "digest", "shuffled", "source_size", "target", "source_no", "block_words")
    _running_total(placed, F.pmod("shuffled", F.lit(runs)), ["shuffled", "id", "size", "digest"], F.col("size")).withColumnRenamed(
        "before", "begin").write.parquet(f"{folder}/documents")
    placed = spark.read.parquet(f"{folder}/documents")

    last = F.col("begin") + F.col("size")
    in_blocks = placed.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("begin") / F.col("block_words")), F.floor((last - 1) / F.col("block_words")))))
    first_word = F.greatest(F.lit(0), F.col("block") * F.col("block_words") - F.col("begin"))
    end_word = F.least("size", (F.col("block") + 1) * F.col("block_words") - F.col("begin"))
    pieces = in_blocks.join(_slots(spark, sources), ["source_no", "block"]).select(
        "slot", "source_no", "begin", first_word.alias("first_word"), (end_word - first_word).alias("n_words"))
    return placed.drop("block_words"), pieces


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, beside the target of its source."""
    docs, pieces = mix_sources(read(spark, folder, "documents"))
    taken = pieces.groupBy("source_no", "begin").agg(F.sum("n_words").alias("taken"))
    # Documents without words share a place with their neighbour.
    match = (F.col("d.source_no") == F.col("t.source_no")) & (F.col("d.begin") == F.col("t.begin")) & (F.col("size") > 0)
    return docs.alias("d").join(taken.alias("t"), match, "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The text of the mix: slot, id, source, first_word, n_words and text, a row for each piece of a document.

    Sorted by slot, the rows are the mix in its order. Pieces keep the white space after each word, so the pieces of a
    document put together are its text. Documents without words have none. Each row has pieces of its own, also where
    rows share an id or have none.
    """
    placed, pieces = mix_sources(docs, id_col, text_col, source_col)
    taken = pieces.groupBy("source_no", "begin").agg(
        F.collect_list(F.struct("slot", "first_word", "n_words")).alias("pieces"))
    wanted = placed.where("size > 0").join(taken, ["source_no", "begin"]).select(
        "shuffled", "digest", "id", "source", "pieces")
    # Rows with the same text can all be cut from one of them; the hash only keeps copies with other ids apart.
    texts = docs.select(_shuffled(F.col(id_col), F.col(text_col)).alias("shuffled"), F.sha2(F.col(text_col), 256).alias("digest"),
                        F.col(text_col).alias("text")).dropDuplicates(["shuffled", "digest"])
    words = F.regexp_extract_all("text", F.lit(f"(?:^{BLANKS}+)?{WORD}{BLANKS}*"), 0)

    def cut(words: Column) -> Column:
        return F.transform("pieces", lambda p: F.struct(p["slot"], p["first_word"], p["n_words"], F.array_join(
            F.slice(words, (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")), "").alias("text")))

    # The words are bound as the one entry of an array, so that a long text is split once for all its pieces.
    return (texts.join(wanted, ["shuffled", "digest"]).select("id", "source", F.explode(F.transform(F.array(words), cut)[0]).alias("piece"))
            .select("piece.slot", "id", "source", "piece.first_word", "piece.n_words", "piece.text"))
