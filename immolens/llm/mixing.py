"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the corpus by its weight, but at most
``MAX_REPEATS`` times its own size; what it cannot use goes to the others by
weight. Within a source, documents are laid out by size and each expects the
same number of copies. One random offset is added to the running sum of expected
copies, and a document is taken once for every whole number its interval
crosses. Since neighbours have similar sizes, the words taken stay close to the
target. In a source with a few long documents, their whole copies miss the target by much. So
several offsets, evenly spread from a random start, and rates around the expected one are tried, and each
source uses those that come near its target with the least change of rate.
Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.llm.numbering import number_rows, salt
from immolens.sources.sinks import written_table
from immolens.sources.storage import work_dir
from immolens.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
SIZE_CLASSES_PER_DOUBLING = 16
OFFSETS = 8
RATES = (1.0, 0.95, 1.05, 0.9, 1.1, 0.8, 1.2, 0.7, 1.3)     # relative to the expected copies
NEAR = 0.005                                                # misses below this share of the target are alike


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source with its size and target in words.

    Sources are ordered by code point, null last, and take the weights in turn.
    With sources ordered by the level at which they reach their limit, the
    common level is the highest value of (words left to share) / (weight left).
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * MAX_REPEATS
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    used = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights))) + 1))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - used) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size",
                F.least(limit.cast("double"), F.col("weight") * F.col("level")).alias("target"))
    )


def sample_copies(sizes: DataFrame, seed: int = 7) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to rows of (doc_id, source, size).

    ``copies`` is 0 to ``MAX_REPEATS``. The same rows and seed give the same
    copies. Documents without words are drawn like any other and add no words;
    a source without words takes none of its documents.
    """
    classed = sizes.withColumns({
        "_class": F.floor(F.log2(F.col("size") + 1) * SIZE_CLASSES_PER_DOUBLING),
        "_bucket": salt(sizes, "doc_id"),
    })
    numbered = number_rows(classed, "source", ["_class", "_bucket"], ["doc_id", "size"], "_rank")
    targets = source_targets(sizes).withColumnRenamed("source", "_source")
    ranked = written_table(
        numbered.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select("doc_id", "source", "size", "source_size", "target", "_rank"),
        work_dir(sizes.sparkSession, "ranked-documents"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1024)) + 0.5) / 1024

    def copies(trial: Column) -> Column:
        each = rate * trial["rate"]
        crossed = F.floor((F.col("_rank") + 1) * each + trial["offset"]) - F.floor(F.col("_rank") * each + trial["offset"])
        return F.least(crossed, F.lit(MAX_REPEATS)).cast("int")

    trials = F.explode(F.array(*[F.struct(F.lit(r).alias("rate"), ((start + i) / OFFSETS).alias("offset")) for r in RATES for i in range(OFFSETS)]))
    miss = F.abs(F.sum("_words") - F.first("target")) / F.greatest(F.first("target"), F.lit(1.0))
    change = F.abs(F.col("_trial.rate") - 1)
    tried = (ranked.withColumn("_trial", trials).withColumn("_words", copies(F.col("_trial")) * F.col("size"))
             .groupBy("source", "_trial").agg(miss.alias("_miss")))
    nearest = tried.groupBy(F.col("source").alias("_source")).agg(
        F.min_by("_trial", F.struct(F.greatest("_miss", F.lit(NEAR)), change, "_miss", "_trial")).alias("_trial"))
    return (
        ranked.join(nearest, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies(F.col("_trial")))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def document_sizes(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size): a document's words; a null text has none."""
    return documents.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mixture(documents: DataFrame, seed: int = 7) -> DataFrame:
    """How often each document is taken. Needs doc_id, source and text.

    Repeated rows are drawn one by one. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    sizes = written_table(document_sizes(documents), work_dir(spark, "document-sizes"))
    return sample_copies(sizes, seed)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of the whole corpus takes from every document."""
    return mixture(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
