"""From raw documents to packed training sequences.

Five stages, each stored before the next one reads it: keep texts in a known
language, keep one document of each near-duplicate group, cut passages that
repeat across the corpus, mix the sources to their target weights, and place the
tokens in sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.llm import language, mixing, packing, simhash, suffixes
from immolens.sources.sinks import written_table
from immolens.sources.storage import work_dir
from immolens.sources.tables import read_table


def set_aside(docs: DataFrame) -> list[Column]:
    """The columns under names of their own, so that what an operator adds can't replace them."""
    return [F.col(f"`{c}`").alias(f"own {c}") for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are null, empty or without letters of any known language's scripts.

    Languages are learned from the documents that name theirs.
    """
    model = language.fit_languages(docs)
    labelled = language.label_languages(docs.select("text", *set_aside(docs)), model)
    return labelled.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") > 0)).select(
        [F.col(f"`own {c}`").alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate group, once.

    Documents are told apart by id and text, so those without an id and
    different texts under one id all count. A null id is kept only if its group has no other.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")).alias("first")
    kept = keyed.select("_key", "doc_id").join(groups, "_key").groupBy("component_id").agg(first).select("first._key")
    return keyed.join(kept, "_key").dropDuplicates(["_key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that repeat anywhere, and drops documents of which only white space is left."""
    others = docs.drop("doc_id", "text")
    new = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    columns = [new.get(c, F.col(f"`own {c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    return suffixes.remove_repeats(docs.select("doc_id", "text", *set_aside(others))).where(F.col("kept_text").rlike(r"\S")).select(columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their targets.

    Documents are told apart by id, source and text. Of rows that share all three, as
    many get one, two or three copies as were drawn.
    """
    keyed = docs.withColumn("own key", F.xxhash64("doc_id", "source", "text"))
    drawn = mixing.mixture(keyed.select(F.col("own key").alias("doc_id"), "source", "text"))
    levels = range(1, mixing.MAX_REPEATS + 1)
    rows_with = drawn.where("copies > 0").groupBy(F.col("doc_id").alias("own key")).agg(
        F.array(*[F.count_if(F.col("copies") >= n) for n in levels]).alias("own rows"))
    alike = Window.partitionBy("own key").orderBy(F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind]))
    copies = F.size(F.filter("own rows", lambda rows: rows >= F.col("own place")))
    placed = keyed.join(rows_with, "own key").withColumn("own place", F.row_number().over(alike)).withColumn("own copies", copies)
    return placed.where("`own copies` > 0").withColumn(
        "own copy", F.explode(F.sequence(F.lit(1), F.col("own copies")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in sequences."""
    return packing.pack(docs, packing.word_tokenizer())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate documents", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The places of all tokens in sequences, from the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, sf_dir), work_dir(spark, name.replace(" ", "-")))
    return docs
