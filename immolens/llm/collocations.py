"""Phrases whose words belong together: the best collocations of each language.

A phrase scores how much more often its parts meet than their own counts
suggest. The weakest cut counts, and no cut scores more than the language's words
divided by the count of either part. So the count of a phrase's first or last word
alone bounds the score of everything that begins or ends with it. Phrases grow word by word,
those with the rarest ends (the highest bounds) first, and only while they stay frequent. The
frontier moves on to more common words until none beyond it can reach or tie with
a language's last place.

Texts are read once and kept as word numbers, which every later pass scans. Which
words and phrases are still of interest is told to all tasks in bit tables of a fixed
size: a bit set by chance costs some counting, never a result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.llm.words import in_chunks
from immolens.sources.sinks import written_table
from immolens.sources.storage import work_dir
from immolens.sources.tables import read_table

LEAST_COUNT = 100
LONGEST = 5                 # words in a phrase
PLACES = 2_000              # phrases kept per language
NO_LANGUAGE = "und"
FIRST_OCCURRENCES = 10_000_000      # occurrences of the rarest frequent words in the first frontier
GROWTH = 32                         # by which each further frontier has more
TABLE_BITS = 26                     # 8 MB per table

CAPITALS = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACE, STOP = b" \t", b".,;:!?\n\x0b\x0c\r"
KIND = np.array([2 if b in STOP else 1 if b in SPACE else 0 for b in range(256)], np.uint8)
_BYTE_VALUES = np.random.default_rng(29).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0xD1342543DE82EF95


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


# Words


def number_words(texts: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """Texts as word numbers with 0 between pieces; and the different words with their numbers and counts."""
    data = "\n".join(texts).encode("utf-8", "surrogatepass").translate(CAPITALS)
    codes = np.frombuffer(data, np.uint8)
    kind = KIND[codes]
    edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, np.uint64), [], np.zeros(0, np.uint64), np.zeros(0, np.int64)
    power = np.cumprod(np.full(len(codes), _BASE, np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[codes] * power)])
    inverse = np.cumprod(np.full(len(codes), pow(_BASE, -1, 1 << 64), np.uint64))
    words = np.maximum(mixed((total[end] - total[start]) * inverse[start]), np.uint64(1))
    piece = np.cumsum(kind == 2)[start]
    opens = np.flatnonzero(np.diff(piece)) + 1
    numbers, first, counts = np.unique(words, return_index=True, return_counts=True)
    spelled = [data[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
    return np.insert(words, opens, 0), spelled, numbers, counts


def read_words(documents: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Stores the texts as word numbers: (lang, words), and (lang, phrase, word, n) with the words each part of them has."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[str | None]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                by_lang.setdefault(NO_LANGUAGE if lang is None else lang, []).append(text)
            for lang, texts in by_lang.items():
                for _, chunk in in_chunks(texts):
                    words, spelled, numbers, counts = number_words(chunk)
                    rows = len(spelled)
                    nothing = pa.nulls(rows, pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * (rows + 1)), pa.concat_arrays([pa.array([words.tobytes()], pa.binary()), nothing]),
                         pa.concat_arrays([pa.nulls(1, pa.binary()), binary_rows(numbers.reshape(-1, 1))]),
                         pa.array([None, *spelled], pa.binary()), pa.array([0, *counts.tolist()], pa.int64())],
                        names=["lang", "words", "phrase", "word", "n"])

    texts = documents.select(F.col("lang").cast("string").alias("lang"), "text")
    stored = written_table(texts.mapInArrow(read, "lang string, words binary, phrase binary, word binary, n long"), path)
    return stored.where("words is not null").select("lang", "words"), stored.where("phrase is not null").drop("words")


def binary_rows(numbers: np.ndarray) -> pa.Array:
    """One binary value for each row of 64-bit numbers."""
    rows, width = numbers.shape
    offsets = np.arange(rows + 1, dtype=np.int32) * np.int32(8 * width)
    data = np.ascontiguousarray(numbers)
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


# Tables of bits


def language_seed(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(lang.encode("utf-8", "surrogatepass")[:7], "little"))


def phrase_keys(lang: str, words: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For 1, 2, ... ``length`` words, a key of the phrase of that length from each position on."""
    keys = mixed(words ^ mixed(np.array([language_seed(lang)]))[0])
    yield keys
    for n in range(1, length):
        keys = mixed(keys[:-1] * np.uint64(3) + words[n:])
        yield keys


def bit_table(phrases: DataFrame) -> np.ndarray:
    """A table with the bits of (lang, phrase) rows set.

    Tasks set bits in parts of the table; the driver gets each 64 bits at most once, so never more than the table.
    """

    def bits(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.zeros(batch.num_rows, np.uint64)
            langs, phrases = batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()
            for (lang, size), rows in _rows_alike(langs, phrases).items():
                words = np.frombuffer(b"".join(phrases[i] for i in rows), np.uint64).reshape(-1, size // 8)
                key = mixed(words[:, 0] ^ mixed(np.array([language_seed(lang)]))[0])
                for n in range(1, size // 8):
                    key = mixed(key * np.uint64(3) + words[:, n])
                keys[rows] = key
            place = keys >> np.uint64(64 - TABLE_BITS)
            yield pa.RecordBatch.from_arrays(
                [pa.array((place >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (place & np.uint64(63))).view(np.int64))],
                names=["at", "bits"])

    found = (phrases.select("lang", "phrase").mapInArrow(bits, "at long, bits long")
             .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _rows_alike(langs: list[str], phrases: list[bytes]) -> dict[tuple[str, int], list[int]]:
    found: dict[tuple[str, int], list[int]] = {}
    for i, (lang, phrase) in enumerate(zip(langs, phrases)):
        found.setdefault((lang, len(phrase)), []).append(i)
    return found


def is_set(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(65 - (64 * len(table)).bit_length())
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0


# Growing


def grow(texts: DataFrame, frequent: np.ndarray, frontier: np.ndarray, shorter: np.ndarray, length: int) -> DataFrame:
    """Counts the phrases of ``length`` words that begin or end with a word of the frontier: (lang, phrase, n).

    All their words are frequent, and so is the rest of the phrase without its
    other end, which was counted a step ago because it has the same frontier word.
    """
    spark = texts.sparkSession
    told = spark.sparkContext.broadcast((frequent, frontier, shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, frontier, shorter = told.value
        for batch in batches:
            for lang, data in zip(batch.column("lang").to_pylist(), batch.column("words")):
                words = np.frombuffer(data.as_buffer(), np.uint64)
                if len(words) < length:
                    continue
                *_, before, keys = phrase_keys(lang, words, length)
                single = next(phrase_keys(lang, words, 1))
                usable = np.concatenate([[0], np.cumsum((words == 0) | ~is_set(frequent, single))])
                at = np.flatnonzero(usable[length:] == usable[:-length])
                ends = is_set(frontier, single)
                first, last = ends[at], ends[at + length - 1]
                if length > 2:
                    known = is_set(shorter, before)
                    first, last, both = first & known[at], last & known[at + 1], first & last
                    at = at[np.where(both, first & last, first | last)]
                else:
                    at = at[first | last]
                _, once, counts = np.unique(keys[at], return_index=True, return_counts=True)
                phrases = words[at[once][:, None] + np.arange(length)]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(once), pa.string()), binary_rows(phrases), pa.array(counts)],
                                                 names=["lang", "phrase", "n"])

    return (texts.mapInArrow(count, "lang string, phrase binary, n long").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def frontiers(words: DataFrame, occurrences: int) -> DataFrame:
    """(lang, limit): the count up to which a language's words are on the frontier.

    The rarest words are, as many as occur ``occurrences`` times together.
    """
    step = F.floor(F.log2("n") * 8)
    steps = words.groupBy("lang", step.alias("_step")).agg(F.sum("n").alias("_sum"), F.max("n").alias("_most"))
    before = Window.partitionBy("lang").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    return (steps.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
            .where(F.col("_before") < occurrences).groupBy("lang").agg(F.max("_most").alias("limit")))


def score_phrases(counted: DataFrame, languages: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases with both ends on the frontier that no longer phrase replaces.

    All that such a phrase begins or ends with was counted, and so was each phrase
    with one word more. ``languages`` has n, limit and lang.
    """
    size = F.length("phrase") / 8
    parts = counted.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    cuts = (
        counted.where(size > 1).withColumn("k", F.explode(F.sequence(F.lit(1), (size - 1).cast("int"))))
        .withColumn("left", F.expr("substring(phrase, 1, 8 * k)")).withColumn("right", F.expr("substring(phrase, 8 * k + 1)"))
        .join(parts.select("lang", F.col("part").alias("left"), F.col("part_n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("part").alias("right"), F.col("part_n").alias("r")), ["lang", "right"])
        .join(languages.withColumnRenamed("n", "total"), "lang")
    )
    wide = "cast({} as decimal(18, 0))"
    score = F.expr(f"(1000 * {wide.format('n')} * {wide.format('total')}) div ({wide.format('l')} * {wide.format('r')})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    on_frontier = (F.max(F.when(F.col("k") == 1, F.col("l"))) <= F.col("limit")) & (F.max(F.when(F.col("k") == size - 1, F.col("r"))) <= F.col("limit"))
    scored = cuts.groupBy("lang", "phrase", "n", "total", "limit").agg(weakest, on_frontier.alias("settled")).where("settled")
    longer = counted.where(size > 2).select("lang", "n", F.explode(F.array(
        F.expr("substring(phrase, 1, length(phrase) - 8)"), F.expr("substring(phrase, 9)"))).alias("phrase"))
    return scored.join(longer, ["lang", "phrase", "n"], "left_anti").select(
        "lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def best_phrases(documents: DataFrame, places: int = PLACES) -> DataFrame:
    """The best phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    Needs lang (null counts as ``und``) and text. Words are what white space and
    punctuation leave, with A-Z in lower case. ``a`` counts the phrase, ``l`` and
    ``r`` the parts at its weakest cut and ``n`` all words of the language. A
    phrase that only occurs inside one longer phrase is left out. Ties go to the more frequent
    phrase, then by bytes. Null and empty texts have no words, repeated rows count each time,
    and languages without frequent phrases have no rows.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "collocations")
    texts, vocabulary = read_words(documents, os.path.join(folder, "words"))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    counted = vocabulary.groupBy("lang", "phrase", "word").agg(F.sum("n").alias("n"))
    words = written_table(counted.where(F.col("n") >= LEAST_COUNT), os.path.join(folder, "frequent-words"))
    open_ = written_table(totals.join(words.select("lang").distinct(), "lang"), os.path.join(folder, "languages"))
    frequent = bit_table(words)
    settled: list[DataFrame] = []
    occurrences, turn = FIRST_OCCURRENCES, 0
    while not open_.isEmpty():
        def store(df: DataFrame, name: str) -> DataFrame:
            return written_table(df, os.path.join(folder, f"frontier-{turn}", name))

        here = words.join(open_.select("lang"), "lang", "left_semi")
        limits = store(open_.join(frontiers(here, occurrences), "lang"), "limits")
        on_frontier = here.join(limits.drop("n"), "lang").where(F.col("n") <= F.col("limit"))
        frontier = shorter = bit_table(on_frontier)
        counted = here.select("lang", "phrase", "n")
        for length in range(2, LONGEST + 1):
            grown = store(grow(texts, frequent, frontier, shorter, length), f"phrases-{length}")
            if grown.isEmpty():
                break
            counted = counted.unionByName(grown)
            shorter = bit_table(grown) if length < LONGEST else shorter
        scored = store(score_phrases(counted, limits), "scored")
        by_score = Window.partitionBy("lang").orderBy(F.desc("score"))
        last = (scored.select("lang", "score", F.row_number().over(by_score).alias("place")).where(F.col("place") <= places)
                .groupBy("lang").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("last")))
        most = here.groupBy("lang").agg(F.max("n").alias("most"))
        # beyond the frontier, an end occurs more than ``limit`` times
        bound = F.expr("(1000 * cast(n as decimal(18, 0))) div (limit + 1)")
        done = (F.col("most") <= F.col("limit")) | ((F.col("found") == places) & (F.col("last") > bound))
        state = store(limits.join(most, "lang").join(last, "lang", "left").select(
            "lang", "n", F.coalesce(F.col("last"), F.lit(0)).alias("last"), F.coalesce(done, F.lit(False)).alias("done")), "languages")
        settled.append(scored.join(state.where("done").select("lang", "last"), "lang").where("score >= last").drop("last"))
        open_ = state.where("not done").select("lang", "n")
        occurrences, turn = occurrences * GROWTH, turn + 1
    schema = "lang string, phrase binary, a long, l long, r long, n long, score long"
    found = spark.createDataFrame([], schema)
    for part in settled:
        found = found.unionByName(part)
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spell(found, words).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= places)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def spell(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Puts the words back in place of their numbers."""
    others = [c for c in phrases.columns if c != "phrase"]
    each = phrases.withColumn("_at", F.explode(F.expr("sequence(0, cast(length(phrase) / 8 as int) - 1)"))).withColumn(
        "_word", F.expr("substring(phrase, 8 * _at + 1, 8)"))
    spelled = each.join(words.select("lang", F.col("phrase").alias("_word"), "word"), ["lang", "_word"])
    in_order = F.array_sort(F.collect_list(F.struct("_at", F.col("word").cast("string").alias("word"))))
    return spelled.groupBy("phrase", *others).agg(in_order.alias("_words")).select(
        *others, F.array_join("_words.word", " ").alias("phrase"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language in the documents."""
    return best_phrases(read_table(spark, tables_dir, "documents"))
