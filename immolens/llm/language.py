"""Language identification with spans for mixed-language text.

Script ranges narrow the languages that a word can have. Every word is scored
for each of them by its letter trigrams, and Viterbi with a penalty for each
switch labels the words, so that a document in two languages gets two spans. The
language with the most letters is the document's.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.words import Words, bounded_sample, fold, in_step, map_texts, split_words
from immolens.sources.tables import read_table

UNKNOWN = "und"
TRAINING_DOCUMENTS = 20_000     # at most so many labelled documents are learned from
SWITCH_PENALTY = 12.0           # in nats
SCRIPT_SHARE = 0.01             # a language uses the scripts of at least this share of its words
GRAMS = 1 << 16

# First code points of Unicode blocks and the script that letters have from there on.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew",
    0x0600: "arabic", 0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "other indic", 0x0E00: "thai",
    0x0E80: "other", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "ethiopic", 0x13A0: "other",
    0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x2C60: "latin", 0x2C80: "other",
    0x3040: "kana", 0x3100: "han", 0x3130: "hangul", 0x3190: "han", 0xA000: "other", 0xA720: "latin",
    0xA800: "other", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "latin", 0xFB1D: "hebrew",
    0xFB50: "arabic", 0xFE00: "other", 0xFE70: "arabic", 0xFF00: "latin", 0xFF66: "kana", 0x10000: "other",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
_STARTS = np.array(list(SCRIPT_STARTS))
_START_SCRIPT = np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()])


def word_scripts(words: Words) -> np.ndarray:
    return _START_SCRIPT[np.searchsorted(_STARTS, words.folded[words.start], "right") - 1]


def trigrams(words: Words) -> np.ndarray:
    """For each code point, the number of the trigram around it; word edges count as a character."""
    z = words.folded
    before, after = np.roll(z, 1), np.roll(z, -1)
    mixed = (before * np.uint32(0x9E3779B1)) ^ (z * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


@dataclass
class LanguageModel:
    languages: list[str]            # most frequent first
    log_probability: np.ndarray     # (language, trigram)
    uses_script: np.ndarray         # (language, script)

    def word_scores(self, words: Words) -> np.ndarray:
        """(word, language): log-probability of the word, -inf for a language that its script rules out."""
        grams = trigrams(words)
        scores = np.column_stack([words.per_word(row[grams]) for row in self.log_probability])
        allowed = self.uses_script.T[word_scripts(words)]
        known = allowed.any(axis=1, keepdims=True)
        return np.where(known, np.where(allowed, scores, -np.inf), 0.0).astype(np.float32)


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, documents being ``lengths`` words long."""
    states = scores.shape[1]
    came_from = np.zeros(scores.shape, np.uint16)
    own = np.arange(states, dtype=np.uint16)
    total = np.zeros((len(lengths), states), np.float32)
    for n, at in in_step(lengths):
        before = total[:n]
        best = before.argmax(axis=1)
        switched = before[np.arange(n), best][:, None] - penalty
        stay = before >= switched
        came_from[at] = np.where(stay, own, best[:, None])
        now = np.where(stay, before, switched) + scores[at]
        total[:n] = now - now.max(axis=1, keepdims=True)
    label = np.zeros(len(scores), np.uint16)
    state = total.argmax(axis=1)
    for n, at in in_step(lengths, backwards=True):
        label[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return label


def identify(model: LanguageModel, texts: list[str]) -> list[pa.Array]:
    """The language, its share of the letters and the spans of each text.

    Letters of scripts that no learned language uses count for none.
    """
    if not model.languages:
        return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts))), pa.array([[]] * len(texts), SPANS)]
    words = split_words(texts).with_letters()
    lengths = np.bincount(words.doc, minlength=len(texts))
    label = best_path(model.word_scores(words), lengths, SWITCH_PENALTY)
    languages = len(model.languages)
    size = words.end - words.start
    known = model.uses_script.any(axis=0)[word_scripts(words)]
    letters = np.bincount(words.doc * languages + label, size * known, len(texts) * languages)
    letters = letters.reshape(len(texts), languages)
    total, best = np.bincount(words.doc, size, len(texts)), letters.argmax(axis=1)
    names = pa.array([*model.languages, UNKNOWN])
    opens = np.ones(len(label), bool)
    opens[1:] = (words.doc[1:] != words.doc[:-1]) | (label[1:] != label[:-1])
    begin = np.flatnonzero(opens)
    last = np.append(begin[1:], len(label))[: len(begin)] - 1
    doc = words.doc[begin]
    spans = pa.StructArray.from_arrays(
        [pa.array(words.start[begin] - words.first[doc], pa.int32()),
         pa.array(words.end[last] - words.first[doc], pa.int32()), names.take(pa.array(label[begin]))],
        names=["start", "end", "lang"])
    offsets = np.searchsorted(doc, np.arange(len(texts) + 1))
    return [
        names.take(pa.array(np.where(total > 0, best, languages))),
        pa.array(letters.max(axis=1, initial=0) / np.maximum(total, 1)),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
    ]


def fit_languages(labelled: DataFrame, key: str = "doc_id", documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learns from rows with text and lang; rows without either are passed over.

    Of more than ``documents`` rows a sample is read. What reaches the driver is
    one count per language and trigram or script. If no row is labelled, the
    model knows no language.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = bounded_sample(labelled, documents, key).select("lang", "text")

    def count(batches):
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            for i, name in enumerate(names.dictionary.to_pylist()):
                rows = batch.filter(pa.array(names.indices.to_numpy() == i))
                words = split_words(rows.column("text").to_pylist())
                grams = np.bincount(trigrams(words)[words.folded > 0], minlength=GRAMS)
                counts = np.concatenate([grams, np.bincount(word_scripts(words), minlength=len(SCRIPTS)), [len(rows)]])
                item = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(item), pa.string()), pa.array(item, pa.int32()), pa.array(counts[item], pa.int64())],
                    names=["lang", "item", "n"])

    counted = (sample.mapInArrow(count, "lang string, item int, n long")
               .groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas())
    if counted.empty:
        return LanguageModel([], np.zeros((0, GRAMS), np.float32), np.zeros((0, len(SCRIPTS)), bool))
    table = counted.pivot(index="lang", columns="item", values="n").reindex(
        columns=range(GRAMS + len(SCRIPTS) + 1)).fillna(0)
    table = table.sort_values([GRAMS + len(SCRIPTS), "lang"], ascending=[False, True])
    counts = table.to_numpy()
    grams, scripts = counts[:, :GRAMS] + 0.1, counts[:, GRAMS:-1]
    share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(list(table.index), np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
                         share >= SCRIPT_SHARE)


def label_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Replaces ``text`` by lang_pred, score (the language's share of the letters) and spans.

    Spans are (start, end, lang) in characters. A text that is null, empty or
    without letters is ``und`` with score 0 and no spans. A text in scripts that no
    learned language uses has score 0 too.
    """
    return map_texts(documents.drop("lang_pred", "score", "spans"),
                     "lang_pred string; score double; spans array<struct<start:int,end:int,lang:string>>",
                     lambda texts: identify(model, texts))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = fit_languages(documents.where(~held_out))
    found = label_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "spans")
