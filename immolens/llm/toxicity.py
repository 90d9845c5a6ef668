"""Toxic spans and toxicity scores of texts.

A linear-chain conditional random field tags each word as toxic or clean. It is
learned from words labelled through their documents: a word counts as toxic if
it, or how it begins, is far more common in toxic documents than in clean ones.
Forward-backward gives every word its probability; runs of likely words are the
offending spans, and the expected number of toxic words decides on the document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.words import Words, bounded_sample, fold, in_chunks, in_step, labelled_sample, map_texts, split_words
from immolens.sources.tables import read_table

VOCABULARY_DOCUMENTS = 20_000   # at most so many labelled documents are searched for telling words
TAGGED_DOCUMENTS = 600          # about so many documents of each class train the tagger
THRESHOLD = 0.5
PREFIXES = (3, 4, 5, 6, 7, 8)   # letters from a word's beginning that are features of their own
LEAST_DOCUMENTS = 3             # toxic ones that must have a telling feature, however many there are
LEAST_EVIDENCE = 8.0            # a feature without meaning gets so far with a chance of exp(-8) at most
LEAST_LIFT = 6.0                # how many times more common it is in toxic documents
MOST_FEATURES = 16_384
PASSES, RATE, DECAY = 80, 0.3, 1e-3

_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_features(words: Words) -> np.ndarray:
    """(word, feature): numbers of the word's prefixes and of the whole word; 0 where it is too short."""
    length = words.end - words.start
    out = np.zeros((len(length), len(PREFIXES) + 1), np.uint64)
    running = np.zeros(len(length), np.uint64)
    at = np.arange(len(length))
    for k in range(1, int(length.max(initial=0)) + 1):
        at = at[length[at] >= k]
        running[at] = (running[at] + words.folded[words.start[at] + k - 1]) * _STEP
        running[at] ^= running[at] >> np.uint64(29)
        if k in PREFIXES:
            out[at, PREFIXES.index(k)] = running[at]
    out[:, -1] = running * _STEP + np.uint64(1)
    return out


@dataclass
class ToxicityModel:
    features: np.ndarray        # numbers of the telling features, sorted
    weights: np.ndarray         # of the features; the last is that of a word without any
    moves: np.ndarray           # (from, to) transition weights between clean, 0, and toxic, 1
    document: np.ndarray        # weights of document_evidence()

    def positions(self, words: Words) -> np.ndarray:
        """(word, feature): where the word's features are in ``features``, len(features) if they are not."""
        found = word_features(words)
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        return np.where(self.features[at] == found, at, len(self.features)).astype(np.int16)

    def odds(self, positions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of toxic against clean for each word: from itself, from the words up to it, from those after it."""
        feature_weights = np.append(self.weights[:-1], 0.0)
        own = np.exp(np.clip(feature_weights[positions].sum(axis=1) + self.weights[-1], -30, 30))
        move = np.exp(self.moves)
        before, after = own.copy(), np.ones(len(own))
        last = np.zeros(len(lengths))
        for n, at in in_step(lengths):
            last[:n] = before[at] = own[at] * (move[0, 1] + last[:n] * move[1, 1]) / (move[0, 0] + last[:n] * move[1, 0])
        waiting = np.ones(len(lengths))
        for n, at in in_step(lengths, backwards=True):
            after[at] = waiting[:n]
            coming = own[at] * waiting[:n]
            waiting[:n] = (move[1, 0] + move[1, 1] * coming) / (move[0, 0] + move[0, 1] * coming)
        return own, before, after

    def probabilities(self, words: Words) -> np.ndarray:
        """Forward-backward marginal of each word; chains are lines."""
        _, before, after = self.odds(self.positions(words), line_lengths(words))
        return before * after / (1 + before * after)


def line_lengths(words: Words) -> np.ndarray:
    """The number of words in each line that has any."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    line = np.searchsorted(np.flatnonzero(words.codes == ord("\n")), words.start)
    return np.diff(np.append(np.flatnonzero(np.diff(line, prepend=-1)), len(line)))


def document_evidence(words: Words, probability: np.ndarray, documents: int) -> np.ndarray:
    """(document, figure): expected toxic words, likeliest word, toxic share, and a constant."""
    expected = np.bincount(words.doc, probability, documents)
    likeliest = np.zeros(documents)
    np.maximum.at(likeliest, words.doc, probability)
    total = np.maximum(np.bincount(words.doc, minlength=documents), 1)
    return np.column_stack([np.log1p(expected), likeliest, np.log1p(100 * expected / total), np.ones(documents)])


def telling_features(labelled: DataFrame) -> np.ndarray:
    """Features far more common in toxic documents, from rows of (text, toxic).

    Documents are counted, not words, and equal texts once. A feature counts if
    chance hardly explains its toxic documents (Chernoff's bound on the binomial
    tail), so insults of a rare language or kind are found as well. At most
    ``MOST_FEATURES`` numbers reach the driver.
    """
    labelled = labelled.dropDuplicates(["text"])

    def count(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for begin, texts in in_chunks(batch.column("text").to_pylist()):
                words = split_words(texts)
                found = word_features(words)
                document = np.repeat(words.doc.astype(np.uint64), found.shape[1])
                once = np.unique((found.ravel() ^ document) * _STEP + document, return_index=True)[1]     # per document
                once = once[found.ravel()[once] > 0]
                feature, place = np.unique(found.ravel()[once], return_inverse=True)
                bad = np.bincount(place, toxic[begin + document[once].astype(int)], len(feature)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(feature.view(np.int64)), pa.array(bad), pa.array(np.bincount(place, minlength=len(feature)) - bad)],
                    names=["feature", "bad", "good"])

    totals = labelled.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    lift = (F.col("bad") + 0.5) / (F.col("good") + 0.5) * (totals.good + 1) / (totals.bad + 1)
    share = (totals.bad + 1) / (totals.bad + totals.good + 2)
    both = F.ln(F.col("bad") + F.col("good"))
    evidence = (F.col("bad") * (F.ln("bad") - both - math.log(share))
                + F.col("good") * (F.ln(F.greatest("good", F.lit(1))) - both - math.log(1 - share)))
    chosen = (
        labelled.mapInArrow(count, "feature long, bad long, good long")
        .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .where((F.col("bad") >= LEAST_DOCUMENTS) & (lift >= LEAST_LIFT) & (evidence >= LEAST_EVIDENCE))
        .orderBy(F.col("bad").desc(), "good", "feature").limit(MOST_FEATURES).collect())
    return np.sort(np.array([r.feature for r in chosen], np.int64).view(np.uint64))


def fit_tagger(features: np.ndarray, texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Maximises the likelihood of the word labels by gradient steps."""
    model = ToxicityModel(features, np.append(np.zeros(len(features)), -2.0), np.zeros((2, 2)), np.zeros(4))
    words = split_words(texts)
    positions, lengths = model.positions(words), line_lengths(words)
    label = (positions < len(features)).any(axis=1) & (toxic[words.doc] == 1)
    inner = np.ones(len(label), bool)
    inner[np.cumsum(lengths)[:-1]] = False
    nxt = np.flatnonzero(inner[1:]) + 1     # words with a word before them in the line
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[nxt - 1].astype(int), label[nxt].astype(int)), 1)
    squares = [np.full(len(features) + 1, 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(PASSES):
        own, before, after = model.odds(positions, lengths)
        marginal = before * after / (1 + before * after)
        miss = label - marginal
        up = np.bincount(positions.ravel(), np.repeat(miss, positions.shape[1]), len(features) + 1)
        up[-1] = miss.sum()
        move = np.exp(model.moves)
        left = np.stack([np.ones(len(nxt)), before[nxt - 1]])
        right = np.stack([np.ones(len(nxt)), own[nxt] * after[nxt]])
        joint = left[:, None] * move[:, :, None] * right[None]
        expected = (joint / joint.sum(axis=(0, 1))).sum(axis=2)
        for i, (weights, gradient) in enumerate(((model.weights, up), (model.moves, seen - expected))):
            gradient = gradient - DECAY * len(label) * 1e-2 * weights
            squares[i] += gradient**2
            weights += RATE * gradient / np.sqrt(squares[i])
    return model


def fit_documents(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression of the document label on its evidence, by Newton's method."""
    beta = np.zeros(evidence.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(evidence @ beta, -30, 30)))
        slope = evidence.T @ (weight * (toxic - p)) - 1e-2 * beta
        bend = (evidence * (weight * p * (1 - p))[:, None]).T @ evidence + 1e-2 * np.eye(len(beta))
        beta = beta + np.linalg.solve(bend, slope)
    return beta


def fit_toxicity(labelled: DataFrame, key: str = "doc_id") -> ToxicityModel:
    """Learns from rows of (key, text, toxic); rows with a null are passed over.

    Reads about ``VOCABULARY_DOCUMENTS`` documents at most for the telling words and
    ``TAGGED_DOCUMENTS`` of each class for the tagger. If a class is missing,
    no text is toxic.
    """
    labelled = labelled.select(key, "text", "toxic").dropna()
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.array([1], np.uint64), np.array([0.0, -30.0]), np.zeros((2, 2)), np.array([0.0, 0, 0, -30]))
    features = telling_features(bounded_sample(labelled, VOCABULARY_DOCUMENTS, key, "vocabulary").select("text", "toxic"))
    if not len(features):
        features = np.array([1], np.uint64)     # no telling word: every document gets the base rate
    rows = [r for c in (0, 1) for r in
            bounded_sample(labelled.where(F.col("toxic") == c), TAGGED_DOCUMENTS, key, "tagger").collect()]
    texts, toxic = [r.text for r in rows], np.array([r.toxic for r in rows])
    model = fit_tagger(features, texts, toxic)
    words = split_words(texts)
    weight = np.array([sizes[c] / max((toxic == c).sum(), 1) for c in (0, 1)])[toxic]
    model.document = fit_documents(document_evidence(words, model.probabilities(words), len(texts)), toxic, weight)
    return model


def tag(model: ToxicityModel, texts: list[str]) -> list[pa.Array]:
    """The score and the toxic spans of each text."""
    words = split_words(texts)
    probability = model.probabilities(words)
    score = 1 / (1 + np.exp(-np.clip(document_evidence(words, probability, len(texts)) @ model.document, -30, 30)))
    at = np.flatnonzero(probability >= 0.5)
    opens = np.ones(len(at), bool)
    opens[1:] = (np.diff(at) > 1) | (np.diff(words.doc[at]) > 0)
    begin, last = at[opens], at[np.append(opens[1:], True)[: len(at)]]
    doc = words.doc[begin]
    spans = pa.StructArray.from_arrays(
        [pa.array(words.start[begin] - words.first[doc], pa.int32()), pa.array(words.end[last] - words.first[doc], pa.int32())],
        names=["start", "end"])
    return [pa.array(score), pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32()), spans)]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replaces ``text`` by ``score``, 0 to 1, and ``toxic_spans``, (start, end) in characters.

    A null or empty text has no spans and the score of a text without toxic words.
    """
    return map_texts(documents.drop("score", "toxic_spans"), "score double; toxic_spans array<struct<start:int,end:int>>",
                     lambda texts: tag(model, texts))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four of five folds of the labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = fit_toxicity(labelled_sample(documents, labels, VOCABULARY_DOCUMENTS))
    return score_toxicity(documents.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "toxic_spans")
