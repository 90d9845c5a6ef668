"""Text quality from trusted examples and unlabelled web text.

Positive-unlabelled learning: a small network over text statistics minimises
the non-negative unbiased risk. Trusted documents stand for the good class,
unlabelled text for the mixture, and what the good class contributes to the
mixture, by its estimated share, is taken off again. The risk left for the bad
class is kept from going below zero, which would be fitting to noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.words import bounded_sample, fold, labelled_sample, map_texts, split_words
from immolens.sources.tables import read_table

TRAINING_DOCUMENTS = 20_000     # at most so many trusted and so many unlabelled documents are learned from
THRESHOLD = 0.7
HIDDEN, STEPS, BATCH, RATE, DECAY = 24, 2_500, 1_024, 0.01, 1e-4

_CLASSES = 128      # ASCII characters; small letters count as "a", capitals as "A", digits as "0", all others as 1


def _character_classes() -> np.ndarray:
    table = np.arange(_CLASSES)
    table[ord("a"):ord("z") + 1] = ord("a")
    table[ord("A"):ord("Z") + 1] = ord("A")
    table[ord("0"):ord("9") + 1] = ord("0")
    return table


CHARACTER_CLASS = _character_classes()


def text_statistics(texts: list[str]) -> np.ndarray:
    """One row per text: how often each kind of character and word pattern occurs."""
    words = split_words(texts)
    n = len(texts)
    kind = CHARACTER_CLASS[np.where(words.codes < _CLASSES, words.codes, 1)]
    doc = np.repeat(np.arange(n), np.diff(np.append(words.first, len(words.codes))))
    counts = np.bincount(doc * _CLASSES + kind, minlength=n * _CLASSES).reshape(n, _CLASSES).astype(float)
    counts[:, ord("\n")] -= 1       # the line end that separates texts
    size = counts.sum(axis=1)
    length = words.end - words.start
    again = np.zeros(len(length), bool)
    again[1:] = (words.doc[1:] == words.doc[:-1]) & (length[1:] == length[:-1]) & (
        words.folded[words.start[1:]] == words.folded[words.start[:-1]]) & (
        words.folded[words.end[1:] - 1] == words.folded[words.end[:-1] - 1])
    total = np.bincount(words.doc, minlength=n)
    per_word = np.maximum(total, 1)
    return np.column_stack([
        np.log1p(100 * counts / np.maximum(size, 1)[:, None]),
        np.bincount(words.doc, again, n) / per_word,
        np.bincount(words.doc, length, n) / per_word,
        np.log1p(total), np.log1p(size),
    ]).astype(np.float32)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def margin(self, statistics: np.ndarray) -> np.ndarray:
        into, bias, out, shift = self.layers
        return np.maximum((statistics - self.mean) / self.scale @ into + bias, 0) @ out + shift

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(text_statistics(texts)), -30, 30).astype(float)))


def fit_network(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 5) -> QualityModel:
    """Minimises the non-negative risk of logistic loss with Adam.

    With positives P, unlabelled U and prior p, the risk is
    p E_P[loss(+)] + max(0, E_U[loss(-)] - p E_P[loss(-)]). Where the second
    part is negative, its gradient is followed upwards.
    """
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.05
    model = QualityModel(mean, scale, [
        rng.normal(0, 1 / np.sqrt(len(mean)), (len(mean), HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(())])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.layers]
    data = (np.concatenate([trusted, unlabelled]) - mean) / scale
    for step in range(1, STEPS + 1):
        rows = np.concatenate([rng.integers(0, len(trusted), BATCH), len(trusted) + rng.integers(0, len(unlabelled), BATCH)])
        x, is_trusted = data[rows], np.arange(2 * BATCH) < BATCH
        into, bias, out, shift = model.layers
        hidden = np.maximum(x @ into + bias, 0)
        margin = np.clip(hidden @ out + shift, -30, 30)
        good = 1 / (1 + np.exp(-margin))
        loss_bad = np.logaddexp(0, margin)
        bad_risk = loss_bad[~is_trusted].mean() - prior * loss_bad[is_trusted].mean()
        pull_bad = np.where(is_trusted, -prior, 1.0) * good / BATCH
        slope = pull_bad * (1 if bad_risk >= 0 else -1)
        if bad_risk >= 0:
            slope = slope + np.where(is_trusted, prior, 0.0) * (good - 1) / BATCH
        back = np.outer(slope, out) * (hidden > 0)
        gradients = [x.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum()]
        rate = RATE * (1 - step / (STEPS + 1))
        for i, g in enumerate(gradients):
            g = g + DECAY * model.layers[i]
            m, v = moments[i]
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            moments[i] = (m, v)
            model.layers[i] = model.layers[i] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def statistics_of(documents: DataFrame) -> np.ndarray:
    """The statistics of every row's text, on the driver; for bounded samples."""
    rows = map_texts(documents.select("text"), "statistics array<float>",
                     lambda texts: [pa.array(list(text_statistics(texts)), pa.list_(pa.float32()))])
    return np.array([r.statistics for r in rows.toLocalIterator()], dtype=np.float32)


def fit_quality(trusted: DataFrame, unlabelled: DataFrame, prior: float, key: str = "doc_id",
                documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learns from trusted and unlabelled texts; ``prior`` is the share of good texts among the unlabelled.

    Of more than ``documents`` rows of either kind, a sample is read. If either
    is empty, every text gets the score 0.5.
    """
    positives, mixed = (statistics_of(bounded_sample(x, documents, key)) for x in (trusted, unlabelled))
    if not len(positives) or not len(mixed):
        width = text_statistics([""]).shape[1]
        return QualityModel(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(())])
    return fit_network(positives, mixed, prior)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Replaces ``text`` by ``score``, 0 to 1, higher for better text. A null text counts as empty."""
    return map_texts(documents.drop("score"), "score double", lambda texts: [pa.array(model.score(texts))])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from three of four folds of the labels.

    The class prior is estimated by the share of good documents among the labels learned from.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 4) == 2
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "quality")
    prior = labels.agg(F.avg("quality")).first()[0]
    trusted = labelled_sample(documents, labels.where("quality = 1"), TRAINING_DOCUMENTS)
    model = fit_quality(trusted, documents.where(~held_out), prior)
    return score_quality(documents.withColumn("held_out", held_out), model).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
