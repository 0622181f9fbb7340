"""Text quality by a support vector machine on n-gram indicators scaled by naive Bayes log-count ratios."""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.workers import ship_with_tasks
from reviewscope.llm.linear_text import BITS, examples, fit_weights, grams, held_out, labelled_sample, score_texts
from reviewscope.llm.words import U, WordReader, Words

KEEP_SCORE = 0.3


@dataclass(frozen=True)
class QualitySettings:
    """``sample`` bounds the labelled documents that the model is fitted on."""

    sample: int = 12_000
    smoothing: float = 1.0
    cost: float = 0.1
    passes: int = 10


def shape_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Runs of one to three word shapes.

    A shape says how a token is written, not what it says: its capitals, digits and symbols, its length in four
    steps, its last character if that is a symbol, and whether it repeats the token before it.
    """
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    data = words.data
    letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    kinds = [(data >= ord("A")) & (data <= ord("Z")), letter & (data >= ord("a")) | (data >= 0x80),
             (data >= ord("0")) & (data <= ord("9")), (data < 0x80) & ~letter & ~((data >= 0x30) & (data <= 0x39))]
    shape = np.zeros(len(words.starts), U)
    for kind in kinds:
        total = np.append(0, np.cumsum(kind))
        shape = shape * U(3) + np.minimum(total[words.ends] - total[words.starts], 2).astype(U)
    length = words.ends - words.starts
    last = data[words.ends - 1] if len(words.ends) else data[:0]
    symbol = np.where(kinds[3][words.ends - 1] if len(last) else False, last, 0).astype(U)
    again = np.zeros(len(shape), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    shape = ((shape * U(4) + np.digitize(length, [4, 12, 25]).astype(U)) * U(128) + symbol) * U(2) + again.astype(U)
    parts = [grams(shape, text, tuple(range(k)), k) for k in (1, 2, 3)]
    return tuple(np.concatenate(x) for x in zip(*parts))


def fit_nbsvm(batches: Iterable[pa.RecordBatch], s: QualitySettings) -> tuple[np.ndarray, float]:
    """Linear hinge-loss model by dual coordinate descent, its margins turned into log-odds."""
    features, labels = examples(batches, WordReader(), shape_features)
    y = np.where(np.array(labels, int) > 0, 1.0, -1.0)
    if not len(y) or (y == y[0]).all():
        return np.zeros(1 << BITS), (0.0 if not len(y) else 3.0 * y[0])
    counts = [np.full(1 << BITS, s.smoothing) for _ in range(2)]
    for own, sign in zip(features, y):
        counts[int(sign > 0)][own] += 1
    ratio = np.log(counts[1] / (counts[1].sum())) - np.log(counts[0] / counts[0].sum())
    seen = counts[0] + counts[1] > 2 * s.smoothing
    ratio[~seen] = 0
    values = [ratio[own] for own in features]
    norms = np.array([v @ v + 1 for v in values])
    w, bias, alpha = np.zeros(1 << BITS), 0.0, np.zeros(len(y))
    rng = np.random.default_rng(3)
    for _ in range(s.passes):
        for i in rng.permutation(len(y)):
            margin = y[i] * (w[features[i]] @ values[i] + bias)
            now = min(max(alpha[i] + (1 - margin) / norms[i], 0.0), s.cost)
            if now != alpha[i]:
                w[features[i]] += (now - alpha[i]) * y[i] * values[i]
                bias += (now - alpha[i]) * y[i]
                alpha[i] = now
    margins = np.array([w[own] @ v + bias for own, v in zip(features, values)])
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -35, 35)))
        error, weight = p - (y > 0), p * (1 - p) + 1e-9
        hessian = np.array([[weight @ margins ** 2, weight @ margins], [weight @ margins, weight.sum()]])
        hessian += np.eye(2) * 1e-3 * len(y)
        step = np.linalg.solve(hessian, [error @ margins + 1e-3 * (slope - 1), error.sum()])
        slope, shift = slope - step[0], shift - step[1]
    return w * ratio * slope, float(bias * slope + shift)


def _scored(docs: DataFrame, labels: DataFrame, s: QualitySettings, keep: list[str]) -> DataFrame:
    model = fit_weights(labelled_sample(docs, labels, "quality", s.sample), lambda batches: fit_nbsvm(batches, s))
    return score_texts(docs, model, shape_features, True, keep)


def quality_scores(docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> DataFrame:
    """Probability that each whole text is of good quality.

    ``labels`` (doc_id, quality 0/1) are learned from outside the held-out fifth of ids. Returns ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` (score of 0.3 or more). A NULL or empty text gets the score of no
    features. Without labelled documents every score is 0.5.
    """
    return _scored(docs, labels, settings, ["doc_id"]) \
        .select("doc_id", held_out().alias("held_out"), F.col("_score").alias("score"),
                (F.col("_score") >= KEEP_SCORE).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``KEEP_SCORE``."""
    return _scored(docs, labels, settings, docs.columns).where(F.col("_score") >= KEEP_SCORE).drop("_score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels``."""
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    return quality_scores(read("documents"), read("labels"))


ship_with_tasks(__name__)
