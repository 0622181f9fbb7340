"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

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
from reviewscope.llm.words import WordReader, Words, span_hashes

STEM_BYTES = (4, 5)


@dataclass(frozen=True)
class ToxicitySettings:
    """``sample`` bounds the labelled documents that the model is fitted on; the rest are FTRL's own parameters."""

    sample: int = 12_000
    rate: float = 0.3
    smoothing: float = 1.0
    l1: float = 2.0
    l2: float = 1.0
    passes: int = 4


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Words and their stems, pairs of neighbours, and pairs with one word between them.

    A stem is the start of a word, in two lengths, so that a model learns a word in all its endings.
    """
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    kinds = [grams(words.hashes, text, k, i) for i, k in enumerate(((0,), (0, 1), (0, 2)))]
    for size in STEM_BYTES:
        stems = span_hashes(words.values, words.starts, np.minimum(words.starts + size, words.ends))
        kinds.append(grams(stems, text, (0,), 10 + size))
    return tuple(np.concatenate(x) for x in zip(*kinds))


def fit_ftrl(batches: Iterable[pa.RecordBatch], s: ToxicitySettings) -> tuple[np.ndarray, float]:
    """One example at a time; each weight has its own rate and stays 0 until its gradients outweigh the L1 term."""
    features, labels = examples(batches, WordReader(spaces_only=False), word_features)
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        step = (s.smoothing + np.sqrt(n[at])) / s.rate + s.l2
        return np.where(np.abs(z[at]) <= s.l1, 0.0, (np.sign(z[at]) * s.l1 - z[at]) / step)

    rng = np.random.default_rng(3)
    for _ in range(s.passes):
        for i in rng.permutation(len(features)):
            at = np.append(features[i], 1 << BITS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] += gradient - (np.sqrt(n[at] + gradient * gradient) - np.sqrt(n[at])) / s.rate * w
            n[at] += gradient * gradient
    w = weights(np.arange((1 << BITS) + 1))
    return w[:-1], float(w[-1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> DataFrame:
    """Probability that each whole text is toxic.

    ``labels`` (doc_id, toxic 0/1) are learned from outside the held-out fifth of ids. Returns ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` (score of 0.5 or more). A NULL or empty text gets the score of no
    features. Without labelled documents every score is 0.5.
    """
    s = settings
    model = fit_weights(labelled_sample(docs, labels, "toxic", s.sample), lambda batches: fit_ftrl(batches, s))
    return score_texts(docs, model, word_features, False, ["doc_id"]) \
        .select("doc_id", held_out().alias("held_out"), F.col("_score").alias("score"),
                (F.col("_score") >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    return toxicity_scores(read("documents"), read("labels"))


ship_with_tasks(__name__)
