"""Shared parts of the linear text classifiers: labelled samples, hashed n-grams and scoring of whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.workers import ship_with_tasks
from reviewscope.llm.words import STEP, U, WordReader, Words, mix, text_pieces

BITS = 20
Features = Callable[[Words], tuple[np.ndarray, np.ndarray]]


def held_out(doc_id: str = "doc_id"):
    """One fifth of all documents, by checksum of the id: never used to fit a model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts of at most ``most`` labelled documents outside the held-out fifth, drawn in hash order."""
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()) \
        .select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def grams(tokens: np.ndarray, text: np.ndarray, offsets: tuple[int, ...], salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed combinations of each token with those ``offsets`` further on in the same text: (text, feature)."""
    n = len(tokens) - offsets[-1]
    if n <= 0:
        return text[:0], np.zeros(0, np.int64)
    code = np.full(n, salt, U)
    for k in offsets:
        code = code * U(STEP) + tokens[k:k + n]
    inside = text[:n] == text[offsets[-1]:]
    return text[:n][inside], (mix(code) >> U(64 - BITS)).astype(np.int64)[inside]


def distinct(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once per text, ordered by text."""
    both = np.unique(text << BITS | feature)
    return both >> BITS, both & ((1 << BITS) - 1)


def examples(batches: Iterable[pa.RecordBatch], reader: WordReader, features: Features) -> tuple[list[np.ndarray], list]:
    """Distinct features and labels of the sample, in id order so that a fit doesn't depend on how rows arrive."""
    rows = []
    for batch in batches:
        for row, end, data, offsets in text_pieces(batch["text"]):
            text, feature = distinct(*features(reader.read(data, offsets)))
            parts = np.split(feature.astype(np.int32), np.searchsorted(text, np.arange(1, end - row)))
            rows += zip(batch["doc_id"].slice(row, end - row).to_pylist(), parts,
                        batch["label"].slice(row, end - row).to_pylist())
    rows.sort(key=lambda r: r[0])
    return [r[1] for r in rows], [r[2] for r in rows]


def fit_weights(sample: DataFrame, fit: Callable[[Iterable[pa.RecordBatch]], tuple[np.ndarray, float]]) \
        -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on the bounded sample in one task; returns the features with a weight, their weights, and the bias."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = fit(batches)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, used), pa.int64()),
                                          pa.array(np.append(bias, weights[used]), pa.float64())], ["feature", "weight"])

    model = sample.repartition(1).mapInArrow(task, "feature long, weight double").toPandas()
    if model.empty:  # No labelled document, and so no task.
        return np.zeros(0, np.int64), np.zeros(0), 0.0
    feature, weight = model["feature"].to_numpy(), model["weight"].to_numpy()
    return feature[feature >= 0], weight[feature >= 0], float(weight[feature < 0][0])


def score_texts(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], features: Features, spaces_only: bool,
                keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``_score``, from the bias and the distinct features of each whole text."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, weights = WordReader(spaces_only), np.zeros(1 << BITS)
        weights[model[0]] = model[1]
        for batch in batches:
            margins = [np.zeros(0)]
            for row, end, data, offsets in text_pieces(batch["_text"]):
                text, feature = features(reader.read(data, offsets))
                used = weights[feature] != 0
                text, feature = distinct(text[used], feature[used])
                margins.append(model[2] + np.bincount(text, weights[feature], end - row))
            score = 1 / (1 + np.exp(-np.clip(np.concatenate(margins), -500, 500)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(score)], [*keep, "_score"])

    rows = docs.select(*keep, F.col("text").alias("_text"))
    return rows.mapInArrow(task, rows.drop("_text").withColumn("_score", F.lit(0.0)).schema)


ship_with_tasks(__name__)
