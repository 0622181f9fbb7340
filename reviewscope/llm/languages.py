"""Language of every word by a linear-chain conditional random field, and of documents by their words.

A word's features are its letters: beginnings and endings, runs of two and three bytes, the whole word, and the language
whose learned lexicon holds it. Transitions say how likely a text stays in a language or changes it. Forward-backward
gives each word its probabilities with the words around it, so words of a mixed text get their own language.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.functions.workers import ship_with_tasks
from reviewscope.llm.words import STEP, U, WordReader, Words, mix, span_hashes, text_pieces

BITS = 18
AFFIXES = (1, 2, 3, 4)
RUNS = (2, 3)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageSettings:
    """``per_language`` bounds the documents of each language that the model is fitted on.

    The fit sees ``sequences`` sequences of ``length`` words in ``passes`` passes. Each is spliced from stretches of
    ``shortest`` to ``longest`` words of different documents, so that the model learns texts that change language. A
    word is in a language's lexicon if it was seen ``known`` times and mostly there.
    """

    per_language: int = 600
    sequences: int = 6000
    length: int = 64
    shortest: int = 4
    longest: int = 64
    passes: int = 2
    batch: int = 64
    rate: float = 0.2
    known: int = 3
    mostly: float = 0.8


@dataclass
class Lexicon:
    """Words (by hash, sorted) that belong to one language, and the number of that language."""

    words: np.ndarray
    language: np.ndarray

    def find(self, words: np.ndarray) -> np.ndarray:
        """The language of each word, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.language[at], -1)


@dataclass
class Model:
    """Feature weights (one column per language), transition and start scores, and the lexicon."""

    languages: list[str]
    weights: np.ndarray
    change: np.ndarray
    start: np.ndarray
    lexicon: Lexicon


def letters_reader() -> WordReader:
    """Words are runs of ASCII letters and non-ASCII bytes."""
    reader = WordReader(spaces_only=False)
    reader.inside[ord("0"):ord("9") + 1] = False
    return reader


def word_features(words: Words, rows: np.ndarray, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the chosen words: (first feature of each word, features)."""
    starts, ends = words.starts[rows], words.ends[rows]
    own, begins, stops, kinds = [], [], [], []

    def add(which, begin, stop, kind):
        own.append(which)
        begins.append(begin)
        stops.append(stop)
        kinds.append(np.full(len(which), kind, U))

    every = np.arange(len(rows))
    add(every, starts, ends, 1)
    for k in AFFIXES:
        long = np.flatnonzero(ends - starts > k)
        add(long, starts[long], starts[long] + k, 10 + k)
        add(long, ends[long] - k, ends[long], 20 + k)
    for k in RUNS:
        n = np.maximum(ends - starts - k + 1, 0)
        which = np.repeat(every, n)
        begin = starts[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        add(which, begin, begin + k, 30 + k)
    which = np.concatenate([*own, every])
    spans = span_hashes(words.values, np.concatenate(begins), np.concatenate(stops))
    hashed = (mix(spans * U(STEP) + np.concatenate(kinds)) >> U(64 - BITS)).astype(np.int64)
    known = (1 << BITS) + 1 + lexicon.find(words.hashes[rows])
    order = np.argsort(which, kind="stable")
    return np.searchsorted(which[order], every), np.concatenate([hashed, known])[order]


def word_scores(features: tuple[np.ndarray, np.ndarray], weights: np.ndarray) -> np.ndarray:
    first, feature = features
    return np.add.reduceat(weights[feature], first, axis=0) if len(first) else np.zeros((0, weights.shape[1]))


def word_probabilities(scores: np.ndarray, first: np.ndarray, change: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Forward-backward over many texts in one chain: probabilities of each word's languages.

    ``first`` marks the first word of each text, where the chain starts anew. The chain is cut into blocks that are
    worked on side by side. A first run gives each block's effect as a matrix, and these are multiplied along the chain,
    so the result is exact for texts of any length.
    """
    n, k = scores.shape
    length = max(1, int(np.sqrt(n)))
    blocks = -(-n // length)
    step = np.ones((blocks * length, k))
    step[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    # What fills up the last block counts as texts of their own, so that nothing after a text's end weighs on it.
    anew = np.append(first, np.ones(blocks * length - n, bool)).reshape(blocks, length)
    step = step.reshape(blocks, length, k)
    keep, begin = np.exp(change - change.max()), np.exp(start - start.max())

    effect = np.broadcast_to(np.eye(k), (blocks, k, k))
    for t in range(length):
        effect = np.where(anew[:, t, None, None], effect.sum(2, keepdims=True) * begin, effect @ keep) * step[:, t, None]
        effect /= effect.max((1, 2), keepdims=True)
    ahead, back = np.full((blocks, k), 1 / k), np.full((blocks, k), 1 / k)
    for b in range(1, blocks):
        ahead[b] = ahead[b - 1] @ effect[b - 1]
        ahead[b] /= ahead[b].sum()
    for b in range(blocks - 2, -1, -1):
        back[b] = effect[b + 1] @ back[b + 1]
        back[b] /= back[b].sum()
    out = np.empty((blocks, length, k))
    for t in range(length):
        ahead = np.where(anew[:, t, None], ahead.sum(1, keepdims=True) * begin, ahead @ keep) * step[:, t]
        ahead /= ahead.sum(1, keepdims=True)
        out[:, t] = ahead
    for t in range(length - 1, -1, -1):
        out[:, t] *= back
        after = step[:, t] * back
        back = np.where(anew[:, t, None], (after * begin).sum(1, keepdims=True), after @ keep.T)
        back /= back.sum(1, keepdims=True)
    out = out.reshape(-1, k)[:n]
    return out / out.sum(1, keepdims=True)


def spliced(first: np.ndarray, s: LanguageSettings, rng: np.random.Generator) -> np.ndarray:
    """Numbers of the words in ``s.sequences`` sequences, each put together from stretches of random texts."""
    full = np.flatnonzero(np.diff(first))
    out = np.empty((s.sequences, s.length), np.int64)
    for row in out:
        at = 0
        while at < s.length:
            text = rng.choice(full)
            size = min(int(rng.integers(s.shortest, s.longest + 1)), first[text + 1] - first[text], s.length - at)
            begin = rng.integers(first[text], first[text + 1] - size + 1)
            row[at:at + size] = np.arange(begin, begin + size)
            at += size
    return out


def fit_field(words: Words, language: np.ndarray, languages: list[str], s: LanguageSettings) -> Model:
    """Maximise the likelihood of the labelled sequences, each weight at its own rate.

    ``language`` is the number of each text's language, which all of its words count for.
    """
    k, rng = len(languages), np.random.default_rng(5)
    label = np.repeat(language, np.diff(words.first))
    distinct, sample, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    seen = np.zeros((len(distinct), k))
    np.add.at(seen, (word, label), 1)
    total = seen.sum(1)
    known = (total >= s.known) & (seen.max(1) >= s.mostly * total)
    lexicon = Lexicon(distinct[known], seen[known].argmax(1))
    feature_first, feature = word_features(words, sample, lexicon)
    counts = np.diff(np.append(feature_first, len(feature)))

    shapes = [((1 << BITS) + k + 1, k), (k, k), (1, k)]
    weights, squares = [np.zeros(x) for x in shapes], [np.full(x, 1e-3) for x in shapes]
    start_of = np.zeros((s.batch, s.length), bool)
    start_of[:, 0] = True
    if not np.diff(words.first).any():
        return Model(languages, weights[0], weights[1], weights[2][0], lexicon)
    for _ in range(s.passes):
        chosen = spliced(words.first, s, rng)
        for at in range(0, len(chosen) - s.batch + 1, s.batch):
            rows = chosen[at:at + s.batch]
            used, place = np.unique(word[rows], return_inverse=True)
            sizes = counts[used]
            begins = np.cumsum(sizes) - sizes
            mine = feature[np.repeat(feature_first[used] - begins, sizes) + np.arange(sizes.sum())]
            scores = word_scores((begins, mine), weights[0])[place.ravel()]
            want = label[rows]
            missing = [np.zeros((len(used), k)), np.zeros((k, k)), np.zeros((1, k))]
            chance = word_probabilities(scores, start_of.ravel(), weights[1], weights[2][0])
            # A pair's expected count: probability of its first word, times that of the change given that word.
            pairs = pair_probabilities(scores.reshape(*rows.shape, k), chance.reshape(*rows.shape, k), weights[1])
            np.add.at(missing[0], place.ravel(), np.eye(k)[want.ravel()] - chance)
            np.add.at(missing[1], (want[:, :-1], want[:, 1:]), 1)
            missing[1] -= pairs
            missing[2] += (np.eye(k)[want[:, 0]] - chance.reshape(*rows.shape, k)[:, 0]).sum(0)
            touched, inverse = np.unique(mine, return_inverse=True)
            spread = np.repeat(missing[0], sizes, axis=0)
            gradient = np.stack([np.bincount(inverse, spread[:, j], len(touched)) for j in range(k)], axis=1)
            for w, q, g, rows_of in zip(weights, squares, (gradient, *missing[1:]), (touched, slice(None), slice(None))):
                g = g / s.batch
                q[rows_of] += g * g
                w[rows_of] += s.rate * g / np.sqrt(q[rows_of])
    return Model(languages, weights[0], weights[1], weights[2][0], lexicon)


def pair_probabilities(scores: np.ndarray, chance: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Expected number of each change of language between neighbours, over sequences of equal length."""
    step, keep = np.exp(scores - scores.max(2, keepdims=True)), np.exp(change)
    back = np.ones(scores[:, 0].shape)
    total = np.zeros(change.shape)
    for t in range(scores.shape[1] - 1, 0, -1):
        after = step[:, t] * back
        to = keep * after[:, None]
        total += (chance[:, t - 1, :, None] * to / to.sum(2, keepdims=True)).sum(0)
        back = after @ keep.T
        back /= back.sum(1, keepdims=True)
    return total


def learn_languages(docs: DataFrame, learn: Column, settings: LanguageSettings = LanguageSettings()) -> Model:
    """Fit on at most ``per_language`` documents of each language, among those where ``learn`` holds, in hash order.

    The sample is fitted in one task. Without labelled documents the model has no languages.
    """
    s = settings
    able = docs.where(learn & F.col("lang").isNotNull())
    # Each id has a fixed number from 0 to 1. A language's share of small ones is drawn first, so that the ranking of a
    # frequent language sees about twice the wanted documents and not all of them.
    draw = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) + 1) / (1 << 30)
    sizes = able.groupBy("lang").agg(F.count("*").alias("_size"))
    some = able.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(draw * F.col("_size") <= 2 * s.per_language)
    order = Window.partitionBy("lang").orderBy(draw, "doc_id")
    chosen = some.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= s.per_language)
    sample = able.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi") \
        .select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "lang", F.coalesce("text", F.lit("")).alias("text"))

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In a fixed order, so that a fit doesn't depend on how rows arrive.
        rows = sorted(row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "lang", "text"))))
        if not rows:
            return
        languages, texts = sorted({lang for _, lang, _ in rows}), [text.encode() + b"\0" for _, _, text in rows]
        data = np.frombuffer(b"".join(texts), np.uint8)
        words = letters_reader().read(data, np.cumsum([0, *map(len, texts)]))
        number = {name: i for i, name in enumerate(languages)}
        model = fit_field(words, np.array([number[lang] for _, lang, _ in rows], np.int64), languages, s)
        used = np.flatnonzero(model.weights.any(axis=1))
        for part, ids, values in (("weight", used, model.weights[used]), ("change", np.arange(len(languages)), model.change),
                                  ("start", np.zeros(1, np.int64), model.start[None]),
                                  ("lexicon", model.lexicon.words.view(np.int64), model.lexicon.language[:, None])):
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(ids), pa.string()), pa.array(ids, pa.int64()),
                 pa.array(list(np.asarray(values, np.float64)), pa.list_(pa.float64())),
                 pa.array([languages] * len(ids), pa.list_(pa.string()))], ["part", "id", "scores", "languages"])

    found = sample.repartition(1).mapInArrow(fit, "part string, id long, scores array<double>, languages array<string>") \
        .toArrow()
    if not found.num_rows:
        return Model([], np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0), Lexicon(np.zeros(0, U), np.zeros(0, np.int64)))
    languages = found["languages"][0].as_py()
    kind = np.array(found["part"].to_pylist())
    ids = found["id"].to_numpy()
    scores = found["scores"].combine_chunks()
    values = lambda name: np.array(scores.filter(pa.array(kind == name)).flatten())
    weights = np.zeros(((1 << BITS) + len(languages) + 1, len(languages)), np.float32)
    weights[ids[kind == "weight"]] = values("weight").reshape(-1, len(languages))
    return Model(languages, weights, values("change").reshape(-1, len(languages)), values("start"),
                 Lexicon(ids[kind == "lexicon"].view(U), values("lexicon").astype(np.int64)))


def _label_words(docs: DataFrame, model: Model, keep: list[str], schema, emit: Callable) -> DataFrame:
    """Run ``emit(batch rows, words, probabilities)`` on pieces of whole texts; it returns Arrow columns."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.change, model.start, model.lexicon.words, model.lexicon.language))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, change, start, *lexicon = shared.value
        reader, lexicon = letters_reader(), Lexicon(*lexicon)
        for batch in batches:
            for row, end, data, offsets in text_pieces(batch["_text"]):
                words = reader.read(data, offsets)
                _, sample, word = np.unique(words.hashes, return_index=True, return_inverse=True)
                scores = word_scores(word_features(words, sample, lexicon), weights)[word]
                first = np.zeros(len(scores), bool)
                first[words.first[:-1][np.diff(words.first) > 0]] = True
                chance = word_probabilities(scores, first, change, start) if len(scores) else scores
                yield pa.RecordBatch.from_arrays(emit(batch.slice(row, end - row), words, chance), schema.names)

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(task, schema)


def label_words(docs: DataFrame, model: Model) -> DataFrame:
    """The language of each word of mixed texts: ``doc_id`` and ``words``, an array of (word, language, probability)."""
    languages = np.array([*model.languages, ""])

    def emit(rows: pa.RecordBatch, words: Words, chance: np.ndarray) -> list[pa.Array]:
        data, best = words.data.tobytes(), chance.argmax(1) if len(chance) else np.zeros(0, np.int64)
        found = pa.StructArray.from_arrays(
            [pa.array([data[s:e].decode() for s, e in zip(words.starts.tolist(), words.ends.tolist())], pa.string()),
             pa.array(languages[best].tolist(), pa.string()), pa.array(chance.max(1) if len(chance) else [], pa.float64())],
            ["word", "language", "probability"])
        return [rows["doc_id"], pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), found)]

    schema = docs.select("doc_id", F.expr("cast(null as array<struct<word string, language string, probability double>>)")
                         .alias("words")).schema
    if not model.languages:
        return docs.select("doc_id", F.lit(None).cast(schema["words"].dataType).alias("words"))
    return _label_words(docs, model, ["doc_id"], schema, emit)


def document_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The language that most words of each whole text are in: ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the mean probability of that language over the text's words. A text that is NULL or has no letter is
    ``und`` with score 0, and so is every text if the model has no languages. Repeated rows each get their own row.
    """
    names = np.array(model.languages)

    def emit(rows: pa.RecordBatch, words: Words, chance: np.ndarray) -> list[pa.Array]:
        n = np.diff(words.first)
        text = np.repeat(np.arange(len(n)), n)
        share = np.stack([np.bincount(text, chance[:, k], len(n)) for k in range(len(names))], axis=1)
        best = share.argmax(1)
        score = share[np.arange(len(n)), best] / np.maximum(n, 1)
        lettered = np.array(rows["_lettered"]) & (n > 0)
        return [rows["doc_id"], pa.array(np.where(lettered, names[best], UNKNOWN).tolist(), pa.string()),
                pa.array(np.where(lettered, np.clip(score, 0, 1), 0.0))]

    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_lettered"))
    unknown = rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return _label_words(rows, model, ["doc_id", "_lettered"], unknown.schema, emit)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of the whole ``documents`` table, learned outside a quarter of its ids that is kept for measuring."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = document_languages(docs, learn_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


ship_with_tasks(__name__)
