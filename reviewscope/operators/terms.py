"""Term statistics over token views: top tokens, n-gram frequencies, cohort lift and TF-IDF.

Tasks count the n-grams of many documents at once, in Arrow batches, and Spark
adds up these counts, so what is shuffled grows with the number of different
n-grams and not with the length of the texts. The counts are then pruned by
document frequency and capped by corpus frequency with a distributed top-k. An
n-gram is never more frequent than its rarest word, so those with a rare word
are left out before they are shuffled. Once a vocabulary is chosen, every
document is turned into one sparse vector where it lies.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.exprs import lift
from reviewscope.functions.workers import ship_with_tasks
from reviewscope.operators.stats import with_scalars
from reviewscope.operators.text import BOUNDARY, split_tokens, tokens_of

ROLE_D = "Topic modeling target"
ROLE_S = "Comparison baseline"
WORD = re.compile(r"[a-z_][a-z0-9_]{2,}")
WORD_BUCKETS = 1 << 20
CHARACTERS_AT_ONCE = 8_000_000


def top_tokens(tokens: DataFrame, k: int = 100, text_col: str = "modeling_text") -> DataFrame:
    """The k most frequent tokens (ties by token); a distributed top-k over the token counts."""
    e = tokens.select(F.explode(split_tokens(F.col(text_col))).alias("token")).where(F.col("token") != BOUNDARY)
    counts = e.groupBy("token").agg(F.count(F.lit(1)).alias("token_count"))
    order = [F.col("token_count").desc(), F.col("token").asc()]
    top = counts.orderBy(*order).limit(k)
    # The limited table holds at most k rows, so one ordered window over it is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "token", F.col("token_count").cast("bigint"))


# -- counting inside a task ----------------------------------------------------------------
def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in parts of bounded text length."""
    for pdf in batches:
        part = pdf["text"].str.len().fillna(0).cumsum().to_numpy(dtype=np.int64) // CHARACTERS_AT_ONCE
        for _, rows in pdf.groupby(part):
            yield rows


def _ngrams(texts: pd.Series, n_min: int, n_max: int, common_words: Callable[[np.ndarray], np.ndarray] | None = None):
    """For each n: n, the different n-grams, and of each occurrence its n-gram and its text, both by position.

    Boundary tokens and tokens that are no ``WORD`` are taken out first. ``common_words`` marks the words to count; n-grams
    that hold another word are left out.
    """
    words, codes, doc = tokens_of(texts)
    kept = np.array([w != BOUNDARY and WORD.fullmatch(w) is not None for w in words], dtype=bool)[codes]
    codes, doc = codes[kept], doc[kept]
    common = np.ones(len(words), dtype=bool) if common_words is None else common_words(words)
    start = np.flatnonzero(common[codes])
    gram, grams = codes[start], words
    for n in range(1, n_max + 1):
        if n > 1:
            inside = start + n <= len(codes)
            start, gram = start[inside], gram[inside]
            last = start + n - 1
            whole = (doc[start] == doc[last]) & common[codes[last]]
            start, last, gram = start[whole], last[whole], gram[whole]
            gram, longer = pd.factorize(gram * len(words) + codes[last])
            grams = grams[longer // max(len(words), 1)] + " " + words[longer % max(len(words), 1)]
        if n >= n_min:
            yield n, grams, gram, doc[start]


def _in_buckets(frequent: np.ndarray | None) -> Callable[[np.ndarray], np.ndarray] | None:
    """Marks the words in the hash buckets that are marked in ``frequent``."""
    if frequent is None:
        return None
    return lambda words: frequent[np.array([crc32(w.encode()) % WORD_BUCKETS for w in words], dtype=np.int64)]


class _Vocabulary:
    """Terms by position. Only n-grams of their words are looked up."""

    def __init__(self, terms: Iterable[str]):
        self.index = {t: i for i, t in enumerate(terms)}
        self.words = {w for t in self.index for w in t.split(" ")}

    def has_words(self, words: np.ndarray) -> np.ndarray:
        return np.array([w in self.words for w in words], dtype=bool)

    def held(self, texts: pd.Series, n_min: int, n_max: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, count) of each term that a text holds, in this order."""
        found = []
        for _, grams, gram, doc in _ngrams(texts, n_min, n_max, self.has_words):
            term = np.array([self.index.get(g, -1) for g in grams], dtype=np.int64)
            inside = term[gram] >= 0
            of, own, tf = _per_document(grams, gram[inside], doc[inside])
            found.append((of, term[own], tf))
        doc, term, tf = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((term, doc))
        return doc[order], term[order], tf[order]


def _per_document(grams: np.ndarray, gram: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, n-gram, count) of each n-gram that a document holds."""
    place, held = pd.factorize(doc * len(grams) + gram)
    return held // max(len(grams), 1), held % max(len(grams), 1), np.bincount(place, minlength=len(held))


# -- counting over the corpus ----------------------------------------------------------------
COUNTS_SCHEMA = "term string, n int, document_frequency bigint, corpus_frequency bigint"


def _counts(views: DataFrame, n_min: int, n_max: int, text_col: str, frequent: np.ndarray | None = None) -> DataFrame:
    """Document and corpus frequencies of n-grams, one row per term and part of a task."""
    sent = views.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _parts(batches):
            for n, grams, gram, doc in _ngrams(part["text"], n_min, n_max, _in_buckets(sent.value)):
                _, held, _ = _per_document(grams, gram, doc)
                total = np.bincount(gram, minlength=len(grams))
                used = total > 0
                yield pd.DataFrame({"term": grams[used], "n": np.full(used.sum(), n, dtype=np.int32),
                                    "document_frequency": np.bincount(held, minlength=len(grams))[used],
                                    "corpus_frequency": total[used]})

    return views.select(F.col(text_col).alias("text")).mapInPandas(count, COUNTS_SCHEMA)


def frequent_word_buckets(views: DataFrame, min_df: int, text_col: str = "view_text") -> np.ndarray | None:
    """Marks the hash buckets whose words occur in at least ``min_df`` documents; None if any word will do.

    No word of another bucket is that frequent. There are ``WORD_BUCKETS`` marks, whatever the corpus.
    """
    if min_df <= 1:
        return None
    bucket = F.pmod(F.crc32(F.col("term").cast("binary")), F.lit(WORD_BUCKETS)).cast("int")
    rows = _counts(views, 1, 1, text_col).groupBy(bucket.alias("bucket")).agg(F.sum("document_frequency").alias("df")) \
        .where(F.col("df") >= min_df).select("bucket").toPandas()
    marks = np.zeros(WORD_BUCKETS, dtype=bool)
    marks[rows["bucket"].to_numpy(dtype=np.int64)] = True
    return marks


def term_counts(views: DataFrame, n_min: int = 1, n_max: int = 2, text_col: str = "view_text", min_df: int = 1) -> DataFrame:
    """(term, n, document_frequency, corpus_frequency) of the n-grams; those of fewer than ``min_df`` documents may be missing."""
    return _counts(views, n_min, n_max, text_col, frequent_word_buckets(views, min_df, text_col)).groupBy("term", "n").agg(
        F.sum("document_frequency").alias("document_frequency"), F.sum("corpus_frequency").alias("corpus_frequency"))


def term_frequencies(views: DataFrame, n_min: int = 1, n_max: int = 2, text_col: str = "view_text",
                     min_df: int = 1, terms: DataFrame | None = None) -> DataFrame:
    """(document_id, term, n, tf): boundary tokens removed, pattern-conforming tokens kept.

    Terms of fewer than ``min_df`` documents may be missing; all others are complete. With ``terms``, a table of bounded
    size, only its terms are counted.
    """
    listed = None if terms is None else list(terms.select("term").toPandas()["term"])
    sent = views.sparkSession.sparkContext.broadcast((listed, frequent_word_buckets(views, min_df, text_col)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed, frequent = sent.value
        wanted = None if listed is None else _Vocabulary(listed)
        common_words = _in_buckets(frequent) if wanted is None else wanted.has_words
        for part in _parts(batches):
            ids = part["document_id"].to_numpy()
            for n, grams, gram, doc in _ngrams(part["text"], n_min, n_max, common_words):
                if wanted is not None:
                    known = np.array([g in wanted.index for g in grams], dtype=bool)[gram]
                    gram, doc = gram[known], doc[known]
                doc, held, tf = _per_document(grams, gram, doc)
                yield pd.DataFrame({"document_id": ids[doc], "term": grams[held], "n": np.full(len(tf), n, dtype=np.int32),
                                    "tf": tf})

    id_type = views.schema["document_id"].dataType.simpleString()
    return views.select("document_id", F.col(text_col).alias("text")).mapInPandas(
        count, f"document_id {id_type}, term string, n int, tf bigint")


def group_frequencies(views: DataFrame, by: Sequence[str], terms: DataFrame, n_min: int = 1, n_max: int = 2,
                      text_col: str = "view_text") -> DataFrame:
    """(*by, term, document_frequency): how many documents of each group hold each of ``terms``, a table of bounded size.

    Every task adds up its documents before anything is shuffled. There must be few groups.
    """
    listed = sorted(terms.select("term").toPandas()["term"])
    sent = views.sparkSession.sparkContext.broadcast(np.array(listed, dtype=object))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, total = sent.value, {}
        vocabulary, size = _Vocabulary(names), len(names)
        for part in _parts(batches):
            doc, term, _ = vocabulary.held(part["text"], n_min, n_max)
            group, keys = pd.factorize(pd.Series(list(part[list(by)].itertuples(index=False, name=None)), dtype=object))
            sums = np.bincount(group[doc] * size + term, minlength=len(keys) * size).reshape(len(keys), size)
            for key, own in zip(keys, sums):
                total[key] = total[key] + own if key in total else own
        for key, own in total.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({**{c: [v] * len(used) for c, v in zip(by, key)}, "term": names[used], "document_frequency": own[used]})

    group = views.select(*by)
    schema = ", ".join(f"{c} {group.schema[c].dataType.simpleString()}" for c in by)
    return views.select(*by, F.col(text_col).alias("text")) \
        .mapInPandas(count, f"{schema}, term string, document_frequency bigint") \
        .groupBy(*by, "term").agg(F.sum("document_frequency").alias("document_frequency"))


def ngram_counts(tf: DataFrame, n_docs: int, min_df: int = 10, max_df_ratio: float = 1.0,
                 max_features: int | None = None) -> DataFrame:
    """The terms of a table of ``term_frequencies`` that ``frequent_terms`` keeps."""
    stats = tf.groupBy("term", "n").agg(
        F.count(F.lit(1)).alias("document_frequency"), F.sum("tf").cast("bigint").alias("corpus_frequency"))
    return frequent_terms(stats, n_docs, min_df, max_df_ratio, max_features)


def frequent_terms(stats: DataFrame, n_docs: int, min_df: int = 10, max_df_ratio: float = 1.0,
                   max_features: int | None = None) -> DataFrame:
    """Terms within the limits of document frequency; of more than ``max_features``, the most frequent in the corpus."""
    kept = stats.where((F.col("document_frequency") >= min_df)
                       & (F.col("document_frequency") <= F.lit(max_df_ratio) * F.lit(n_docs)))
    if max_features is not None:
        kept = kept.orderBy(F.col("corpus_frequency").desc(), F.col("term").asc()).limit(max_features)
    return kept.select("term", F.col("n").cast("int"), F.col("document_frequency").cast("bigint"),
                       "corpus_frequency")


def term_lift(tf: DataFrame, terms: DataFrame, roles: DataFrame, min_df_d: int = 25, min_df_s: int = 5) -> DataFrame:
    r = roles.select("document_id", "analysis_pool_role")
    totals = r.agg(F.count_if(F.col("analysis_pool_role") == ROLE_D).alias("_nd"),
                   F.count_if(F.col("analysis_pool_role") == ROLE_S).alias("_ns"))
    hits = tf.join(terms.select("term"), "term", "left_semi").join(r, "document_id")
    agg = hits.groupBy("term").agg(
        F.count_if(F.col("analysis_pool_role") == ROLE_D).alias("df_d"),
        F.count_if(F.col("analysis_pool_role") == ROLE_S).alias("df_s"))
    j = with_scalars(terms.select("term").join(agg, "term", "left"), totals)
    dd = F.coalesce(F.col("df_d"), F.lit(0)).cast("bigint")
    ds = F.coalesce(F.col("df_s"), F.lit(0)).cast("bigint")
    rd = F.try_divide(dd.cast("double"), F.col("_nd").cast("double"))
    rs = F.try_divide(ds.cast("double"), F.col("_ns").cast("double"))
    return j.select("term", dd.alias("df_d"), ds.alias("df_s"), rd.alias("ratio_d"), rs.alias("ratio_s"),
                    lift(rd, rs).alias("lift"), (rd - rs).alias("gap"),
                    ((dd >= min_df_d) & (ds >= min_df_s)).alias("is_differential"))


def fit_tfidf(fit_views: DataFrame, min_df: int = 25, max_df_ratio: float = 0.35, max_features: int = 30_000,
              n_max: int = 2) -> DataFrame:
    """Vocabulary fitted on the documents of ``fit_views``: term, n, df, cf and idf = ln((1 + N) / (1 + df)) + 1."""
    n_docs = fit_views.count()
    vocab = frequent_terms(term_counts(fit_views, 1, n_max, min_df=min_df), n_docs, min_df, max_df_ratio, max_features)
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("document_frequency"))) + F.lit(1.0)
    return vocab.select("term", "n", "document_frequency", "corpus_frequency", idf.alias("idf"))


VECTOR_SCHEMA = "document_id string, idx array<int>, val array<double>"


def tfidf_vectors(views: DataFrame, vocab: DataFrame, n_max: int = 2) -> DataFrame:
    """One sparse vector per document: (1 + ln tf) x idf, L2-normalised; none for documents without vocabulary terms.

    ``idx`` counts the terms of the vocabulary, which is bounded, in their order.
    """
    known = vocab.select("term", "idf").toPandas().sort_values("term")
    sent = views.sparkSession.sparkContext.broadcast((list(known["term"]), known["idf"].to_numpy(dtype=np.float64)))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, idf = sent.value
        vocabulary = _Vocabulary(terms)
        for part in _parts(batches):
            doc, term, tf = vocabulary.held(part["text"], 1, n_max)
            if not len(doc):
                continue
            weight = (1.0 + np.log(tf)) * idf[term]
            weight /= np.sqrt(np.bincount(doc, weights=weight * weight))[doc]
            filled, starts = np.unique(doc, return_index=True)
            yield pd.DataFrame({"document_id": part["document_id"].to_numpy()[filled],
                                "idx": np.split(term.astype(np.int32), starts[1:]),
                                "val": np.split(weight, starts[1:])})

    return views.select(F.col("document_id").cast("string"), F.col("view_text").alias("text")).mapInPandas(weigh, VECTOR_SCHEMA)


def vector_weights(vectors: DataFrame, terms: list[str]) -> DataFrame:
    """The vectors as a long table (document_id, term, weight); ``terms`` are the vocabulary in order."""
    names = vectors.sparkSession.createDataFrame(list(enumerate(terms)), "idx int, term string")
    entries = vectors.select("document_id", F.inline(F.arrays_zip("idx", "val")))
    return entries.join(F.broadcast(names), "idx").select("document_id", "term", F.col("val").alias("weight"))


# Task code here runs in Python workers; ship it by value so workers need no install.
ship_with_tasks(__name__)
