"""Corpus preparation over modelling-ready documents.

Documents are profiled, cleaned, clipped and turned into modelling tokens
where they lie, and nothing is gathered on one task. Rules on tokens run in
Arrow batches and look at each different token once. The lexicon is a small
policy table that is sent along with the tasks.
"""

from __future__ import annotations

import html
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reviewscope.functions.workers import ship_with_tasks

from reviewscope.functions.exprs import md5_order_key
from reviewscope.operators.lexicon import Lexicon
from reviewscope.operators.stats import with_scalars

BOUNDARY = "review_boundary"
ROLES = ("Topic modeling target", "Comparison baseline")


# -- profiles ------------------------------------------------------------------------
def segment_profile(docs: DataFrame, by=("analysis_pool_role", "price_band", "issue_priority_level")) -> DataFrame:
    n = F.col("aggregated_text_length")
    return docs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("document_count"),
        F.sum("sampled_review_count").cast("bigint").alias("sampled_review_count"),
        F.sum(n).cast("bigint").alias("total_text_length"),
        F.avg(n.cast("double")).alias("mean_text_length"),
        F.min(n).cast("int").alias("min_text_length"),
        F.max(n).cast("int").alias("max_text_length"),
    )


AUDIT_CHECKS = [
    "documents", "distinct_ids", "duplicate_id_rows", "null_or_blank_text", "null_parent_asin",
    "has_br_token", "has_html_entity", "has_non_ascii", "has_double_space", "has_digit_run",
    "over_100000_chars",
]


def document_audit(docs: DataFrame) -> DataFrame:
    t = F.col("aggregated_text")

    def c(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    agg = docs.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("document_id").alias("distinct_ids"),
        c(t.isNull() | (F.trim(t) == "")).alias("null_or_blank_text"),
        c(F.col("parent_asin").isNull()).alias("null_parent_asin"),
        c(t.rlike(r"\bbr\b")).alias("has_br_token"),
        c(t.rlike(r"&[A-Za-z]+;|&#[0-9]+;")).alias("has_html_entity"),
        c(t.rlike(r"[^\x00-\x7F]")).alias("has_non_ascii"),
        c(t.contains("  ")).alias("has_double_space"),
        c(t.rlike(r"[0-9]{4}")).alias("has_digit_run"),
        c(F.length(t) > 100_000).alias("over_100000_chars"),
    ).withColumn("duplicate_id_rows", F.col("documents") - F.col("distinct_ids"))
    stack = ", ".join(f"'{k}', cast(`{k}` as bigint)" for k in AUDIT_CHECKS)
    return agg.selectExpr(f"stack({len(AUDIT_CHECKS)}, {stack}) as (check_name, document_count)")


DESCRIBE_COLUMNS = [
    "sampled_review_count", "aggregated_text_length", "average_rating", "average_helpful_vote",
    "average_review_text_length",
]
PERCENTILES = {"p01": 0.01, "p05": 0.05, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def describe_documents(docs: DataFrame, cols=DESCRIBE_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, max and interpolated percentiles per numeric column."""
    long = docs.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("x")).select("x.*").where(F.col("v").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.percentile(F.col("v"), F.array(*[F.lit(q) for q in PERCENTILES.values()])).alias("_p"),
    )
    names = docs.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    j = names.join(stats, "column_name", "left")
    return j.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "max",
        *[F.col("_p")[i].alias(k) for i, k in enumerate(PERCENTILES)],
    )


def usable_documents(docs: DataFrame, min_chars: int = 100, min_reviews: int = 25) -> DataFrame:
    clean = F.trim(F.regexp_replace(F.coalesce(F.col("aggregated_text"), F.lit("")), r"\s+", " "))
    n = F.length(clean)
    return docs.select(
        "*", n.cast("int").alias("clean_text_length"),
        ((n > 0) & (n >= min_chars) & (F.col("sampled_review_count") >= min_reviews)).alias("is_usable"),
    )


def stratified_sample(docs: DataFrame, n: int = 400, seed: int = 42,
                      by=("analysis_pool_role", "price_band", "issue_priority_level")) -> DataFrame:
    """At most n documents per cell, first in MD5 order of 'seed|document_id' (a grouped top-n)."""
    h = md5_order_key(F.lit(str(seed)), F.col("document_id"))
    w = Window.partitionBy(*by).orderBy(h, F.col("document_id"))
    return docs.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= n) \
        .withColumn("sample_rank", F.col("sample_rank").cast("int"))


# -- token helpers ---------------------------------------------------------------------
def split_tokens(text: Column) -> Column:
    """White-space tokens, with no empty strings."""
    return F.filter(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+"), lambda t: t != "")


def join_tokens(tokens: Column) -> Column:
    return F.array_join(tokens, " ")


def non_boundary_count(tokens: Column) -> Column:
    return F.size(F.filter(tokens, lambda t: t != BOUNDARY))


def _str_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


# -- token rules inside a task -----------------------------------------------------------
KEPT_SCHEMA = "text string, token_count int"


def tokens_of(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different white-space tokens of all texts, and of each occurrence its token and its text, both by position.

    Texts are split and tokens numbered by Arrow, so no Python string is made for each occurrence. A text that is
    empty or begins or ends with white space has empty tokens.
    """
    split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string(), from_pandas=True))
    coded = pc.list_flatten(split).dictionary_encode()
    return (coded.dictionary.to_numpy(zero_copy_only=False).astype(object), coded.indices.to_numpy().astype(np.int64),
            pc.list_parent_indices(split).to_numpy().astype(np.int64))


def _joined(words: Sequence[str | None], codes: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """The tokens of each of ``size`` texts, joined by single spaces."""
    ends = np.cumsum(np.bincount(doc, minlength=size))
    tokens = pa.array(words, pa.large_string()).take(pa.array(codes))
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), tokens)
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).to_numpy(zero_copy_only=False)


def apply_rule(texts: pd.Series, rule: Callable[[str], str | None]) -> pd.DataFrame:
    """The texts' tokens after ``rule``, joined by single spaces, and how many of them are no boundary.

    The rule is asked once for each different token; None drops it.
    """
    words, codes, doc = tokens_of(texts)
    new = [rule(w) if w else None for w in words]
    kept = np.array([w is not None for w in new], dtype=bool)[codes]
    codes, doc = codes[kept], doc[kept]
    counted = np.array([w != BOUNDARY for w in new], dtype=bool)[codes]
    return pd.DataFrame({"text": _joined(new, codes, doc, len(texts)),
                         "token_count": np.bincount(doc[counted], minlength=len(texts)).astype(np.int32)})


def rewrite_tokens(text: Column, rule: Callable[[str], str | None]) -> Column:
    """``apply_rule`` on a column, in Arrow batches."""

    @F.pandas_udf(KEPT_SCHEMA)
    def rewrite(texts: pd.Series) -> pd.DataFrame:
        return apply_rule(texts, rule)

    return rewrite(text)


# -- cleaning cascade ------------------------------------------------------------------
WORD_CHARACTERS = frozenset("abcdefghijklmnopqrstuvwxyz0123456789_")
URL = re.compile(r"(https?://|www\.)\S*", re.ASCII)
LINE_SPACE = re.compile("[\r\n\t\f\x0b\x85\u2028\u2029]+")
AGE = re.compile(r"\b[0-9]{1,11} (years?|months?|weeks?|days?) old\b", re.ASCII)
JUNK = re.compile(r"[0-9a-f]{12,}|(?=[a-z_]*[0-9])(?=[0-9_]*[a-z])[a-z0-9_]{8,}|[0-9]+(st|nd|rd|th)?|[a-z]")


def _replace_word(text: str, term: str, to: str) -> str:
    """Replace ``term`` where no letter, digit or underscore touches it."""
    parts, done, at = [], 0, text.find(term)
    while at >= 0:
        end = at + len(term)
        if (at == 0 or text[at - 1] not in WORD_CHARACTERS) and (end == len(text) or text[end] not in WORD_CHARACTERS):
            parts += [text[done:at], to]
            done = end
            at = text.find(term, end)
        else:
            at = text.find(term, at + 1)
    return "".join(parts) + text[done:] if parts else text


def normalize_text(text: Column, lex: Lexicon, fold_unicode: bool = True) -> Column:
    """The ordered cleaning cascade, in Arrow batches.

    1. entity decoding and Unicode folding (optional), lower case, URLs and control white space blanked;
    2. contractions and spelling fixes, then phrase rewrites, in lexicon order,
       on whole words; dropped tokens removed, '-' and '/' made spaces;
    3. characters outside [a-z0-9_] and white space removed, then ages, hex runs,
       long letter-digit mixes, ordinals, bare numbers and single letters;
    4. white space collapsed.
    """
    words = [(term, to) for kind, term, to in lex.rewrites if term and kind != "phrase"] \
        + [(term, " ") for term in lex.drop_tokens if term]
    phrases = [(term, to) for kind, term, to in lex.rewrites if term and kind == "phrase"]

    @F.pandas_udf(StringType())
    def clean(texts: pd.Series) -> pd.Series:
        letters = defaultdict(lambda: " ", {ord(c): c for c in [*WORD_CHARACTERS, *" \t\n\x0b\f\r"]})

        def one(t: str | None) -> str | None:
            if t is None:
                return None
            if fold_unicode:
                t = unicodedata.normalize("NFKC", html.unescape(t))
            t = URL.sub(" ", t.lower())
            if not t.isprintable():  # Quicker than the search, and no line space is printable.
                t = LINE_SPACE.sub(" ", t)
            for term, to in words:
                t = _replace_word(t, term, to)
            t = t.replace("-", " ").replace("/", " ")
            for term, to in phrases:
                t = _replace_word(t, term, to)
            return AGE.sub(" ", t.translate(letters))

        kept = apply_rule(texts.map(one), lambda token: None if JUNK.fullmatch(token) else token)
        return kept["text"].where(texts.notna().to_numpy(), None)

    return clean(text)


def normalize_corpus(docs: DataFrame, lex: Lexicon, fold_unicode: bool = True) -> DataFrame:
    """Cleaned document text without long repeats; the review boundary token survives every step."""
    clean = docs.select("document_id", normalize_text(F.col("aggregated_text"), lex, fold_unicode).alias("_clean"))
    return collapse_repeats(clean, text_col="_clean").select("document_id", F.col("collapsed_text").alias("normalized_text"))


# -- repeats, clipping, tokens ------------------------------------------------------------
def collapse_repeats(docs: DataFrame, max_run: int = 2, text_col: str = "aggregated_text") -> DataFrame:
    """Keep at most ``max_run`` consecutive equal tokens, and flag texts that held a run of four or more.

    The tokens of a batch are numbered and compared as numbers, so the time grows with the length of the texts.
    """

    @F.pandas_udf("text string, had_long_run boolean")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        words, codes, doc = tokens_of(texts)
        filled = (words != "")[codes]
        codes, doc = codes[filled], doc[filled]
        place = np.arange(len(codes))
        starts = np.append(True, (codes[1:] != codes[:-1]) | (doc[1:] != doc[:-1]))[:len(codes)]
        in_run = place - np.maximum.accumulate(np.where(starts, place, 0))
        kept = in_run < max_run
        return pd.DataFrame({"text": _joined(words, codes[kept], doc[kept], len(texts)),
                             "had_long_run": np.bincount(doc[in_run == 3], minlength=len(texts)) > 0})

    return docs.select("document_id", collapse(F.col(text_col)).alias("_c")).select(
        "document_id", F.col("_c.text").alias("collapsed_text"), F.col("_c.had_long_run").alias("had_long_run"))


def split_reviews(text: Column) -> Column:
    """Reviews of a document: parts between boundary tokens, trimmed, empty ones dropped."""
    parts = F.split(F.coalesce(text, F.lit("")), r"(?<!\S)" + BOUNDARY + r"(?!\S)")
    return F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != "")


def clip_documents(collapsed: DataFrame, keep: int = 120, above: int = 140) -> DataFrame:
    reviews = split_reviews(F.col("collapsed_text"))
    d = collapsed.withColumn("_r", reviews).withColumn("_n", F.size("_r"))
    b = keep // 3
    n = F.col("_n")
    mid_start = F.greatest(F.floor(n / 2).cast("int") - F.lit(b // 2), F.lit(0))
    clipped = F.concat(
        F.slice("_r", 1, b),
        F.slice("_r", mid_start + 1, F.lit(b)),
        F.slice("_r", n - F.lit(keep - 2 * b) + 1, F.lit(keep - 2 * b)),
    ) if keep - 2 * b > 0 else F.concat(F.slice("_r", 1, b), F.slice("_r", mid_start + 1, F.lit(b)))
    kept = F.when(n <= above, F.col("_r")).otherwise(clipped)
    d = d.withColumn("_k", kept)
    return d.select(
        "document_id",
        F.array_join("_k", f" {BOUNDARY} ").alias("clipped_text"),
        (n > above).alias("was_clipped"),
        n.cast("int").alias("review_count_before"),
        F.size("_k").cast("int").alias("review_count_after"),
    )


def modeling_tokens(clipped: DataFrame, lex: Lexicon) -> DataFrame:
    """Lemma map, then drop digits and stop words, keep protected or >= 3-character tokens."""
    lemmas, stops, protected = dict(lex.lemmas), frozenset(lex.stops), frozenset(lex.protected)

    def rule(token: str) -> str | None:
        if token == BOUNDARY:
            return token
        token = lemmas.get(token, token)
        dropped = re.fullmatch("[0-9]+", token) or token in stops
        return token if not dropped and (token in protected or len(token) >= 3) else None

    d = clipped.select("document_id", rewrite_tokens(F.col("clipped_text"), rule).alias("_t"))
    return d.where(F.col("_t.token_count") > 0).select(
        "document_id", F.col("_t.text").alias("modeling_text"), F.col("_t.token_count").alias("token_count"))


def clipping_impact(clipped: DataFrame, tokens: DataFrame) -> DataFrame:
    j = clipped.join(tokens.select("document_id", "token_count"), "document_id", "left") \
        .withColumn("token_count", F.coalesce(F.col("token_count"), F.lit(0)))
    share = j.agg(F.avg(F.col("was_clipped").cast("double")).alias("clipped_share"))
    groups = j.withColumn("group", F.when(F.col("was_clipped"), "clipped").otherwise("unclipped"))
    by = groups.groupBy("group").agg(*_impact_aggs())
    overall = j.agg(*_impact_aggs()).withColumn("group", F.lit("all"))
    names = j.sparkSession.createDataFrame([("all",), ("clipped",), ("unclipped",)], "group string")
    out = with_scalars(names.join(by.unionByName(overall), "group", "left"), share)
    return out.select(
        "group", F.coalesce(F.col("document_count"), F.lit(0)).cast("bigint").alias("document_count"),
        "clipped_share", "mean_reviews_before", "mean_reviews_after", "mean_tokens")


def _impact_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("document_count"),
        F.avg(F.col("review_count_before").cast("double")).alias("mean_reviews_before"),
        F.avg(F.col("review_count_after").cast("double")).alias("mean_reviews_after"),
        F.avg(F.col("token_count").cast("double")).alias("mean_tokens"),
    ]


VIEW_DROPS = {
    "broad": (),
    "root_cause": ("transaction", "evaluative"),
    "product_cause": ("transaction", "evaluative", "delivery"),
}


def cause_views(tokens: DataFrame, lex: Lexicon, names: Sequence[str] = tuple(VIEW_DROPS)) -> DataFrame:
    """One row per (document, view): broad, root-cause and product-cause token views, or those of ``names``."""
    parts = []
    for view in names:
        dropped = frozenset(lex.family_terms(*VIEW_DROPS[view]))
        kept = rewrite_tokens(F.col("modeling_text"), lambda token, dropped=dropped: None if token in dropped else token)
        parts.append(F.struct(F.lit(view).alias("view"), kept.alias("t")))
    d = tokens.select("document_id", F.explode(F.array(*parts)).alias("v"))
    return d.select("document_id", "v.view", F.col("v.t.text").alias("view_text"), F.col("v.t.token_count").alias("token_count"))


def cause_view_stats(views: DataFrame) -> DataFrame:
    """Documents of each view that are blank or thin, and their token counts; every view has a row."""
    n = F.col("token_count")
    stats = views.groupBy("view").agg(
        F.count(F.lit(1)).alias("document_count"),
        F.count_if(n == 0).alias("blank_count"),
        F.count_if(n < 30).alias("under_30_count"),
        F.count_if(n < 50).alias("under_50_count"),
        F.avg(n.cast("double")).alias("mean_token_count"),
        F.median(n).alias("median_token_count"),
    )
    names = views.sparkSession.createDataFrame([(v,) for v in VIEW_DROPS], "view string")
    counts = ("document_count", "blank_count", "under_30_count", "under_50_count")
    return names.join(stats, "view", "left").select(
        "view", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "mean_token_count", "median_token_count")


def lexicon_coverage(views: DataFrame, lex: Lexicon) -> DataFrame:
    """Documents per family term and per family, in each view; absent terms count 0."""
    spark = views.sparkSession
    terms = [(fam, t) for fam, ts in lex.families.items() for t in ts]
    all_terms = sorted({t for _, t in terms})
    grid_rows = [(v, fam, t) for v in VIEW_DROPS for fam, t in terms] + \
                [(v, fam, None) for v in VIEW_DROPS for fam in lex.families]
    grid = spark.createDataFrame(grid_rows, "view string, family string, term string")
    fam_of = spark.createDataFrame(terms, "family string, term string")
    hits = views.select(
        "document_id", "view",
        F.explode(F.array_intersect(F.array_distinct(split_tokens(F.col("view_text"))),
                                    _str_array(all_terms))).alias("term"))
    per_term = hits.groupBy("view", "term").agg(F.count(F.lit(1)).alias("n"))
    per_family = hits.join(F.broadcast(fam_of), "term").groupBy("view", "family").agg(
        F.count_distinct("document_id").alias("n"))
    totals = views.groupBy("view").agg(F.count(F.lit(1)).alias("_docs"))
    t_rows = grid.where(F.col("term").isNotNull()).join(per_term, ["view", "term"], "left")
    f_rows = grid.where(F.col("term").isNull()).join(per_family, ["view", "family"], "left")
    out = t_rows.unionByName(f_rows).join(totals, "view", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select("view", "family", "term", n.alias("document_count"),
                      F.try_divide(n.cast("double"), F.col("_docs").cast("double")).alias("document_ratio"))


def corpus_diagnostics(docs: DataFrame, normalized: DataFrame, collapsed: DataFrame, clipped: DataFrame,
                       tokens: DataFrame) -> DataFrame:
    """Per-document word counts through the cleaning stages, retention and residue flags."""
    j = (docs.select("document_id", "analysis_pool_role", "aggregated_text")
         .join(normalized, "document_id", "left")
         .join(collapsed.select("document_id", "had_long_run"), "document_id", "left")
         .join(clipped.select("document_id", "clipped_text", "was_clipped"), "document_id", "left")
         .join(tokens, "document_id", "left"))
    tok = split_tokens(F.col("modeling_text"))
    real = F.filter(tok, lambda t: t != BOUNDARY)
    raw = _words(F.col("aggregated_text"))
    n_tok = F.coalesce(F.col("token_count"), F.lit(0))
    return j.select(
        "document_id", "analysis_pool_role",
        raw.alias("raw_word_count"),
        _words(F.col("normalized_text")).alias("cleaned_word_count"),
        _words(F.col("clipped_text")).alias("clipped_word_count"),
        n_tok.alias("token_count"),
        F.try_divide(F.size(F.array_distinct(real)).cast("double"), n_tok.cast("double")).alias("unique_token_ratio"),
        F.try_divide(n_tok.cast("double"), raw.cast("double")).alias("retention_ratio"),
        (raw < 100).alias("under_100_words"),
        (n_tok < 50).alias("under_50_tokens"),
        "had_long_run", "was_clipped",
        F.size(F.filter(real, lambda t: t.rlike("[0-9]"))).alias("digit_token_residue"),
        F.size(F.filter(real, lambda t: F.length(t) > 30)).alias("overlong_token_residue"),
    ).withColumn("low_retention", F.col("retention_ratio") < 0.40) \
     .withColumn("low_uniqueness", F.col("unique_token_ratio") < 0.20)


def _words(c: Column) -> Column:
    return F.size(split_tokens(c))


# Task code here runs in Python workers; ship it by value so workers need no install.
ship_with_tasks(__name__)
