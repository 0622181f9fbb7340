"""Text foundation and balanced sampling for one category.

General-scope reviews are tokenised, labelled with cohort, price band and
product priority, and the eligible ones are sampled so that dissatisfied and
satisfied cohorts get equal review budgets per stratum. Samples are then
joined into documents of bounded size and capped at the stratum targets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.config import SamplingSettings
from reviewscope.functions.exprs import (
    clean_text,
    contains_url,
    display_name,
    md5_order_key,
    rating_group,
    sentiment_cohort,
    store_display_name,
)
from reviewscope.functions.workers import ship_with_tasks
from reviewscope.operators.ranking import rank_in_hash_order
from reviewscope.operators.signals import band_cuts, with_price_band

STRATUM = ["verified_purchase", "price_band", "issue_priority_level"]
GROUP = ["sentiment_cohort", *STRATUM, "parent_asin"]
BOUNDARY = "review_boundary"
ROLE_BY_COHORT = {"Dissatisfaction": "Topic modeling target", "Satisfaction": "Comparison baseline"}
BELOW_EVIDENCE = "Below product evidence threshold"


# -- tokens inside a task ------------------------------------------------------------------
TOKENS_SCHEMA = "text string, token_count int, alphabetic_token_count int"
LETTERS, DIGITS = b"abcdefghijklmnopqrstuvwxyz", b"0123456789"
KEEP_TOKENS = bytes(c if c in LETTERS + DIGITS + b"\n" else 32 for c in range(256))
KEEP_LETTERS = bytes(c if c in LETTERS + b"\n" else 32 for c in range(256))


def find_tokens(texts: pd.Series) -> pd.DataFrame:
    """The [a-z0-9] tokens of each text joined by spaces, their number, and that of runs of two or more letters.

    All texts of a batch are searched as one string with a text per line, so none may hold a line feed.
    """
    joined = "\n".join(texts.fillna("")).encode()
    tokens = [line.split() for line in joined.translate(KEEP_TOKENS).split(b"\n")][:len(texts)]
    letters = [line.split() for line in joined.translate(KEEP_LETTERS).split(b"\n")][:len(texts)]
    found = pd.DataFrame({
        "text": [b" ".join(t).decode() for t in tokens],
        "token_count": np.array([len(t) for t in tokens], dtype=np.int32),
        "alphabetic_token_count": np.array([sum(len(run) > 1 for run in runs) for runs in letters], dtype=np.int32)})
    found["text"] = found["text"].where(texts.notna().to_numpy(), None)
    return found


def tokenize_reviews(general: DataFrame, category: str) -> DataFrame:
    """Normalised text, [a-z0-9] tokens and the modelling-candidate flag for one category."""
    g = general.where(F.col("category_name") == category)
    t = F.col("review_text_clean")
    # The text is clean already, so only texts that lose a URL are cleaned again.
    no_url = F.when(contains_url(t), clean_text(F.regexp_replace(t, r"(https?://|www\.)[^ ]*", " "))).otherwise(t)
    g = g.withColumn("review_text_normalized", F.lower(no_url))
    g = g.withColumn("_found", F.pandas_udf(find_tokens, TOKENS_SCHEMA)("review_text_normalized"))
    n_tok, n_alpha = F.col("_found.token_count"), F.col("_found.alphabetic_token_count")
    return g.select(
        "*",
        F.col("_found.text").alias("review_text_for_modeling"),
        n_tok.alias("token_count"),
        n_alpha.alias("alphabetic_token_count"),
        F.coalesce(F.col("review_text_normalized").rlike("[0-9]"), F.lit(False)).alias("contains_digits"),
        F.coalesce(F.col("review_text_clean").rlike(r"[^\x00-\x7F]"), F.lit(False)).alias("contains_non_ascii"),
        (F.col("review_text_normalized").isNotNull() & (F.col("review_text_length") >= 30) & (n_tok >= 5)
         & (n_alpha >= 3) & ~F.col("is_symbol_only_text")).alias("is_text_modeling_candidate"),
    ).drop("_found")


def text_foundation(tokens: DataFrame, priority: DataFrame) -> DataFrame:
    """Cohort, rating group, review-weighted price band, product priority and first exclusion reason."""
    priced = tokens.where(F.col("has_usable_price"))
    cuts = band_cuts(priced)
    banded = with_price_band(tokens, cuts)
    banded = banded.withColumn(
        "price_band", F.when(F.col("has_usable_price"), F.col("price_band"))
    )
    pr = priority.select(
        "category_name", "parent_asin",
        F.col("issue_priority_level").alias("_priority"),
        F.col("evidence_confidence_level").alias("_evidence"),
    )
    j = banded.join(pr, ["category_name", "parent_asin"], "left")
    r = F.col("rating")
    cohort = sentiment_cohort(r)
    level = F.coalesce(F.col("_priority"), F.lit(BELOW_EVIDENCE))
    reason = (
        F.when(cohort == "Neutral", "Not target sentiment cohort")
        .when(F.col("price_band").isNull(), "Price unavailable")
        .when(level == BELOW_EVIDENCE, BELOW_EVIDENCE)
        .when(~F.col("is_text_modeling_candidate"), "Not text-modeling eligible")
    )
    return j.select(
        "*",
        rating_group(r).alias("rating_group"),
        cohort.alias("sentiment_cohort"),
        level.alias("issue_priority_level"),
        F.coalesce(F.col("_evidence"), F.lit("Low")).alias("issue_evidence_confidence_level"),
        reason.alias("comparison_exclusion_reason"),
    ).drop("_priority", "_evidence")


def modeling_scope(foundation: DataFrame) -> DataFrame:
    return foundation.where(F.col("comparison_exclusion_reason").isNull())


def _product_groups(scope: DataFrame, min_reviews: int) -> DataFrame:
    return (
        scope.where(F.col("verified_purchase").isNotNull())
        .groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_reviews)
    )


def allocate_strata(scope: DataFrame, s: SamplingSettings = SamplingSettings()) -> DataFrame:
    """Pair cohort capacities per stratum, grade strata and allocate the review budget."""
    groups = _product_groups(scope, s.reviews_per_group)
    per = groups.groupBy("sentiment_cohort", *STRATUM).agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("capacity"))
    d = per.where(F.col("sentiment_cohort") == "Dissatisfaction").select(
        *STRATUM, F.col("groups").alias("dissatisfaction_product_group_count"),
        F.col("capacity").alias("dissatisfaction_review_capacity"))
    sat = per.where(F.col("sentiment_cohort") == "Satisfaction").select(
        *STRATUM, F.col("groups").alias("satisfaction_product_group_count"),
        F.col("capacity").alias("satisfaction_review_capacity"))
    paired = d.join(sat, STRATUM, "full")
    paired = paired.select(*STRATUM, *[_zero(c) for c in (
        "dissatisfaction_product_group_count", "dissatisfaction_review_capacity",
        "satisfaction_product_group_count", "satisfaction_review_capacity")])
    cap = F.least(F.col("dissatisfaction_review_capacity"), F.col("satisfaction_review_capacity"))
    paired = paired.withColumn("balanced_review_capacity", cap.cast("bigint"))
    evidence = (
        F.when((F.col("dissatisfaction_product_group_count") < s.groups_per_stratum)
               | (F.col("satisfaction_product_group_count") < s.groups_per_stratum), "Limited")
        .when(F.col("balanced_review_capacity") < s.stratum_capacity, "Comparison thin")
        .otherwise("Usable")
    )
    paired = paired.withColumn("stratum_evidence_level", evidence).where(F.col("balanced_review_capacity") > 0)
    # The strata table is small (strata x cohorts), so one whole-table window gives the usable total.
    usable = F.sum(F.when(F.col("stratum_evidence_level") == "Usable", F.col("balanced_review_capacity")))
    out = paired.withColumn("_usable_capacity", usable.over(Window.partitionBy()))
    target = F.round(F.lit(float(s.budget)) * F.col("balanced_review_capacity") / F.col("_usable_capacity"), 0)
    return out.select(
        *STRATUM, "dissatisfaction_product_group_count", "dissatisfaction_review_capacity",
        "satisfaction_product_group_count", "satisfaction_review_capacity", "balanced_review_capacity",
        "stratum_evidence_level", target.cast("bigint").alias("target_review_count_per_sentiment"),
        (F.col("stratum_evidence_level") == "Usable").alias("is_selected_for_modeling"),
    )


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def review_order_key() -> F.Column:
    return md5_order_key(
        F.col("parent_asin"), F.col("asin"), F.col("user_id"),
        F.date_format(F.col("review_date"), "yyyy-MM-dd"), F.col("review_text_for_modeling"),
    )


def sample_reviews(scope: DataFrame, strata: DataFrame, s: SamplingSettings = SamplingSettings()) -> DataFrame:
    """Each product group's quota of reviews, in ascending MD5 order, within selected strata."""
    selected = strata.where(F.col("is_selected_for_modeling") & (F.col("target_review_count_per_sentiment") > 0)) \
        .select(*STRATUM, F.col("target_review_count_per_sentiment").alias("_target"))
    groups = _product_groups(scope, s.reviews_per_group)
    w = Window.partitionBy("sentiment_cohort", *STRATUM)
    groups = groups.join(F.broadcast(selected), STRATUM).withColumn("_total", F.sum("n").over(w))
    quota = F.least(F.col("n"), F.ceil(F.col("_target") * F.col("n") / F.col("_total")))
    groups = groups.select(*GROUP, quota.cast("bigint").alias("target_review_count_for_product"))
    rows = scope.join(groups, GROUP).withColumn("_h", review_order_key())
    ranked = rank_in_hash_order(
        rows, GROUP, "_h",
        [F.col("review_timestamp_ms").asc_nulls_first(), F.col("asin").asc_nulls_first(),
         F.col("user_id").asc_nulls_first(), F.col("review_text_for_modeling").asc_nulls_first()],
        limit_col="target_review_count_for_product", rank_name="review_rank_in_product_stratum",
    )
    return ranked.drop("_h")


def group_descriptors(scope: DataFrame) -> DataFrame:
    """Size and means of every (cohort, stratum, product) group of the modelling scope."""
    return scope.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(F.col("rating").cast("double")).alias("average_rating"),
        F.avg(F.coalesce(F.col("helpful_vote_clean"), F.lit(0)).cast("double")).alias("average_helpful_vote"),
        F.avg(F.col("review_text_length").cast("double")).alias("average_review_text_length"),
    )


def build_documents(sample: DataFrame, scope: DataFrame, products: DataFrame, category: str,
                    cap: int = SamplingSettings.chunk_size) -> DataFrame:
    """Sampled reviews joined into documents of at most ``cap`` reviews, in rank order."""
    chunked = sample.withColumn(
        "document_chunk_number", F.ceil(F.col("review_rank_in_product_stratum") / F.lit(cap)).cast("int"))
    docs = chunked.groupBy(*GROUP, "document_chunk_number").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("review_rank_in_product_stratum").alias("r"),
            F.coalesce(F.col("review_text_for_modeling"), F.lit("")).alias("t")))).alias("_parts"),
        F.count(F.lit(1)).alias("sampled_review_count"),
    )
    docs = docs.withColumn("aggregated_text", F.array_join(F.transform("_parts", lambda p: p["t"]),
                                                           f" {BOUNDARY} ")).drop("_parts")
    desc = group_descriptors(scope)
    names = products.where(F.col("category_name") == category).select(
        "parent_asin",
        display_name(F.col("product_title_clean"), F.col("parent_asin")).alias("product_display_name"),
        store_display_name(F.col("store_clean")).alias("store_display_name"),
    )
    j = docs.join(desc, GROUP, "left").join(names, "parent_asin", "left")
    doc_id = F.concat_ws(
        "|", F.col("sentiment_cohort"), F.when(F.col("verified_purchase"), "true").otherwise("false"),
        F.col("price_band"), F.col("issue_priority_level"), F.col("parent_asin"),
        F.concat(F.lit("chunk_"), F.col("document_chunk_number").cast("string")),
    )
    return j.select(
        doc_id.alias("document_id"), "sentiment_cohort", "verified_purchase", "price_band",
        "issue_priority_level", "parent_asin", "document_chunk_number", "product_display_name",
        "store_display_name", F.col("sampled_review_count").cast("bigint"), F.col("review_count").cast("bigint"),
        (F.col("sampled_review_count") / F.col("review_count")).alias("sampled_review_ratio"),
        "average_rating", "average_helpful_vote", "average_review_text_length", "aggregated_text",
    )


def cap_documents(documents: DataFrame, strata: DataFrame) -> DataFrame:
    """Keep documents, in MD5 order of their id, while the reviews before them stay under the target.

    Only ids and review counts are put in order; the texts are joined to the ids that stay.
    """
    t = strata.select(*STRATUM, F.col("target_review_count_per_sentiment").alias("_target"))
    j = documents.select("document_id", "sentiment_cohort", *STRATUM, "sampled_review_count") \
        .join(F.broadcast(t), STRATUM, "left").withColumn("_h", F.md5(F.col("document_id")))
    w = Window.partitionBy("sentiment_cohort", *STRATUM).orderBy("_h", "document_id")
    before = F.coalesce(F.sum("sampled_review_count").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    j = j.withColumn("_before", before).withColumn("document_rank_in_stratum", F.row_number().over(w).cast("int"))
    kept = j.where(F.col("_before") < F.col("_target")).select("document_id", "document_rank_in_stratum")
    role = F.when(F.col("sentiment_cohort") == "Dissatisfaction", ROLE_BY_COHORT["Dissatisfaction"]) \
        .when(F.col("sentiment_cohort") == "Satisfaction", ROLE_BY_COHORT["Satisfaction"])
    return documents.join(kept, "document_id").select(
        "document_id", role.alias("analysis_pool_role"),
        *[c for c in documents.columns if c != "document_id"],
        "document_rank_in_stratum", F.length("aggregated_text").cast("int").alias("aggregated_text_length"),
    )


# Task code here runs in Python workers; ship it by value so workers need no install.
ship_with_tasks(__name__)
