"""Business prioritisation: category coverage, peer-relative product priorities
and the category summaries the reports are cut from.

Peer thresholds are exact discrete percentiles per category; they come out as
one row per category and are broadcast back onto the products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.config import ProductThresholds, ReadinessCutoffs, TrustThresholds
from reviewscope.functions.exprs import (
    count_where,
    display_name,
    engagement_metrics,
    level,
    rating_group,
    ratio,
    share_where,
    store_display_name,
)
from reviewscope.operators.stats import discrete_percentiles

SCOPES = ("general", "text", "price", "content")
COVERAGE_LABELS = ("Strong", "Usable", "Limited")


def coverage_summary(readiness: DataFrame, exclusions: DataFrame, months: DataFrame,
                     cutoffs: ReadinessCutoffs = ReadinessCutoffs()) -> DataFrame:
    j = (
        readiness.select("category_name", "total_review_count")
        .join(exclusions.select("category_name", *[f"included_{k}_analysis_review_count" for k in SCOPES]),
              "category_name", "left")
        .join(months, "category_name", "left")
    )
    total = F.col("total_review_count")
    counts = [F.col(f"included_{k}_analysis_review_count").alias(f"{k}_analysis_review_count") for k in SCOPES]
    out = j.select("category_name", "total_review_count", *counts,
                   "total_month_count", "eligible_month_count", "high_confidence_month_count",
                   "first_review_month", "last_review_month")
    out = out.select(
        "category_name", "total_review_count", *[f"{k}_analysis_review_count" for k in SCOPES],
        *[ratio(F.col(f"{k}_analysis_review_count"), total).alias(f"{k}_analysis_coverage_ratio") for k in SCOPES],
        "total_month_count", "eligible_month_count", "high_confidence_month_count",
        "first_review_month", "last_review_month",
    )
    return out.select(
        "*",
        *[level(F.col(f"{k}_analysis_coverage_ratio"), *getattr(cutoffs, k), labels=COVERAGE_LABELS)
          .alias(f"{k}_analysis_coverage_level") for k in SCOPES],
    )


FEEDBACK_COLUMNS = [
    "category_name", "analysis_review_count", "average_rating", "extreme_rating_ratio", "five_star_ratio",
    "one_star_ratio", "low_rating_ratio", "high_rating_ratio", "average_helpful_vote",
    "helpful_vote_presence_ratio", "average_review_text_length", "long_review_ratio",
    "verified_purchase_ratio", "general_analysis_coverage_ratio", "text_analysis_coverage_ratio",
    "price_analysis_coverage_ratio", "content_analysis_coverage_ratio", "total_month_count",
    "eligible_month_count", "high_confidence_month_count", "general_analysis_coverage_level",
    "text_analysis_coverage_level", "price_analysis_coverage_level", "content_analysis_coverage_level",
]


def feedback_summary(general: DataFrame, polar: DataFrame, coverage: DataFrame) -> DataFrame:
    agg = general.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("analysis_review_count"),
        F.avg(F.col("rating").cast("double")).alias("average_rating"),
        *engagement_metrics(),
    )
    p = polar.select("category_name", "extreme_rating_ratio", "five_star_ratio", "one_star_ratio",
                     "low_rating_ratio", "high_rating_ratio")
    c = coverage.select("category_name", *[x for x in FEEDBACK_COLUMNS if "coverage" in x or "month" in x])
    return agg.join(p, "category_name", "left").join(c, "category_name", "left").select(*FEEDBACK_COLUMNS)


PEER_PERCENTS = {
    "count_p75": ("review_count", 75),
    "low_p75": ("low_rating_ratio", 75),
    "low_p90": ("low_rating_ratio", 90),
    "one_star_p75": ("one_star_ratio", 75),
    "rating_p10": ("average_rating", 10),
    "rating_p25": ("average_rating", 25),
    "helpful_p75": ("helpful_vote_presence_ratio", 75),
}


def peer_thresholds(peers: DataFrame, spec=PEER_PERCENTS) -> DataFrame:
    """One row per category with every peer percentile of ``spec``."""
    by_col: dict[str, dict[str, int]] = {}
    for name, (c, p) in spec.items():
        by_col.setdefault(c, {})[name] = p
    out = None
    for c, pcts in by_col.items():
        part = discrete_percentiles(peers, ["category_name"], c, pcts)
        out = part if out is None else out.join(part, "category_name", "full")
    return out


def issue_priority(eligibility: DataFrame, coverage: DataFrame,
                   t: ProductThresholds = ProductThresholds()) -> DataFrame:
    """Peer-relative issue priority of every product with at least ``t.eligible`` reviews."""
    peers = eligibility.where(F.col("review_count") >= t.eligible)
    cuts = F.broadcast(peer_thresholds(peers))
    cov = F.broadcast(coverage.select("category_name", F.col("content_analysis_coverage_level").alias("_cov")))
    j = peers.join(cuts, "category_name", "left").join(cov, "category_name", "left")
    n, low, one, rating, helpful = (F.col(c) for c in (
        "review_count", "low_rating_ratio", "one_star_ratio", "average_rating", "helpful_vote_presence_ratio"))
    title = F.col("product_title")
    highest = (
        (n >= t.high_confidence) & (n >= F.col("count_p75")) & (low >= F.col("low_p90"))
        & ((one >= F.col("one_star_p75")) | (rating <= F.col("rating_p10")))
        & (helpful >= F.col("helpful_p75"))
    )
    review = (low >= F.col("low_p75")) & (rating <= F.col("rating_p25"))
    priority = F.when(F.coalesce(highest, F.lit(False)), "Highest priority") \
        .when(F.coalesce(review, F.lit(False)), "Priority review").otherwise("Monitor")
    evidence = F.when(
        (n >= t.high_confidence) & (F.col("text_analysis_ready_ratio") >= 0.80) & title.isNotNull(), "High"
    ).otherwise("Moderate")
    covered = F.col("_cov").isin("Strong", "Usable")
    ident = F.when(title.isNotNull() & F.coalesce(covered, F.lit(False)), "High") \
        .when(title.isNotNull(), "Moderate").otherwise("Low")
    caution = F.when(F.coalesce(F.col("_cov"), F.lit("Limited")) == "Limited", "Limited category metadata") \
        .when(title.isNull(), "Missing product title").otherwise("None")
    basis = (
        F.when(F.coalesce(highest, F.lit(False)),
               "High volume with top-decile low ratings and high helpful engagement among peers")
        .when(F.coalesce(review, F.lit(False)),
              "Low-rating share in the top quartile with a bottom-quartile mean rating among peers")
        .otherwise("Within normal peer range")
    )
    return j.select(
        "category_name", "parent_asin",
        display_name(title, F.col("parent_asin")).alias("product_display_name"),
        store_display_name(F.col("store_name")).alias("store_display_name"),
        "review_count", "average_rating", "low_rating_ratio", "text_analysis_ready_ratio",
        priority.alias("issue_priority_level"),
        evidence.alias("evidence_confidence_level"),
        ident.alias("product_identification_quality"),
        caution.alias("business_use_caution"),
        basis.alias("priority_basis"),
        "one_star_ratio", "helpful_vote_presence_ratio",
    )


PRICE_BAND_ORDER = {"Budget": 1, "Lower mid": 2, "Upper mid": 3, "Premium": 4, "Very premium": 5}


def price_behavior(bands: DataFrame, coverage: DataFrame) -> DataFrame:
    order = F.lit(99)
    for name, i in reversed(PRICE_BAND_ORDER.items()):
        order = F.when(F.col("price_band") == name, i).otherwise(order)
    cov = coverage.select("category_name", "price_analysis_coverage_ratio", "price_analysis_coverage_level")
    j = bands.join(F.broadcast(cov), "category_name", "left")
    r = F.col("price_analysis_coverage_ratio")
    strength = F.when(r >= 0.70, "Strong").when(r >= 0.50, "Usable with caution").otherwise("Limited")
    return j.select(
        "category_name", "price_band", order.cast("int").alias("price_band_order"),
        *[c for c in bands.columns if c not in ("category_name", "price_band")],
        "price_analysis_coverage_ratio", "price_analysis_coverage_level",
        strength.alias("price_interpretation_strength"),
    )


def trust_summary(behavior: DataFrame, t: TrustThresholds = TrustThresholds()) -> DataFrame:
    """Verification x rating behaviour rolled up to rating groups with count-weighted means."""
    n = F.col("review_count")
    g = behavior.withColumn("rating_group", rating_group(F.col("rating")))
    agg = g.groupBy("category_name", "verified_purchase", "rating_group").agg(
        F.sum(n).cast("bigint").alias("review_count"),
        *[_weighted_mean(c) for c in ("average_helpful_vote", "helpful_vote_presence_ratio",
                                       "average_review_text_length", "long_review_ratio")],
    )
    rc = F.col("review_count")
    return agg.select(
        "*",
        F.when(rc >= t.high, "High").when(rc >= t.moderate, "Moderate").otherwise("Limited")
        .alias("segment_evidence_level"),
    )


def _weighted_mean(c: str) -> F.Column:
    n = F.col("review_count")
    return ratio(F.sum(n * F.col(c)), F.sum(n)).alias(c)


SUPPORT_FLAGS = {
    "title": "has_usable_product_title",
    "store": "has_usable_store",
    "features": "has_usable_features",
    "description": "has_usable_description",
    "details": "has_usable_details",
}


def minimum_support() -> F.Column:
    return F.col("has_usable_product_title") & (
        F.col("has_usable_features") | F.col("has_usable_description") | F.col("has_usable_details"))


def rich_support() -> F.Column:
    return F.col("has_usable_product_title") & (F.col("has_usable_features") | F.col("has_usable_description"))


def _support_columns() -> dict[str, F.Column]:
    out = {k: F.col(c) for k, c in SUPPORT_FLAGS.items()}
    out["minimum_support"] = minimum_support()
    out["rich_support"] = rich_support()
    return out


def metadata_summary(general: DataFrame, coverage: DataFrame) -> DataFrame:
    """Usable metadata by review and by reviewed product, per category, from the product flags on the reviews."""
    reviewed = general.select("category_name", "parent_asin", *[c.alias(k) for k, c in _support_columns().items()])
    names = list(_support_columns())
    by_review = reviewed.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("review_count"),
        *[count_where(F.col(k)).alias(f"reviews_with_{k}") for k in names],
    )
    per_product = reviewed.groupBy("category_name", "parent_asin").agg(
        *[F.max(F.col(k).cast("int")).alias(k) for k in names]
    )
    by_product = per_product.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("reviewed_product_count"),
        *[count_where(F.col(k) == 1).alias(f"products_with_{k}") for k in names],
    )
    cov = coverage.select("category_name", "total_review_count", "content_analysis_review_count")
    j = by_review.join(by_product, "category_name", "left").join(cov, "category_name", "left")
    return j.select(
        "category_name", "review_count", *[f"reviews_with_{k}" for k in names],
        ratio(F.col("reviews_with_rich_support"), F.col("review_count")).alias("rich_support_review_ratio"),
        "reviewed_product_count", *[f"products_with_{k}" for k in names],
        ratio(F.col("products_with_rich_support"), F.col("reviewed_product_count")).alias("rich_support_product_ratio"),
        (F.col("total_review_count") - F.col("content_analysis_review_count")).cast("bigint")
        .alias("content_excluded_review_count"),
    )


CONTENT_PEER_PERCENTS = {
    "count_p75": ("review_count", 75),
    "low_p75": ("low_rating_ratio", 75),
    "low_p90": ("low_rating_ratio", 90),
    "rating_p25": ("average_rating", 25),
    "helpful_p75": ("helpful_vote_presence_ratio", 75),
}


def content_gap_priority(general: DataFrame, coverage: DataFrame, metadata: DataFrame) -> DataFrame:
    """Content gap type, peer-relative content priority and evidence for every reviewed product."""
    r = F.col("rating")
    metrics = general.groupBy("category_name", "parent_asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(r.cast("double")).alias("average_rating"),
        share_where(r.isin(1, 2)).alias("low_rating_ratio"),
        share_where(F.col("helpful_vote_clean") > 0).alias("helpful_vote_presence_ratio"),
        ratio(count_where(F.col("is_text_analysis_ready")), F.count(F.lit(1))).alias("text_analysis_ready_ratio"),
        F.bool_or("has_usable_product_title").alias("_title"),
        F.bool_or(minimum_support()).alias("_min"), F.bool_or(rich_support()).alias("_rich"),
    )
    cov = coverage.select("category_name", F.col("content_analysis_coverage_level").alias("_cov"))
    meta = metadata.select("category_name", F.col("rich_support_product_ratio").alias("_rich_ratio"))
    j = metrics.join(F.broadcast(cov), "category_name", "left").join(F.broadcast(meta), "category_name", "left")
    covered = F.coalesce(F.col("_cov").isin("Strong", "Usable"), F.lit(False))
    peers = j.where(covered)
    cuts = peer_thresholds(peers, CONTENT_PEER_PERCENTS)
    j = j.join(F.broadcast(cuts), "category_name", "left")
    n, low, rating, helpful, ready = (F.col(c) for c in (
        "review_count", "low_rating_ratio", "average_rating", "helpful_vote_presence_ratio",
        "text_analysis_ready_ratio"))
    has_title = F.coalesce(F.col("_title"), F.lit(False))
    has_min = F.coalesce(F.col("_min"), F.lit(False))
    has_rich = F.coalesce(F.col("_rich"), F.lit(False))
    rich_gap = ~has_rich & F.coalesce(F.col("_rich_ratio") >= 0.70, F.lit(False))
    limited = ~covered
    gap = F.when(~has_title, "Missing title").when(~has_min, "Missing minimum support") \
        .when(~has_rich, "Missing rich support").otherwise("None")
    highest = F.coalesce(
        (n >= 250) & (n >= F.col("count_p75")) & (low >= F.col("low_p90")) & (helpful >= F.col("helpful_p75"))
        & (ready >= 0.80) & rich_gap, F.lit(False))
    review = F.coalesce(
        (n >= 100) & (low >= F.col("low_p75")) & (rating <= F.col("rating_p25")) & (~has_min | rich_gap),
        F.lit(False))
    caution = limited | ~has_title
    priority = F.when(caution, "Use with caution").when(highest, "Highest priority") \
        .when(review, "Priority review").otherwise("Monitor")
    high_ev = F.coalesce((n >= 250) & (helpful >= F.col("helpful_p75")) & (ready >= 0.80), F.lit(False))
    evidence = F.when(limited, "Low").when(high_ev, "High").when(n >= 100, "Moderate").otherwise("Low")
    basis = (
        F.when(limited, "Category content coverage is limited, so content gaps are not ranked")
        .when(~has_title, "Product has no usable title")
        .when(highest, "High-volume product with top-decile low ratings and a rich-content gap")
        .when(review, "Low-rated product with missing minimum support or a rich-content gap")
        .otherwise("No content action beyond monitoring")
    )
    return j.select(
        "category_name", "parent_asin", "review_count",
        gap.alias("content_gap_type"), priority.alias("content_priority_level"),
        evidence.alias("content_evidence_level"), basis.alias("content_basis"),
    )


TREND_COLUMNS = [
    "average_rating_3_month_moving_average", "low_rating_ratio_3_month_moving_average",
    "helpful_vote_presence_ratio_3_month_moving_average", "long_review_ratio_3_month_moving_average",
]


def trend_summary(eligibility: DataFrame, trends: DataFrame) -> DataFrame:
    """Every category-month with its moving means (NULL when ineligible) and an evidence level."""
    t = trends.select(F.col("category_name").alias("_cat"), F.col("review_month").alias("_month"), *TREND_COLUMNS)
    cond = eligibility["category_name"].eqNullSafe(t["_cat"]) & eligibility["review_month"].eqNullSafe(t["_month"])
    j = eligibility.join(t, cond, "left")
    ev = F.when(F.col("is_high_confidence_trend_period"), "High") \
        .when(F.col("is_trend_analysis_eligible"), "Moderate").otherwise("Low")
    return j.select(*eligibility.columns, *TREND_COLUMNS, ev.alias("trend_evidence_level"))
