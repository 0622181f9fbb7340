"""Behavioural signals: monthly series, product risk and price bands.

Inputs are analysis scopes. All grouping keys are low-cardinality (category,
month, product), so each signal is one partial-plus-final aggregate; the
only windows run over already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.config import MonthThresholds, ProductThresholds, ReadinessCutoffs
from reviewscope.functions.exprs import (
    count_where,
    engagement_metrics,
    level,
    price_band,
    ratio,
    share_where,
)
from reviewscope.operators.stats import dense_ranks, discrete_percentiles

BAND_PERCENTS = {"p25": 25, "p50": 50, "p75": 75, "p95": 95}


def readiness_levels(readiness: DataFrame, cutoffs: ReadinessCutoffs = ReadinessCutoffs()) -> DataFrame:
    """High / Moderate / Low per scope from the readiness ratios."""
    return readiness.select(
        "*",
        *[
            level(F.col(f"{k}_analysis_readiness_ratio"), *getattr(cutoffs, k)).alias(f"{k}_analysis_readiness_level")
            for k in ("general", "text", "price", "content")
        ],
    )


def monthly_signals(general: DataFrame) -> DataFrame:
    r = F.col("rating")
    return general.groupBy("category_name", "review_month").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(r.cast("double")).alias("average_rating"),
        share_where(r.isin(1, 2)).alias("low_rating_ratio"),
        share_where(r.isin(4, 5)).alias("high_rating_ratio"),
        *engagement_metrics(),
    ).select(
        "category_name", "review_month", "review_count", "average_rating", "low_rating_ratio",
        "high_rating_ratio", "average_helpful_vote", "helpful_vote_presence_ratio",
        "long_review_ratio", "verified_purchase_ratio",
    )


def monthly_eligibility(monthly: DataFrame, t: MonthThresholds = MonthThresholds()) -> DataFrame:
    n = F.col("review_count")
    return monthly.select(
        "*",
        F.when(n >= t.high_confidence, "High").when(n >= t.eligible, "Moderate")
        .when(n >= t.low, "Low").otherwise("Very low").alias("monthly_sample_size_band"),
        (n >= t.eligible).alias("is_trend_analysis_eligible"),
        (n >= t.high_confidence).alias("is_high_confidence_trend_period"),
    )


def month_coverage(eligibility: DataFrame) -> DataFrame:
    return eligibility.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("total_month_count"),
        count_where(F.col("is_trend_analysis_eligible")).alias("eligible_month_count"),
        count_where(F.col("is_high_confidence_trend_period")).alias("high_confidence_month_count"),
        F.min("review_month").alias("first_review_month"),
        F.max("review_month").alias("last_review_month"),
    )


MOVING_METRICS = ["average_rating", "low_rating_ratio", "helpful_vote_presence_ratio", "long_review_ratio"]


def monthly_trends(eligibility: DataFrame) -> DataFrame:
    """Mean over the current and up to two preceding eligible months (rows, not calendar months)."""
    w = Window.partitionBy("category_name").orderBy(F.col("review_month").asc_nulls_first()).rowsBetween(-2, 0)
    eligible = eligibility.where(F.col("is_trend_analysis_eligible"))
    return eligible.select(
        "*", *[F.avg(m).over(w).alias(f"{m}_3_month_moving_average") for m in MOVING_METRICS]
    )


def product_signals(general: DataFrame, floor: int = ProductThresholds.floor) -> DataFrame:
    """Per-product rating, engagement and text-ready metrics, for products with >= floor reviews."""
    r = F.col("rating")
    agg = general.groupBy("category_name", "parent_asin").agg(
        F.max("product_title_clean").alias("product_title"),
        F.max("store_clean").alias("store_name"),
        F.max("price_amount").alias("price_amount"),
        F.count(F.lit(1)).alias("review_count"),
        F.avg(r.cast("double")).alias("average_rating"),
        share_where(r.isin(1, 2)).alias("low_rating_ratio"),
        share_where(r == 1).alias("one_star_ratio"),
        *engagement_metrics(),
        count_where(F.col("is_text_analysis_ready")).alias("text_analysis_ready_review_count"),
    )
    return agg.where(F.col("review_count") >= floor).select(
        "category_name", "parent_asin", "product_title", "store_name", "price_amount", "review_count",
        "average_rating", "low_rating_ratio", "one_star_ratio", "average_helpful_vote",
        "helpful_vote_presence_ratio", "average_review_text_length", "long_review_ratio",
        "verified_purchase_ratio", "text_analysis_ready_review_count",
    )


def product_eligibility(signals: DataFrame, t: ProductThresholds = ProductThresholds()) -> DataFrame:
    n = F.col("review_count")
    return signals.select(
        "*",
        ratio(F.col("text_analysis_ready_review_count"), n).alias("text_analysis_ready_ratio"),
        F.when(n >= t.very_high, "Very high").when(n >= t.high_confidence, "High")
        .when(n >= t.eligible, "Moderate").otherwise("Low").alias("product_sample_size_band"),
        (n >= t.eligible).alias("is_product_analysis_eligible"),
        (n >= t.high_confidence).alias("is_high_confidence_product_analysis_eligible"),
    )


RISK_WEIGHTS = {
    "low_rating_ratio": 0.35,
    "one_star_ratio": 0.20,
    "helpful_vote_presence_ratio": 0.15,
    "long_review_ratio": 0.15,
}
RATING_GAP_WEIGHT = 0.15


def risk_score() -> F.Column:
    s = F.lit(0.0)
    for c, w in RISK_WEIGHTS.items():
        s = s + F.lit(w) * F.col(c)
    return s + F.lit(RATING_GAP_WEIGHT) * (F.lit(1.0) - F.col("average_rating") / F.lit(5.0))


def risk_ranking(eligibility: DataFrame) -> DataFrame:
    """Dense rank of eligible products by risk score (rounded to 12 places), then review count."""
    e = eligibility.where(F.col("is_product_analysis_eligible")).withColumn("product_risk_score", risk_score())
    ranked = dense_ranks(e, ["category_name"], F.round("product_risk_score", 12), F.col("review_count"), "category_risk_rank")
    return ranked.select(
        "category_name", "parent_asin", "review_count", "low_rating_ratio", "one_star_ratio",
        "helpful_vote_presence_ratio", "long_review_ratio", "average_rating", "product_risk_score", "category_risk_rank",
    )


def band_cuts(df: DataFrame, group_cols=("category_name",)) -> DataFrame:
    """Review-weighted discrete p25/p50/p75/p95 of price per group."""
    return discrete_percentiles(df, list(group_cols), "price_amount", BAND_PERCENTS)


def with_price_band(df: DataFrame, cuts: DataFrame, group_cols=("category_name",)) -> DataFrame:
    """Attach the price band; ``cuts`` has one row per group, so it is broadcast."""
    j = df.join(F.broadcast(cuts), list(group_cols), "left")
    band = price_band(F.col("price_amount"), F.col("p25"), F.col("p50"), F.col("p75"), F.col("p95"))
    return j.withColumn("price_band", band).drop(*BAND_PERCENTS.keys())


def price_band_summary(price_scope: DataFrame) -> DataFrame:
    banded = with_price_band(price_scope, band_cuts(price_scope))
    r = F.col("rating")
    return banded.groupBy("category_name", "price_band").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(r.cast("double")).alias("average_rating"),
        share_where(r.isin(1, 2)).alias("low_rating_ratio"),
        share_where(r == 1).alias("one_star_ratio"),
        *engagement_metrics(),
    ).select(
        "category_name", "price_band", "review_count", "average_rating", "low_rating_ratio",
        "one_star_ratio", "average_helpful_vote", "helpful_vote_presence_ratio",
        "average_review_text_length", "long_review_ratio", "verified_purchase_ratio",
    )


def verified_behavior(general: DataFrame) -> DataFrame:
    return general.groupBy("category_name", "verified_purchase", "rating").agg(
        F.count(F.lit(1)).alias("review_count"),
        *engagement_metrics(verified=None),
    )


def polarization(general: DataFrame) -> DataFrame:
    r = F.col("rating")
    return general.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("review_count"),
        share_where(r.isin(1, 5)).alias("extreme_rating_ratio"),
        share_where(r == 5).alias("five_star_ratio"),
        share_where(r == 1).alias("one_star_ratio"),
        share_where(r.isin(1, 2)).alias("low_rating_ratio"),
        share_where(r.isin(4, 5)).alias("high_rating_ratio"),
        F.avg(F.coalesce(F.col("helpful_vote_clean"), F.lit(0)).cast("double")).alias("average_helpful_vote"),
    )
