"""Report-ready cuts of the strategy tables, per-group top-k lists and label counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACTION_LEVELS = ["Highest priority", "Priority review"]


def report_overview(feedback: DataFrame) -> DataFrame:
    return feedback


def executive_overview(feedback: DataFrame, priority: DataFrame) -> DataFrame:
    """Dissatisfaction per category, and the share of it that products needing action hold."""
    n, level = F.col("review_count"), F.col("issue_priority_level")
    low = F.round(F.col("low_rating_ratio") * n).cast("bigint")
    action = level.isin(*ACTION_LEVELS)
    products = priority.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("assessed"), F.count_if(level == ACTION_LEVELS[0]).alias("highest"),
        F.count_if(level == ACTION_LEVELS[1]).alias("review"),
        F.sum(F.when(action, n)).alias("_reviews"), F.sum(F.when(action, low)).alias("_low"))
    j = feedback.select("category_name", F.col("analysis_review_count").alias("review_count"), "average_rating",
                        "low_rating_ratio").join(products, "category_name", "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return j.select(
        "category_name", "review_count", "average_rating", "low_rating_ratio", zero("assessed").alias("assessed_product_count"),
        zero("highest").alias("highest_priority_count"), zero("review").alias("priority_review_count"),
        (zero("_reviews") / n).alias("action_review_share"),
        F.when(low > 0, zero("_low") / low).alias("action_low_rating_share"))


def report_price(behavior: DataFrame) -> DataFrame:
    return behavior.where(F.col("price_interpretation_strength") != "Limited")


def verification_label(verified: F.Column) -> F.Column:
    return F.when(verified == F.lit(True), "Verified purchase") \
        .when(verified == F.lit(False), "Non-verified purchase").otherwise("Unknown verification")


REPORT_TRUST_COLUMNS = [
    "category_name", "verified_purchase", "verified_purchase_label", "rating_group", "review_count",
    "average_helpful_vote", "helpful_vote_presence_ratio", "average_review_text_length",
    "long_review_ratio", "segment_evidence_level",
]


def report_trust(trust: DataFrame) -> DataFrame:
    kept = trust.where(F.col("segment_evidence_level").isin("High", "Moderate"))
    return kept.withColumn("verified_purchase_label", verification_label(F.col("verified_purchase"))) \
        .select(*REPORT_TRUST_COLUMNS)


REPORT_ISSUE_COLUMNS = [
    "category_name", "parent_asin", "product_display_name", "store_display_name", "review_count",
    "average_rating", "low_rating_ratio", "issue_priority_level", "evidence_confidence_level",
    "business_use_caution",
]


def report_issue_actions(priority: DataFrame) -> DataFrame:
    return priority.where(F.col("issue_priority_level").isin(*ACTION_LEVELS)).select(*REPORT_ISSUE_COLUMNS)


def report_content_actions(gaps: DataFrame) -> DataFrame:
    return gaps.where(F.col("content_priority_level").isin(*ACTION_LEVELS))


def report_metadata(metadata: DataFrame) -> DataFrame:
    return metadata


def report_trends(trends: DataFrame) -> DataFrame:
    return trends.where(F.col("is_trend_analysis_eligible"))


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[F.Column], k: int,
                    rank_name: str) -> DataFrame:
    """The first k rows of each group under a total order.

    With a constant k Spark plans this as a grouped limit, so every task keeps
    at most k rows per group before the shuffle, whatever the group's size.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k) \
        .withColumn(rank_name, F.col(rank_name).cast("int"))


def top_products_per_level(priority: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("review_count").desc(), F.col("low_rating_ratio").desc(),
             F.col("average_rating").asc(), F.col("parent_asin").asc()]
    top = top_k_per_group(priority, ["category_name", "issue_priority_level"], order, k, "rank_in_level")
    return top.select("category_name", "issue_priority_level", "rank_in_level", "parent_asin",
                      "product_display_name", "review_count", "low_rating_ratio", "average_rating")


def label_counts(priority: DataFrame, gaps: DataFrame, trends: DataFrame) -> DataFrame:
    """Items per label: products per issue priority, gap type and content priority; months per evidence."""

    def count(df: DataFrame, kind: str, c: str) -> DataFrame:
        return df.groupBy("category_name", F.col(c).alias("label")).agg(
            F.count(F.lit(1)).alias("item_count")
        ).select("category_name", F.lit(kind).alias("label_kind"), "label", "item_count")

    return (
        count(priority, "issue_priority", "issue_priority_level")
        .unionByName(count(gaps, "content_gap_type", "content_gap_type"))
        .unionByName(count(gaps, "content_priority", "content_priority_level"))
        .unionByName(count(trends, "trend_evidence", "trend_evidence_level"))
    )
