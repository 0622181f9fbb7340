"""Query entry points for the catalogue, profile, base, signal, priority and report tables.

Each function takes a Spark session and the folder that holds the source
tables, and returns the finished table as a lazy DataFrame with its published
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators import base as B
from reviewscope.operators import catalog as C
from reviewscope.operators import profile as P
from reviewscope.operators import reports as R
from reviewscope.plans.stages import ReviewStages, stages_for_run
from reviewscope.sources.landing import read_versioned
from reviewscope.sources.sinks import publish, published_root


def stages(spark: SparkSession, root: str) -> ReviewStages:
    return stages_for_run(spark, root, "analysis")


# -- catalogue -----------------------------------------------------------------
def core_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The core review table, written partitioned by month and clustered by category, product and variant."""
    s = stages(spark, root)
    return s.materialize(s.core_reviews.select(*C.CORE_REVIEW_COLUMNS), "core_reviews", ["review_month"],
                         ["category_name", "parent_asin", "asin"])


def core_products(spark: SparkSession, root: str) -> DataFrame:
    """The core product table, one row per (category, product), clustered by category and product."""
    return stages(spark, root).core_products.select(*C.CORE_PRODUCT_COLUMNS)


def taxonomy_census(spark: SparkSession, root: str) -> DataFrame:
    return C.taxonomy_census(stages(spark, root).core_products)


def filtered_category_products(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).filtered_products


def filtered_category_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews of kept products, written partitioned by month and clustered by category, product and variant."""
    return stages(spark, root).filtered_reviews


def product_retention(spark: SparkSession, root: str) -> DataFrame:
    s = stages(spark, root)
    return C.product_retention(s.core_products, s.filtered_products)


def review_retention(spark: SparkSession, root: str) -> DataFrame:
    s = stages(spark, root)
    return C.review_retention(s.core_reviews, s.filtered_products, s.filtered_reviews)


# -- profiles --------------------------------------------------------------------
def profile_reviews_overview(spark: SparkSession, root: str) -> DataFrame:
    s = stages(spark, root)
    return s.materialize(P.review_overview(s.filtered_reviews), "profile_reviews_overview")


def profile_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return P.rating_distribution(stages(spark, root).filtered_reviews)


def profile_text_quality(spark: SparkSession, root: str) -> DataFrame:
    return P.text_quality(stages(spark, root).filtered_reviews)


def profile_products_quality(spark: SparkSession, root: str) -> DataFrame:
    return P.product_quality(stages(spark, root).filtered_products)


def profile_join_quality(spark: SparkSession, root: str) -> DataFrame:
    s = stages(spark, root)
    return P.join_quality(s.filtered_reviews, s.filtered_products)


def profile_value_quality(spark: SparkSession, root: str) -> DataFrame:
    return P.value_quality(stages(spark, root).filtered_reviews)


def profile_duplicate_signals(spark: SparkSession, root: str) -> DataFrame:
    return P.duplicate_signals(stages(spark, root).filtered_reviews)


def profile_text_readiness(spark: SparkSession, root: str) -> DataFrame:
    return P.text_readiness(stages(spark, root).filtered_reviews)


def profile_metadata_readiness(spark: SparkSession, root: str) -> DataFrame:
    return P.metadata_readiness(stages(spark, root).filtered_products)


def profile_price_distribution(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).price_distribution


# -- analysis base ---------------------------------------------------------------
def reviews_analysis_base(spark: SparkSession, root: str) -> DataFrame:
    s = stages(spark, root)
    return s.materialize(s.reviews_base, "reviews_analysis_base")


def products_analysis_base(spark: SparkSession, root: str) -> DataFrame:
    s = stages(spark, root)
    return s.materialize(s.products_base.select(*B.PRODUCT_BASE_COLUMNS), "products_analysis_base")


def review_product_analysis_base(spark: SparkSession, root: str) -> DataFrame:
    """Write every stage from the core tables to the joined base, and return the joined base."""
    s = stages(spark, root)
    s.materialize(s.core_reviews, "core_reviews")
    s.materialize(s.core_products, "core_products")
    s.materialize(s.filtered_products, "filtered_category_products")
    s.materialize(s.filtered_reviews, "filtered_category_reviews")
    s.materialize(s.price_distribution, "profile_price_distribution")
    s.materialize(s.reviews_base, "reviews_analysis_base")
    s.materialize(s.products_base, "products_analysis_base")
    return s.analysis_base


def analysis_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Write the four scope tables (all base columns, by month) and count rows per scope and category."""
    s = stages(spark, root)
    for kind in B.SCOPES:
        s.materialize(s.scope(kind), f"review_product_{kind}_analysis_scope", ["review_month"])
    return B.analysis_scopes(s.analysis_base)


def scope_category_summary(spark: SparkSession, root: str) -> DataFrame:
    return B.scope_summary(stages(spark, root).analysis_base)


def exclusion_summary(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).exclusion_summary


def exclusion_details(spark: SparkSession, root: str) -> DataFrame:
    return B.exclusion_details(stages(spark, root).exclusion_summary)


def readiness_summary(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).readiness_summary


def base_audit(spark: SparkSession, root: str) -> DataFrame:
    s = stages(spark, root)
    return B.base_audit(s.reviews_base, s.products_base, s.analysis_base)


# -- signals -----------------------------------------------------------------------
def use_case_readiness(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).use_case_readiness


def monthly_category_signals(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).monthly_signals


def monthly_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).monthly_eligibility


def month_coverage(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).month_coverage


MONTHLY_TREND_COLUMNS = [
    "category_name", "review_month", "review_count", "average_rating", "low_rating_ratio",
    "is_high_confidence_trend_period", "average_rating_3_month_moving_average",
    "low_rating_ratio_3_month_moving_average", "helpful_vote_presence_ratio_3_month_moving_average",
    "long_review_ratio_3_month_moving_average",
]


def monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).monthly_trends.select(*MONTHLY_TREND_COLUMNS)


def product_risk_signals(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).product_signals


def product_sample_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).product_eligibility.select(
        "category_name", "parent_asin", "review_count", "text_analysis_ready_review_count",
        "text_analysis_ready_ratio", "product_sample_size_band", "is_product_analysis_eligible",
        "is_high_confidence_product_analysis_eligible",
    )


def product_risk_ranking(spark: SparkSession, root: str) -> DataFrame:
    s = stages(spark, root)
    return s.materialize(s.risk_ranking, "product_risk_ranking")


def price_band_summary(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).price_band_summary


def verified_rating_behavior(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).verified_behavior


def polarization_summary(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).polarization


# -- prioritisation ----------------------------------------------------------------
def category_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).coverage


def category_feedback_summary(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).feedback


ISSUE_PRIORITY_COLUMNS = [
    "category_name", "parent_asin", "product_display_name", "store_display_name", "review_count",
    "average_rating", "low_rating_ratio", "text_analysis_ready_ratio", "issue_priority_level",
    "evidence_confidence_level", "product_identification_quality", "business_use_caution",
]


def product_issue_priority(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).issue_priority.select(*ISSUE_PRIORITY_COLUMNS)


def category_price_behavior(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).price_behavior.select(
        "category_name", "price_band", "price_band_order", "review_count", "average_rating",
        "low_rating_ratio", "price_analysis_coverage_ratio", "price_analysis_coverage_level",
        "price_interpretation_strength",
    )


def category_review_trust(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).trust


def category_metadata_readiness(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).metadata


def product_content_gap_priority(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).content_gaps


CATEGORY_TREND_COLUMNS = [
    "category_name", "review_month", "review_count", "average_rating", "low_rating_ratio",
    "monthly_sample_size_band", "average_rating_3_month_moving_average",
    "low_rating_ratio_3_month_moving_average", "helpful_vote_presence_ratio_3_month_moving_average",
    "long_review_ratio_3_month_moving_average", "trend_evidence_level",
]


def category_feedback_trends(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).trends.select(*CATEGORY_TREND_COLUMNS)


# -- reports ---------------------------------------------------------------------------
def report_product_issue_actions(spark: SparkSession, root: str) -> DataFrame:
    return R.report_issue_actions(stages(spark, root).issue_priority)


def report_category_review_trust(spark: SparkSession, root: str) -> DataFrame:
    return R.report_trust(stages(spark, root).trust)


def top_products_per_level(spark: SparkSession, root: str) -> DataFrame:
    return R.top_products_per_level(stages(spark, root).issue_priority)


def priority_label_counts(spark: SparkSession, root: str) -> DataFrame:
    s = stages(spark, root)
    return R.label_counts(s.issue_priority, s.content_gaps, s.trends)


def strategy_tables(s: ReviewStages) -> dict[str, DataFrame]:
    """The eight strategy tables and seven reports, by table name."""
    return {
        "category_coverage_summary": s.coverage,
        "category_feedback_summary": s.feedback,
        "product_issue_priority": s.issue_priority.select(*ISSUE_PRIORITY_COLUMNS),
        "category_price_behavior": s.price_behavior,
        "category_review_trust": s.trust,
        "category_metadata_readiness": s.metadata,
        "product_content_gap_priority": s.content_gaps,
        "category_feedback_trends": s.trends,
        "report_overview": R.report_overview(s.feedback),
        "report_price": R.report_price(s.price_behavior),
        "report_trust": R.report_trust(s.trust),
        "report_issue_actions": R.report_issue_actions(s.issue_priority),
        "report_content_actions": R.report_content_actions(s.content_gaps),
        "report_metadata": R.report_metadata(s.metadata),
        "report_trends": R.report_trends(s.trends),
    }


def business_strategy_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the eight strategy tables and seven reports in the folder ``target``, and report row counts."""
    s = stages(spark, root)
    return row_counts(spark, publish(spark, strategy_tables(s), published_root(spark, target, "strategy")))


def executive_overview(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the strategy tables to the folder ``target`` and build the overview page from them."""
    place = published_root(spark, target, "strategy")
    business_strategy_build(spark, root, place)
    return overview_page(spark, place)


def overview_page(spark: SparkSession, place: str) -> DataFrame:
    """The executive page from the tables published in ``place``, in this or any later session."""
    return R.executive_overview(read_versioned(spark, place, "category_feedback_summary"),
                                read_versioned(spark, place, "product_issue_priority"))


def row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Row counts of written Parquet tables, read back from their folders."""
    parts = [spark.read.parquet(path).select(F.lit(name).alias("table_name"), F.lit(1).alias("_one"))
             for name, path in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counted = out.groupBy("table_name").agg(F.count("_one").cast("bigint").alias("row_count"))
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    return names.join(counted, "table_name", "left").select(
        "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))
