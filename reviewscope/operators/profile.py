"""Data-quality profiles of the filtered review and product tables.

Each profile is a single grouped aggregate per category: one scan, one
partial aggregate per task, and a shuffle of a handful of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.exprs import (
    contains_url,
    count_where,
    has_ascii_alnum,
    has_ascii_letter,
    has_ascii_letter_run,
    is_blank,
    json_is_null_or_empty_array,
    json_is_null_or_empty_object,
    ratio,
    trimmed_length,
)
from reviewscope.operators.stats import discrete_percentiles

EARLIEST_PLAUSIBLE_DATE = dt.date(1995, 1, 1)


def _n() -> F.Column:
    return F.count(F.lit(1))


def review_overview(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("category_name").agg(
        _n().alias("review_count"),
        F.min("review_date").alias("min_review_date"),
        F.max("review_date").alias("max_review_date"),
        count_where(F.col("parent_asin").isNull()).alias("missing_parent_asin_count"),
        count_where(F.col("asin").isNull()).alias("missing_asin_count"),
        count_where(F.col("user_id").isNull()).alias("missing_user_id_count"),
        count_where(F.col("rating").isNull()).alias("missing_rating_count"),
        count_where(F.col("review_text").isNull()).alias("null_review_text_count"),
        count_where(is_blank("review_text")).alias("blank_review_text_count"),
        count_where(F.col("review_title").isNull()).alias("null_review_title_count"),
        count_where(is_blank("review_title")).alias("blank_review_title_count"),
        count_where(F.col("review_timestamp_ms").isNull()).alias("missing_review_timestamp_count"),
        count_where(F.col("review_date").isNull()).alias("missing_review_date_count"),
        count_where(F.col("verified_purchase") == F.lit(True)).alias("verified_purchase_count"),
        count_where(F.col("verified_purchase") == F.lit(False)).alias("non_verified_purchase_count"),
        count_where(F.col("verified_purchase").isNull()).alias("missing_verified_purchase_count"),
        F.avg("rating").alias("average_rating"),
        F.avg(F.coalesce(F.col("helpful_vote"), F.lit(0)).cast("double")).alias("average_helpful_vote"),
        F.avg(trimmed_length("review_text").cast("double")).alias("average_review_text_length"),
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("category_name", "rating").agg(_n().alias("review_count"))


def text_quality(reviews: DataFrame) -> DataFrame:
    length = trimmed_length("review_text")
    return reviews.groupBy("category_name").agg(
        _n().alias("review_count"),
        count_where(length == 0).alias("blank_review_text_count"),
        count_where(length.between(1, 20)).alias("very_short_review_count"),
        count_where(length.between(21, 50)).alias("short_review_count"),
        count_where(length > 1000).alias("long_review_count"),
        count_where(~has_ascii_letter("review_text")).alias("no_alphabetic_character_count"),
        count_where(contains_url("review_text")).alias("url_present_count"),
        F.avg(length.cast("double")).alias("average_review_text_length"),
        F.max(length).cast("bigint").alias("max_review_text_length"),
    )


def product_quality(products: DataFrame) -> DataFrame:
    price = F.col("price_amount")
    return products.groupBy("category_name").agg(
        _n().alias("product_count"),
        count_where(F.col("parent_asin").isNull()).alias("missing_parent_asin_count"),
        count_where(F.col("product_title").isNull()).alias("null_product_title_count"),
        count_where(is_blank("product_title")).alias("blank_product_title_count"),
        count_where(F.col("main_category").isNull()).alias("null_main_category_count"),
        count_where(is_blank("main_category")).alias("blank_main_category_count"),
        count_where(F.col("store").isNull()).alias("null_store_count"),
        count_where(is_blank("store")).alias("blank_store_count"),
        count_where(price.isNull()).alias("missing_price_count"),
        count_where(price <= 0).alias("non_positive_price_count"),
        count_where(price > 1000).alias("high_price_count"),
        count_where(F.col("average_rating").isNull()).alias("missing_average_rating_count"),
        count_where(F.col("rating_number").isNull()).alias("missing_rating_number_count"),
        count_where(json_is_null_or_empty_array("categories_json")).alias("missing_categories_json_count"),
        count_where(json_is_null_or_empty_array("features_json")).alias("missing_features_json_count"),
        count_where(json_is_null_or_empty_array("description_json")).alias("missing_description_json_count"),
        count_where(json_is_null_or_empty_object("details_json")).alias("missing_details_json_count"),
        F.avg(price).alias("average_price_amount"),
        F.max(price).alias("max_price_amount"),
    )


def join_quality(reviews: DataFrame, products: DataFrame) -> DataFrame:
    keys = ["category_name", "parent_asin"]
    flag = products.select(*keys, F.lit(True).alias("_hit"))
    t = reviews.join(flag, keys, "left").groupBy("category_name").agg(
        _n().alias("review_count"),
        count_where(F.col("_hit")).alias("matched_product_count"),
    )
    return t.select(
        "category_name", "review_count", "matched_product_count",
        (F.col("review_count") - F.col("matched_product_count")).alias("unmatched_product_count"),
        ratio(F.col("matched_product_count"), F.col("review_count")).alias("matched_product_ratio"),
        ratio(F.col("review_count") - F.col("matched_product_count"), F.col("review_count")).alias("unmatched_product_ratio"),
    )


def value_quality(reviews: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Invalid ratings, missing or negative votes, implausibly early or future dates."""
    cutoff = F.lit(as_of) if as_of is not None else F.current_date()
    r, v, d = F.col("rating"), F.col("helpful_vote"), F.col("review_date")
    return reviews.groupBy("category_name").agg(
        _n().alias("review_count"),
        count_where(r.isNull() | (r < 1) | (r > 5)).alias("invalid_rating_count"),
        count_where(r == 0).alias("zero_rating_count"),
        count_where(v.isNull()).alias("missing_helpful_vote_count"),
        count_where(v < 0).alias("negative_helpful_vote_count"),
        F.max(v).alias("max_helpful_vote"),
        count_where(d < F.lit(EARLIEST_PLAUSIBLE_DATE)).alias("suspicious_early_review_date_count"),
        count_where(d > cutoff).alias("future_review_date_count"),
    )


DUPLICATE_PROFILE_KEYS = [
    "category_name", "parent_asin", "user_id", "review_title", "review_text", "rating", "review_timestamp_ms",
]


def duplicate_signals(reviews: DataFrame) -> DataFrame:
    """Exact-duplicate groups on the raw title and text (NULLs group together)."""
    groups = reviews.groupBy(*DUPLICATE_PROFILE_KEYS).agg(_n().alias("_size"))
    return groups.groupBy("category_name").agg(
        _n().alias("unique_review_groups"),
        count_where(F.col("_size") > 1).alias("duplicated_review_groups"),
        F.sum("_size").cast("bigint").alias("total_rows_in_grouping"),
        F.coalesce(F.sum(F.when(F.col("_size") > 1, F.col("_size"))), F.lit(0)).cast("bigint").alias("duplicated_rows"),
    )


def text_readiness(reviews: DataFrame) -> DataFrame:
    t = F.coalesce(F.col("review_text"), F.lit(""))
    length = trimmed_length("review_text")
    return reviews.groupBy("category_name").agg(
        _n().alias("review_count"),
        count_where(length > 0).alias("non_blank_review_text_count"),
        count_where(length >= 30).alias("review_text_30_plus_count"),
        count_where(length >= 50).alias("review_text_50_plus_count"),
        count_where(length >= 100).alias("review_text_100_plus_count"),
        count_where(has_ascii_letter_run(t)).alias("alphabetic_word_pattern_count"),
        count_where(~has_ascii_alnum(t)).alias("symbol_only_or_empty_count"),
    )


def metadata_readiness(products: DataFrame) -> DataFrame:
    return products.groupBy("category_name").agg(
        _n().alias("product_count"),
        count_where(~is_blank("product_title")).alias("usable_product_title_count"),
        count_where(~is_blank("main_category")).alias("usable_main_category_count"),
        count_where(~is_blank("store")).alias("usable_store_count"),
        count_where(F.col("price_amount") > 0).alias("usable_price_count"),
        count_where(~json_is_null_or_empty_array("features_json")).alias("usable_features_count"),
        count_where(~json_is_null_or_empty_array("description_json")).alias("usable_description_count"),
        count_where(~json_is_null_or_empty_object("details_json")).alias("usable_details_count"),
    )


PRICE_PERCENTS = {"price_p05": 5, "price_p25": 25, "price_p50": 50, "price_p75": 75, "price_p95": 95}


def price_distribution(products: DataFrame) -> DataFrame:
    """Product-weighted percentiles of positive prices, plus exact counts and maximum."""
    counts = products.groupBy("category_name").agg(
        _n().alias("product_count"),
        count_where(F.col("price_amount").isNull()).alias("missing_price_count"),
        count_where(F.col("price_amount") <= 0).alias("non_positive_price_count"),
        F.max("price_amount").alias("max_price_amount"),
    )
    positive = products.where(F.col("price_amount") > 0)
    cuts = discrete_percentiles(positive, ["category_name"], "price_amount", PRICE_PERCENTS)
    return counts.join(cuts, "category_name", "left").select(
        "category_name", "product_count", "missing_price_count", "non_positive_price_count",
        *PRICE_PERCENTS.keys(), "max_price_amount",
    )
