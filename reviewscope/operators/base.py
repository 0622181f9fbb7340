"""The analysis base: cleaned, duplicate-flagged reviews joined to cleaned products,
its four scopes, and the governance counts over them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.exprs import (
    clean_text,
    contains_url,
    count_where,
    has_ascii_alnum,
    has_ascii_letter_run,
    json_is_null_or_empty_array,
    json_is_null_or_empty_object,
    ratio,
)

DUPLICATE_KEYS = [
    "category_name", "parent_asin", "user_id", "rating", "review_timestamp_ms",
    "review_title_clean", "review_text_clean",
]

REVIEW_BASE_COLUMNS = [
    "category_name", "asin", "parent_asin", "user_id", "rating", "helpful_vote_original",
    "helpful_vote_clean", "had_negative_helpful_vote", "verified_purchase", "review_title_clean",
    "review_text_clean", "review_timestamp_ms", "review_date", "review_month", "review_text_length",
    "has_non_blank_review_text", "has_minimum_text_length_30", "has_minimum_text_length_50",
    "has_minimum_text_length_100", "has_alphabetic_word_pattern", "contains_url",
    "is_symbol_only_text", "is_text_analysis_ready", "duplicate_group_size",
    "is_duplicate_candidate", "is_primary_duplicate_record",
]

PRODUCT_BASE_COLUMNS = [
    "category_name", "parent_asin", "product_title_clean", "main_category_clean", "store_clean",
    "average_rating", "rating_number", "price_amount", "has_usable_product_title",
    "has_usable_main_category", "has_usable_store", "has_usable_price", "has_non_positive_price",
    "price_above_p95_flag", "has_usable_features", "has_usable_description", "has_usable_details",
]

# Writes a table under a name and returns it read back.
Store = Callable[[DataFrame, str], DataFrame]

PRODUCT_FLAGS = [
    "has_usable_product_title", "has_usable_main_category", "has_usable_store", "has_usable_price",
    "has_usable_features", "has_usable_description", "has_usable_details",
]


def clean_reviews(reviews: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Valid 1-5 ratings rounded half up; negative votes nulled and flagged; text cleaned and flagged.

    ``carry`` names extra input columns (such as a row identity) kept as they are.
    """
    r = F.col("rating")
    valid = reviews.where(r.isNotNull() & (r >= 1) & (r <= 5))
    v = F.col("helpful_vote")
    text = clean_text("review_text")
    out = valid.select(
        "category_name", "asin", "parent_asin", "user_id",
        F.round(r, 0).cast("int").alias("rating"),
        v.alias("helpful_vote_original"),
        F.when(v >= 0, v).alias("helpful_vote_clean"),
        (v < 0).alias("had_negative_helpful_vote"),
        "verified_purchase",
        clean_text("review_title").alias("review_title_clean"),
        text.alias("review_text_clean"),
        "review_timestamp_ms", "review_date", "review_month",
        *(carry or []),
    )
    return flag_text(out)


def flag_text(reviews: DataFrame) -> DataFrame:
    """Length and readiness flags on the clean text."""
    t = F.col("review_text_clean")
    length = F.coalesce(F.length(t), F.lit(0))
    non_blank = t.isNotNull()
    letters = has_ascii_letter_run(t)
    return reviews.select(
        "*",
        length.alias("review_text_length"),
        non_blank.alias("has_non_blank_review_text"),
        (length >= 30).alias("has_minimum_text_length_30"),
        (length >= 50).alias("has_minimum_text_length_50"),
        (length >= 100).alias("has_minimum_text_length_100"),
        letters.alias("has_alphabetic_word_pattern"),
        contains_url(t).alias("contains_url"),
        (~has_ascii_alnum(t)).alias("is_symbol_only_text"),
        (non_blank & (length >= 30) & letters).alias("is_text_analysis_ready"),
    )


def flag_duplicates(reviews: DataFrame) -> DataFrame:
    """Group size and primary record over the duplicate key, in one window (one exchange).

    The lowest ``asin`` is primary; the remaining columns break ties so the
    same row is chosen on every rerun.
    """
    w = Window.partitionBy(*DUPLICATE_KEYS)
    ordered = w.orderBy(
        F.col("asin").asc_nulls_first(), F.col("helpful_vote_original").asc_nulls_first(),
        F.col("verified_purchase").asc_nulls_first(), F.col("review_date").asc_nulls_first(),
    )
    size = F.count(F.lit(1)).over(w)
    rank = F.row_number().over(ordered)
    flagged = reviews.select("*", size.alias("duplicate_group_size"), rank.alias("_dup_rank"))
    return flagged.select(
        *[c for c in reviews.columns],
        "duplicate_group_size",
        (F.col("duplicate_group_size") > 1).alias("is_duplicate_candidate"),
        (F.col("_dup_rank") == 1).alias("is_primary_duplicate_record"),
    ).select(*REVIEW_BASE_COLUMNS)


def duplicate_key() -> F.Column:
    """SHA-256 of the duplicate key columns, each written as its length and text or as N for NULL.

    The length prefix makes the encoding unambiguous and keeps NULL apart
    from the empty string, so equal digests mean equal keys (NULL equal to
    NULL) for any practical purpose. It is kept as
    32 bytes, because every review is stored and shuffled with it.
    """
    parts = []
    for c in DUPLICATE_KEYS:
        v = F.col(c).cast("string")
        parts.append(F.when(v.isNull(), F.lit("N")).otherwise(F.concat(F.length(v).cast("string"), F.lit(":"), v)))
    # Declared non-null, so no inferred IS NOT NULL filter re-runs the text cleaning below the projection.
    return F.coalesce(F.unhex(F.sha2(F.concat_ws("|", *parts), 256)), F.lit("").cast("binary"))


def flag_duplicates_by_row_id(reviews: DataFrame, row_id: str, store: Store = lambda df, name: df) -> DataFrame:
    """The same flags as :func:`flag_duplicates`, without putting a duplicate group in one task.

    ``row_id`` is a unique, rerun-stable row identity (the stored file and row
    position). A grouped count and a grouped minimum of (asin, votes,
    verified, date, row id) are partial aggregates, so a group of copies
    holding a third of all reviews collapses on every executor before the
    shuffle. Only groups of two or more are joined back on the key digest.
    ``store`` writes a table and reads it back: with the groups stored, the
    join shuffles both sides itself, or broadcasts the groups, and adaptive
    execution can split the hot key's rows over many tasks. The row id makes
    the winner unique even among exact copies.
    """
    order = F.struct(
        F.col("asin").isNotNull().alias("a0"), F.col("asin").alias("a1"),
        F.col("helpful_vote_original").isNotNull().alias("v0"), F.col("helpful_vote_original").alias("v1"),
        F.col("verified_purchase").isNotNull().alias("p0"), F.col("verified_purchase").alias("p1"),
        F.col("review_date").isNotNull().alias("d0"), F.col("review_date").alias("d1"),
        F.col(row_id).alias("id"),
    )
    keyed = store(reviews.withColumn("_dup_key", duplicate_key()), "keyed_reviews")
    groups = keyed.groupBy("_dup_key").agg(
        F.count(F.lit(1)).alias("_size"), F.min(order).getField("id").alias("_primary_id")).where("_size > 1")
    return keyed.join(store(groups, "duplicate_groups"), "_dup_key", "left").select(
        *reviews.columns,
        F.coalesce("_size", F.lit(1)).cast("bigint").alias("duplicate_group_size"),
        F.col("_size").isNotNull().alias("is_duplicate_candidate"),
        F.coalesce(F.col(row_id) == F.col("_primary_id"), F.lit(True)).alias("is_primary_duplicate_record"),
    ).select(*REVIEW_BASE_COLUMNS)


def reviews_analysis_base(filtered_reviews: DataFrame, row_id: str | None = None,
                          store: Store = lambda df, name: df) -> DataFrame:
    """Cleaned, text-flagged and duplicate-flagged reviews.

    With a row identity column the duplicate flags are computed by grouped
    aggregates (safe for huge groups of copies); without one, by one window.
    """
    if row_id:
        return flag_duplicates_by_row_id(clean_reviews(filtered_reviews, [row_id]), row_id, store)
    return flag_duplicates(clean_reviews(filtered_reviews))


def clean_products(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Cleaned product strings, usability flags and the above-p95 price flag.

    ``prices`` holds one row per category, so it is broadcast.
    """
    p95 = F.broadcast(prices.select("category_name", "price_p95"))
    j = products.join(p95, "category_name", "left")
    price = F.col("price_amount")
    title, main, store = clean_text("product_title"), clean_text("main_category"), clean_text("store")
    return j.select(
        "category_name", "parent_asin",
        title.alias("product_title_clean"),
        main.alias("main_category_clean"),
        store.alias("store_clean"),
        "average_rating", "rating_number", "price_amount",
        title.isNotNull().alias("has_usable_product_title"),
        main.isNotNull().alias("has_usable_main_category"),
        store.isNotNull().alias("has_usable_store"),
        F.coalesce(price > 0, F.lit(False)).alias("has_usable_price"),
        (price <= 0).alias("has_non_positive_price"),
        F.coalesce(price > F.col("price_p95"), F.lit(False)).alias("price_above_p95_flag"),
        (~json_is_null_or_empty_array("features_json")).alias("has_usable_features"),
        (~json_is_null_or_empty_array("description_json")).alias("has_usable_description"),
        (~json_is_null_or_empty_object("details_json")).alias("has_usable_details"),
    )


def enrich_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Add product attributes and flags to every review (left join on the product key)."""
    prod = products.select(
        "category_name", "parent_asin", "product_title_clean", "store_clean", "price_amount", *PRODUCT_FLAGS
    )
    return reviews.join(prod, ["category_name", "parent_asin"], "left")


def _not_true(c: str) -> F.Column:
    return ~F.coalesce(F.col(c), F.lit(False))


def _content() -> F.Column:
    return F.col("has_usable_features") | F.col("has_usable_description") | F.col("has_usable_details")


def scope_condition(kind: str) -> F.Column:
    """Row filter of one analysis scope."""
    general = F.col("is_primary_duplicate_record")
    if kind == "general":
        return general
    if kind == "text":
        return general & F.col("is_text_analysis_ready")
    if kind == "price":
        return general & F.coalesce(F.col("has_usable_price"), F.lit(False))
    if kind == "content":
        return general & F.coalesce(F.col("has_usable_product_title") & _content(), F.lit(False))
    raise ValueError(f"unknown scope {kind!r}")


SCOPES = ("general", "text", "price", "content")


def scope(base: DataFrame, kind: str) -> DataFrame:
    return base.where(scope_condition(kind))


def scope_counts(base: DataFrame) -> DataFrame:
    """One row per category with the four scope counts and the total."""
    return base.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("total_review_count"),
        *[count_where(scope_condition(k)).alias(f"{k}_count") for k in SCOPES],
    )


def analysis_scopes(base: DataFrame) -> DataFrame:
    """Long table of scope x category counts, zero counts included."""
    wide = scope_counts(base)
    stack = ", ".join(f"'{k}', {k}_count" for k in SCOPES)
    return wide.selectExpr(
        "category_name", f"stack({len(SCOPES)}, {stack}) as (scope, review_count)"
    ).select("scope", "category_name", F.col("review_count").cast("bigint"))


def scope_summary(base: DataFrame) -> DataFrame:
    primary = F.col("is_primary_duplicate_record")
    ready = {
        "text": F.col("is_text_analysis_ready"),
        "price": F.col("has_usable_price"),
        "title": F.col("has_usable_product_title"),
        "store": F.col("has_usable_store"),
        "features": F.col("has_usable_features"),
        "description": F.col("has_usable_description"),
    }
    agg = base.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("total_review_count"),
        count_where(primary).alias("primary_duplicate_review_count"),
        *[count_where(primary & c).alias(f"{k}_analysis_ready_review_count") for k, c in ready.items()],
    )
    total = F.col("total_review_count")
    return agg.select(
        "*",
        ratio(F.col("primary_duplicate_review_count"), total).alias("primary_duplicate_review_ratio"),
        *[ratio(F.col(f"{k}_analysis_ready_review_count"), total).alias(f"{k}_analysis_ready_ratio") for k in ready],
    )


EXCLUSION_REASONS = [
    ("excluded_duplicate_review_count", "Duplicate review record"),
    ("excluded_blank_text_review_count", "Blank review text"),
    ("excluded_text_analysis_review_count", "Not ready for text analysis"),
    ("excluded_price_analysis_review_count", "Missing usable price"),
    ("excluded_title_analysis_review_count", "Missing usable product title"),
    ("excluded_store_analysis_review_count", "Missing usable store"),
    ("excluded_content_analysis_review_count", "Missing usable content metadata"),
]


def exclusion_summary(base: DataFrame) -> DataFrame:
    """Seven overlapping exclusion counts and the four scope counts, in one aggregate."""
    conds = [
        _not_true("is_primary_duplicate_record"),
        _not_true("has_non_blank_review_text"),
        _not_true("is_text_analysis_ready"),
        _not_true("has_usable_price"),
        _not_true("has_usable_product_title"),
        _not_true("has_usable_store"),
        ~F.coalesce(_content(), F.lit(False)),
    ]
    return base.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("total_review_count"),
        *[count_where(c).alias(name) for c, (name, _) in zip(conds, EXCLUSION_REASONS)],
        *[count_where(scope_condition(k)).alias(f"included_{k}_analysis_review_count") for k in SCOPES],
    )


def exclusion_details(summary: DataFrame) -> DataFrame:
    """Unpivot of the exclusion counts, keeping reasons that occur."""
    stack = ", ".join(f"'{label}', {name}" for name, label in EXCLUSION_REASONS)
    long = summary.selectExpr(
        "category_name", f"stack({len(EXCLUSION_REASONS)}, {stack}) as (exclusion_reason, review_count)"
    )
    return long.where(F.col("review_count") > 0).select(
        "category_name", "exclusion_reason", F.col("review_count").cast("bigint")
    )


def readiness_summary(base: DataFrame) -> DataFrame:
    wide = scope_counts(base)
    total = F.col("total_review_count")
    return wide.select(
        "category_name", "total_review_count",
        *[ratio(F.col(f"{k}_count"), total).alias(f"{k}_analysis_readiness_ratio") for k in SCOPES],
    )


def _audit(df: DataFrame, table: str, measures: list[str]) -> DataFrame:
    agg = df.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("rows"),
        *[count_where(F.col(m)).alias(m) for m in measures],
    )
    names = ["rows", *measures]
    stack = ", ".join(f"'{m}', `{m}`" for m in names)
    return agg.selectExpr(
        f"'{table}' as table_name", "category_name", f"stack({len(names)}, {stack}) as (measure, value)"
    ).select("table_name", "category_name", "measure", F.col("value").cast("bigint"))


def base_audit(reviews_base: DataFrame, products_base: DataFrame, joined: DataFrame) -> DataFrame:
    """Flag totals of the three base tables, one long row per measure."""
    return (
        _audit(reviews_base, "reviews_analysis_base",
               ["is_duplicate_candidate", "is_text_analysis_ready", "had_negative_helpful_vote"])
        .unionByName(_audit(products_base, "products_analysis_base", [*PRODUCT_FLAGS, "price_above_p95_flag"]))
        .unionByName(_audit(joined, "review_product_analysis_base",
                            ["has_usable_product_title", "has_usable_price", "is_text_analysis_ready"]))
    )
