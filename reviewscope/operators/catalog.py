"""Standardisation and catalogue filtering.

core reviews and core products are typed, UTC-timed copies of the landed
lines; the catalogue filter keeps products that the taxonomy policy allows for
their category, and the review filter keeps reviews of kept products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.exprs import count_where, is_blank, ratio, strip_ws

MS_PER_DAY = 86_400_000

CORE_REVIEW_COLUMNS = [
    "category_name", "asin", "parent_asin", "user_id", "rating", "helpful_vote",
    "verified_purchase", "review_title", "review_text", "review_timestamp_ms",
    "review_timestamp_utc", "review_date", "review_month",
]

CORE_PRODUCT_COLUMNS = [
    "category_name", "parent_asin", "product_title", "main_category", "store",
    "average_rating", "rating_number", "price_amount", "categories_json",
    "features_json", "description_json", "details_json",
]

# Policy list names in the taxonomy table.
ALLOWED_MAIN = "allowed_main_category"
ALLOWED_ENTITY = "allowed_entity"
EXCLUDED_MAIN = "excluded_main_category"


def standardize_reviews(raw: DataFrame) -> DataFrame:
    """Typed core review rows with UTC time, date and month; nothing is dropped.

    The date is derived from whole days since the epoch, so it does not
    depend on the session time zone.
    """
    ts = F.col("timestamp").try_cast("bigint")
    day = F.floor(ts / F.lit(MS_PER_DAY)).cast("int")
    review_date = F.date_from_unix_date(day)
    return raw.select(
        F.col("category_name").cast("string").alias("category_name"),
        F.col("asin").cast("string").alias("asin"),
        F.col("parent_asin").cast("string").alias("parent_asin"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("rating").try_cast("double").alias("rating"),
        F.col("helpful_vote").try_cast("bigint").alias("helpful_vote"),
        F.col("verified_purchase").try_cast("boolean").alias("verified_purchase"),
        F.col("title").cast("string").alias("review_title"),
        F.col("text").cast("string").alias("review_text"),
        ts.alias("review_timestamp_ms"),
        F.timestamp_millis(ts).alias("review_timestamp_utc"),
        review_date.alias("review_date"),
        F.trunc(review_date, "month").alias("review_month"),
    )


def parse_price(price) -> F.Column:
    """The first run of digits, optionally with a decimal part, as a double."""
    first = F.regexp_extract(price, r"([0-9]+(\.[0-9]+)?)", 1)
    return F.nullif(first, F.lit("")).try_cast("double")


def standardize_products(raw: DataFrame) -> DataFrame:
    """Typed catalogue lines with a parsed price and JSON text fields; every line kept."""
    fields = dict(raw.dtypes)

    def as_json(c: str) -> F.Column:
        # Array fields are serialised; text fields already hold JSON text.
        if fields.get(c, "string") == "string":
            return F.col(c).alias(f"{c}_json")
        return F.to_json(F.col(c)).alias(f"{c}_json")

    return raw.select(
        F.col("category_name").cast("string").alias("category_name"),
        F.col("parent_asin").cast("string").alias("parent_asin"),
        F.col("title").cast("string").alias("product_title"),
        F.col("main_category").cast("string").alias("main_category"),
        F.col("store").cast("string").alias("store"),
        F.col("average_rating").try_cast("double").alias("average_rating"),
        F.col("rating_number").try_cast("bigint").alias("rating_number"),
        parse_price(F.col("price")).alias("price_amount"),
        as_json("categories"),
        as_json("features"),
        as_json("description"),
        as_json("details"),
    )


def product_winner_key() -> F.Column:
    """Sort key: the smallest key wins (highest rating_number, NULL lowest; then lowest title, NULL first).

    The remaining columns are appended so that the winner is the same on every
    rerun even when two lines tie on rating_number and title.
    """
    return F.struct(
        F.col("rating_number").isNull().alias("k0"),
        (-F.col("rating_number")).alias("k1"),
        F.col("product_title").isNotNull().alias("k2"),
        F.col("product_title").alias("k3"),
        *[F.col(c).alias(f"t_{c}") for c in CORE_PRODUCT_COLUMNS[3:]],
    )


def dedupe_products(products: DataFrame) -> DataFrame:
    """One product per (category_name, parent_asin); NULL ids are dropped.

    A grouped min over the winner key is a sort-based aggregate with a
    map-side partial step, so repeated lines collapse before the shuffle.
    """
    keyed = products.where(F.col("parent_asin").isNotNull()).select(
        "category_name", "parent_asin",
        F.struct(product_winner_key().alias("key"), F.struct(*CORE_PRODUCT_COLUMNS[2:]).alias("row")).alias("w"),
    )
    best = keyed.groupBy("category_name", "parent_asin").agg(F.min("w").alias("w"))
    return best.select("category_name", "parent_asin", "w.row.*")


def core_products(raw: DataFrame) -> DataFrame:
    return dedupe_products(standardize_products(raw))


def _policy_arrays(policy: DataFrame) -> DataFrame:
    """One row per category with its three policy lists as arrays."""
    p = policy.select("category_name", "list_name", "value")
    return p.groupBy("category_name").agg(
        F.array_distinct(F.collect_list(F.when(F.col("list_name") == ALLOWED_MAIN, F.col("value")))).alias("allowed_main"),
        F.array_distinct(F.collect_list(F.when(F.col("list_name") == ALLOWED_ENTITY, F.col("value")))).alias("allowed_entity"),
        F.array_distinct(F.collect_list(F.when(F.col("list_name") == EXCLUDED_MAIN, F.col("value")))).alias("excluded_main"),
    )


def _keep_condition(main_ok: F.Column, entities: F.Column, excluded: F.Column) -> F.Column:
    matched = F.coalesce(main_ok, F.lit(False)) | (F.size(entities) > 0)
    return matched & ~F.coalesce(excluded, F.lit(False))


def filter_catalog(products: DataFrame, policy: DataFrame) -> DataFrame:
    """Keep products allowed for their category and not excluded.

    A product is matched when its main category (untrimmed) is allowed, or when
    any category-path element is an allowed entity. It is dropped when its
    trimmed main category is excluded; a NULL or blank one is never excluded.
    ``categories_json`` becomes the sorted distinct matched entities.

    The policy becomes one row of value lists per category and is joined to the
    products; Spark chooses how, by its size.
    """
    path = F.from_json(F.col("categories_json"), "array<string>")
    trimmed_main = F.nullif(strip_ws(F.col("main_category")), F.lit(""))
    joined = products.join(_policy_arrays(policy), "category_name", "left")
    entities = F.array_sort(F.array_distinct(
        F.array_intersect(F.coalesce(path, F.array().cast("array<string>")),
                          F.coalesce(F.col("allowed_entity"), F.array().cast("array<string>")))
    ))
    main_ok = F.array_contains(F.col("allowed_main"), F.col("main_category"))
    excluded = F.array_contains(F.col("excluded_main"), trimmed_main)
    kept = joined.select(
        *[c for c in products.columns if c != "categories_json"],
        entities.alias("_entities"), main_ok.alias("_main_ok"), excluded.alias("_excluded"),
    )
    kept = kept.where(_keep_condition(F.col("_main_ok"), F.col("_entities"), F.col("_excluded")))
    return kept.select(
        *[F.to_json(F.col("_entities")).alias(c) if c == "categories_json" else F.col(c) for c in CORE_PRODUCT_COLUMNS]
    )


def restrict_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews whose (category_name, parent_asin) is a kept product; repeats stay.

    A semi join on a unique product key; AQE splits the partition of a hot
    product when its reviews are skewed.
    """
    keys = products.select("category_name", "parent_asin")
    return reviews.join(keys, ["category_name", "parent_asin"], "left_semi")


def taxonomy_census(products: DataFrame) -> DataFrame:
    """Products per main category, and per distinct non-blank category-path element."""
    main = products.groupBy("category_name", F.col("main_category").alias("value")).agg(
        F.count(F.lit(1)).alias("product_count")
    ).select("category_name", F.lit("main_category").alias("level"), "value", "product_count")
    path = F.from_json(F.col("categories_json"), "array<string>")
    elems = products.select(
        "category_name", "parent_asin",
        F.explode(F.array_distinct(F.filter(path, lambda e: strip_ws(e) != ""))).alias("value"),
    )
    per_elem = elems.groupBy("category_name", "value").agg(
        F.count(F.lit(1)).alias("product_count")
    ).select("category_name", F.lit("path_element").alias("level"), "value", "product_count")
    return main.unionByName(per_elem)


def _zero_if_null(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def product_retention(before: DataFrame, after: DataFrame) -> DataFrame:
    """Kept and excluded products per category, and gaps among kept products."""
    orig = before.groupBy("category_name").agg(F.count(F.lit(1)).alias("original_product_count"))
    kept = after.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("retained_product_count"),
        count_where(is_blank("product_title")).alias("blank_title_count"),
        count_where(is_blank("main_category")).alias("blank_main_category_count"),
        count_where(is_blank("store")).alias("blank_store_count"),
        count_where(F.col("price_amount").isNull()).alias("missing_price_count"),
    )
    j = orig.join(kept, "category_name", "left")
    retained = F.coalesce(F.col("retained_product_count"), F.lit(0))
    return j.select(
        "category_name",
        F.col("original_product_count").cast("bigint").alias("original_product_count"),
        retained.cast("bigint").alias("retained_product_count"),
        (F.col("original_product_count") - retained).cast("bigint").alias("excluded_product_count"),
        ratio(retained, F.col("original_product_count")).alias("retained_product_ratio"),
        _zero_if_null("blank_title_count"), _zero_if_null("blank_main_category_count"),
        _zero_if_null("blank_store_count"), _zero_if_null("missing_price_count"),
    )


def review_retention(core: DataFrame, products: DataFrame, filtered: DataFrame) -> DataFrame:
    """Matched and unmatched reviews per category, distinct products before and after, orphans."""
    keys = ["category_name", "parent_asin"]
    flag = products.select(*keys, F.lit(True).alias("_has_product"))
    tagged = core.join(flag, keys, "left")
    before = tagged.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("total_review_count"),
        count_where(F.col("_has_product")).alias("matched_review_count"),
        F.count_distinct("parent_asin").alias("products_before"),
    )
    after = filtered.join(flag, keys, "left").groupBy("category_name").agg(
        F.count_distinct("parent_asin").alias("products_after"),
        count_where(F.col("_has_product").isNull()).alias("orphan_review_count"),
    )
    j = before.join(after, "category_name", "left")
    return j.select(
        "category_name",
        F.col("total_review_count").cast("bigint").alias("total_review_count"),
        F.col("matched_review_count").cast("bigint").alias("matched_review_count"),
        (F.col("total_review_count") - F.col("matched_review_count")).cast("bigint").alias("unmatched_review_count"),
        ratio(F.col("matched_review_count"), F.col("total_review_count")).alias("retained_review_ratio"),
        F.col("products_before").cast("bigint").alias("products_before"),
        F.coalesce(F.col("products_after"), F.lit(0)).cast("bigint").alias("products_after"),
        F.coalesce(F.col("orphan_review_count"), F.lit(0)).cast("bigint").alias("orphan_review_count"),
    )
