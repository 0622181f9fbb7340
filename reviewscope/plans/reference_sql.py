"""Reference SQL (DuckDB dialect) that states what some catalogue and profile tables hold.

The source tables are registered as views under their own names. Each
constant is a complete query; the shared catalogue steps are written once as
common table expressions and prefixed to each query.
"""

# Core reviews, core products, catalogue filter and filtered reviews.
CATALOG_CTES = r"""
WITH core_reviews AS (
    SELECT category_name, asin, parent_asin, user_id, rating, helpful_vote, verified_purchase,
           title AS review_title, text AS review_text, "timestamp" AS review_timestamp_ms,
           CAST(make_timestamp("timestamp" * 1000) AS DATE) AS review_date,
           CAST(date_trunc('month', CAST(make_timestamp("timestamp" * 1000) AS DATE)) AS DATE) AS review_month
    FROM review_raw
),
product_lines AS (
    SELECT category_name, parent_asin, title AS product_title, main_category, store, average_rating,
           rating_number,
           TRY_CAST(NULLIF(regexp_extract(price, '([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS price_amount,
           categories, to_json(features) AS features_json, to_json(description) AS description_json,
           details AS details_json
    FROM product_raw WHERE parent_asin IS NOT NULL
),
core_products AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY category_name, parent_asin
                                     ORDER BY rating_number DESC NULLS LAST, product_title ASC NULLS FIRST) AS rn
        FROM product_lines) WHERE rn = 1
),
entity_matches AS (
    SELECT p.category_name, p.parent_asin, list_sort(list_distinct(list(t.value))) AS entities
    FROM core_products p, unnest(p.categories) AS u(element)
    JOIN taxonomy_policy t ON t.list_name = 'allowed_entity' AND t.category_name = p.category_name
                            AND t.value = u.element
    GROUP BY 1, 2
),
filtered_products AS (
    SELECT p.category_name, p.parent_asin, p.product_title, p.main_category, p.store, p.average_rating,
           p.rating_number, p.price_amount,
           to_json(coalesce(e.entities, CAST([] AS VARCHAR[]))) AS categories_json,
           p.features_json, p.description_json, p.details_json
    FROM core_products p
    LEFT JOIN entity_matches e USING (category_name, parent_asin)
    WHERE (EXISTS (SELECT 1 FROM taxonomy_policy t WHERE t.list_name = 'allowed_main_category'
                   AND t.category_name = p.category_name AND t.value = p.main_category)
           OR e.entities IS NOT NULL)
      AND NOT EXISTS (SELECT 1 FROM taxonomy_policy t WHERE t.list_name = 'excluded_main_category'
                      AND t.category_name = p.category_name
                      AND t.value = NULLIF(regexp_replace(p.main_category,
                          '^[\t-\r\p{Z}\x{85}]+|[\t-\r\p{Z}\x{85}]+$', '', 'g'), ''))
),
filtered_reviews AS (
    SELECT r.* FROM core_reviews r
    WHERE EXISTS (SELECT 1 FROM filtered_products p
                  WHERE p.category_name = r.category_name AND p.parent_asin = r.parent_asin)
)
"""

FILTERED_PRODUCT_KEYS_SQL = CATALOG_CTES + r"""
SELECT category_name, parent_asin, categories_json, price_amount FROM filtered_products
"""

RATING_DISTRIBUTION_SQL = CATALOG_CTES + r"""
SELECT category_name, rating, CAST(count(*) AS BIGINT) AS review_count
FROM filtered_reviews GROUP BY category_name, rating
"""

DUPLICATE_SIGNALS_SQL = CATALOG_CTES + r"""
, g AS (
    SELECT category_name, count(*) AS n FROM filtered_reviews
    GROUP BY category_name, parent_asin, user_id, review_title, review_text, rating, review_timestamp_ms
)
SELECT category_name,
       CAST(count(*) AS BIGINT) AS unique_review_groups,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_review_groups,
       CAST(sum(n) AS BIGINT) AS total_rows_in_grouping,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicated_rows
FROM g GROUP BY category_name
"""

JOIN_QUALITY_SQL = CATALOG_CTES + r"""
SELECT r.category_name, CAST(count(*) AS BIGINT) AS review_count,
       CAST(count(p.parent_asin) AS BIGINT) AS matched_product_count,
       CAST(count(*) - count(p.parent_asin) AS BIGINT) AS unmatched_product_count,
       count(p.parent_asin) / count(*) AS matched_product_ratio,
       (count(*) - count(p.parent_asin)) / count(*) AS unmatched_product_ratio
FROM filtered_reviews r LEFT JOIN filtered_products p USING (category_name, parent_asin)
GROUP BY r.category_name
"""

PRICE_DISTRIBUTION_SQL = CATALOG_CTES + r"""
SELECT category_name, CAST(count(*) AS BIGINT) AS product_count,
       CAST(count(*) FILTER (WHERE price_amount IS NULL) AS BIGINT) AS missing_price_count,
       CAST(count(*) FILTER (WHERE price_amount <= 0) AS BIGINT) AS non_positive_price_count,
       quantile_disc(price_amount, 0.05) FILTER (WHERE price_amount > 0) AS price_p05,
       quantile_disc(price_amount, 0.25) FILTER (WHERE price_amount > 0) AS price_p25,
       quantile_disc(price_amount, 0.50) FILTER (WHERE price_amount > 0) AS price_p50,
       quantile_disc(price_amount, 0.75) FILTER (WHERE price_amount > 0) AS price_p75,
       quantile_disc(price_amount, 0.95) FILTER (WHERE price_amount > 0) AS price_p95,
       max(price_amount) AS max_price_amount
FROM filtered_products GROUP BY category_name
"""

PRODUCT_RETENTION_SQL = CATALOG_CTES + r"""
, b AS (SELECT category_name, count(*) AS n FROM core_products GROUP BY 1),
a AS (SELECT category_name, count(*) AS n,
             count(*) FILTER (WHERE regexp_full_match(coalesce(product_title, ''), '[\t-\r\p{Z}\x{85}]*')) AS bt,
             count(*) FILTER (WHERE regexp_full_match(coalesce(main_category, ''), '[\t-\r\p{Z}\x{85}]*')) AS bm,
             count(*) FILTER (WHERE regexp_full_match(coalesce(store, ''), '[\t-\r\p{Z}\x{85}]*')) AS bs,
             count(*) FILTER (WHERE price_amount IS NULL) AS mp
      FROM filtered_products GROUP BY 1)
SELECT b.category_name, CAST(b.n AS BIGINT) AS original_product_count,
       CAST(coalesce(a.n, 0) AS BIGINT) AS retained_product_count,
       CAST(b.n - coalesce(a.n, 0) AS BIGINT) AS excluded_product_count,
       coalesce(a.n, 0) / b.n AS retained_product_ratio,
       CAST(coalesce(a.bt, 0) AS BIGINT) AS blank_title_count,
       CAST(coalesce(a.bm, 0) AS BIGINT) AS blank_main_category_count,
       CAST(coalesce(a.bs, 0) AS BIGINT) AS blank_store_count,
       CAST(coalesce(a.mp, 0) AS BIGINT) AS missing_price_count
FROM b LEFT JOIN a USING (category_name)
"""

REVIEW_RETENTION_SQL = CATALOG_CTES + r"""
, matched AS (
    SELECT r.category_name, r.parent_asin, p.parent_asin IS NOT NULL AS kept
    FROM core_reviews r LEFT JOIN filtered_products p USING (category_name, parent_asin)
),
before AS (
    SELECT category_name, CAST(count(*) AS BIGINT) AS total_review_count,
           CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS matched_review_count,
           CAST(count(*) FILTER (WHERE NOT kept) AS BIGINT) AS unmatched_review_count,
           count(*) FILTER (WHERE kept) / count(*) AS retained_review_ratio,
           CAST(count(DISTINCT parent_asin) AS BIGINT) AS products_before
    FROM matched GROUP BY 1
),
after AS (
    SELECT r.category_name, count(DISTINCT r.parent_asin) AS products_after,
           count(*) FILTER (WHERE p.parent_asin IS NULL) AS orphans
    FROM filtered_reviews r LEFT JOIN filtered_products p USING (category_name, parent_asin)
    GROUP BY 1
)
SELECT b.*, CAST(coalesce(a.products_after, 0) AS BIGINT) AS products_after,
       CAST(coalesce(a.orphans, 0) AS BIGINT) AS orphan_review_count
FROM before b LEFT JOIN after a USING (category_name)
"""

TEXT_READINESS_SQL = CATALOG_CTES + r"""
, t AS (
    SELECT category_name, coalesce(review_text, '') AS t,
           length(regexp_replace(coalesce(review_text, ''), '^[\t-\r\p{Z}\x{85}]+|[\t-\r\p{Z}\x{85}]+$', '', 'g')) AS l
    FROM filtered_reviews
)
SELECT category_name, CAST(count(*) AS BIGINT) AS review_count,
       CAST(count(*) FILTER (WHERE l > 0) AS BIGINT) AS non_blank_review_text_count,
       CAST(count(*) FILTER (WHERE l >= 30) AS BIGINT) AS review_text_30_plus_count,
       CAST(count(*) FILTER (WHERE l >= 50) AS BIGINT) AS review_text_50_plus_count,
       CAST(count(*) FILTER (WHERE l >= 100) AS BIGINT) AS review_text_100_plus_count,
       CAST(count(*) FILTER (WHERE regexp_matches(t, '[A-Za-z]{3}')) AS BIGINT) AS alphabetic_word_pattern_count,
       CAST(count(*) FILTER (WHERE NOT regexp_matches(t, '[A-Za-z0-9]')) AS BIGINT) AS symbol_only_or_empty_count
FROM t GROUP BY 1
"""

TEXT_QUALITY_SQL = CATALOG_CTES + r"""
, t AS (
    SELECT category_name, review_text,
           length(regexp_replace(coalesce(review_text, ''), '^[\t-\r\p{Z}\x{85}]+|[\t-\r\p{Z}\x{85}]+$', '', 'g')) AS l
    FROM filtered_reviews
)
SELECT category_name, CAST(count(*) AS BIGINT) AS review_count,
       CAST(count(*) FILTER (WHERE l = 0) AS BIGINT) AS blank_review_text_count,
       CAST(count(*) FILTER (WHERE l BETWEEN 1 AND 20) AS BIGINT) AS very_short_review_count,
       CAST(count(*) FILTER (WHERE l BETWEEN 21 AND 50) AS BIGINT) AS short_review_count,
       CAST(count(*) FILTER (WHERE l > 1000) AS BIGINT) AS long_review_count,
       CAST(count(*) FILTER (WHERE NOT regexp_matches(coalesce(review_text, ''), '[A-Za-z]')) AS BIGINT)
           AS no_alphabetic_character_count,
       CAST(count(*) FILTER (WHERE contains(review_text, 'http://') OR contains(review_text, 'https://')
                              OR contains(review_text, 'www.')) AS BIGINT) AS url_present_count,
       avg(l) AS average_review_text_length,
       CAST(max(l) AS BIGINT) AS max_review_text_length
FROM t GROUP BY 1
"""

TAXONOMY_CENSUS_SQL = CATALOG_CTES + r"""
, path AS (
    SELECT DISTINCT category_name, parent_asin, u.element AS value
    FROM core_products, unnest(categories) AS u(element)
    WHERE length(regexp_replace(u.element, '^[\t-\r\p{Z}\x{85}]+|[\t-\r\p{Z}\x{85}]+$', '', 'g')) > 0
)
SELECT category_name, 'main_category' AS level, main_category AS value, CAST(count(*) AS BIGINT) AS product_count
FROM core_products GROUP BY category_name, main_category
UNION ALL
SELECT category_name, 'path_element', value, CAST(count(*) AS BIGINT) FROM path GROUP BY category_name, value
"""

# The general scope: cleaned 1-5 ratings, one primary row per duplicate group (lowest asin first).
GENERAL_SCOPE_CTES = r"""
, review_base AS (
    SELECT category_name, asin, parent_asin, user_id, CAST(round(rating) AS INTEGER) AS rating,
           CASE WHEN helpful_vote >= 0 THEN helpful_vote END AS helpful_vote_clean, helpful_vote,
           verified_purchase, review_date, review_month, review_timestamp_ms,
           NULLIF(regexp_replace(regexp_replace(review_title, '^[\t-\r\p{Z}\x{85}]+|[\t-\r\p{Z}\x{85}]+$', '', 'g'),
                                 '[\t-\r\p{Z}\x{85}]+', ' ', 'g'), '') AS title_clean,
           NULLIF(regexp_replace(regexp_replace(review_text, '^[\t-\r\p{Z}\x{85}]+|[\t-\r\p{Z}\x{85}]+$', '', 'g'),
                                 '[\t-\r\p{Z}\x{85}]+', ' ', 'g'), '') AS text_clean
    FROM filtered_reviews WHERE rating BETWEEN 1 AND 5
),
general_scope AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY category_name, parent_asin, user_id, rating, review_timestamp_ms, title_clean, text_clean
            ORDER BY asin ASC NULLS FIRST, helpful_vote ASC NULLS FIRST, verified_purchase ASC NULLS FIRST,
                     review_date ASC NULLS FIRST) AS rn
        FROM review_base) WHERE rn = 1
)
"""

POLARIZATION_SQL = CATALOG_CTES + GENERAL_SCOPE_CTES + r"""
SELECT category_name, CAST(count(*) AS BIGINT) AS review_count,
       count(*) FILTER (WHERE rating IN (1, 5)) / count(*) AS extreme_rating_ratio,
       count(*) FILTER (WHERE rating = 5) / count(*) AS five_star_ratio,
       count(*) FILTER (WHERE rating = 1) / count(*) AS one_star_ratio,
       count(*) FILTER (WHERE rating IN (1, 2)) / count(*) AS low_rating_ratio,
       count(*) FILTER (WHERE rating IN (4, 5)) / count(*) AS high_rating_ratio,
       avg(coalesce(helpful_vote_clean, 0)) AS average_helpful_vote
FROM general_scope GROUP BY category_name
"""

VERIFIED_BEHAVIOR_SQL = CATALOG_CTES + GENERAL_SCOPE_CTES + r"""
SELECT category_name, verified_purchase, rating, CAST(count(*) AS BIGINT) AS review_count,
       avg(coalesce(helpful_vote_clean, 0)) AS average_helpful_vote,
       count(*) FILTER (WHERE helpful_vote_clean > 0) / count(*) AS helpful_vote_presence_ratio,
       avg(coalesce(length(text_clean), 0)) AS average_review_text_length,
       count(*) FILTER (WHERE coalesce(length(text_clean), 0) >= 250) / count(*) AS long_review_ratio
FROM general_scope GROUP BY category_name, verified_purchase, rating
"""

MONTHLY_SIGNALS_SQL = CATALOG_CTES + GENERAL_SCOPE_CTES + r"""
SELECT category_name, review_month, CAST(count(*) AS BIGINT) AS review_count,
       avg(rating) AS average_rating,
       count(*) FILTER (WHERE rating IN (1, 2)) / count(*) AS low_rating_ratio,
       count(*) FILTER (WHERE rating IN (4, 5)) / count(*) AS high_rating_ratio,
       avg(coalesce(helpful_vote_clean, 0)) AS average_helpful_vote,
       count(*) FILTER (WHERE helpful_vote_clean > 0) / count(*) AS helpful_vote_presence_ratio,
       count(*) FILTER (WHERE coalesce(length(text_clean), 0) >= 250) / count(*) AS long_review_ratio,
       count(*) FILTER (WHERE verified_purchase) / count(*) AS verified_purchase_ratio
FROM general_scope GROUP BY category_name, review_month
"""

SCOPE_COUNTS_SQL = CATALOG_CTES + GENERAL_SCOPE_CTES + r"""
, product_flags AS (
    SELECT category_name, parent_asin,
           length(regexp_replace(coalesce(product_title, ''), '^[\t-\r\p{Z}\x{85}]+|[\t-\r\p{Z}\x{85}]+$', '', 'g')) > 0
               AS usable_title,
           coalesce(price_amount > 0, false) AS usable_price,
           features_json IS NOT NULL AND NOT regexp_full_match(features_json, '[ \t\n\x0B\f\r]*(null|\[[ \t\n\x0B\f\r]*\])[ \t\n\x0B\f\r]*')
               AS usable_features,
           description_json IS NOT NULL AND NOT regexp_full_match(description_json, '[ \t\n\x0B\f\r]*(null|\[[ \t\n\x0B\f\r]*\])[ \t\n\x0B\f\r]*')
               AS usable_description,
           details_json IS NOT NULL AND NOT regexp_full_match(details_json, '[ \t\n\x0B\f\r]*(null|\{[ \t\n\x0B\f\r]*\})[ \t\n\x0B\f\r]*')
               AS usable_details
    FROM filtered_products
),
scoped AS (
    SELECT g.category_name,
           g.text_clean IS NOT NULL AND length(g.text_clean) >= 30 AND regexp_matches(g.text_clean, '[A-Za-z]{3}')
               AS text_ready,
           p.usable_price, p.usable_title AND (p.usable_features OR p.usable_description OR p.usable_details) AS content_ready
    FROM general_scope g LEFT JOIN product_flags p USING (category_name, parent_asin)
),
counts AS (
    SELECT category_name, count(*) AS n_general, count(*) FILTER (WHERE text_ready) AS n_text,
           count(*) FILTER (WHERE usable_price) AS n_price, count(*) FILTER (WHERE content_ready) AS n_content
    FROM scoped GROUP BY 1
),
cats AS (
    SELECT c.category_name, n.* EXCLUDE (category_name)
    FROM (SELECT DISTINCT category_name FROM review_base) c LEFT JOIN counts n USING (category_name)
)
SELECT 'general' AS scope, category_name, CAST(coalesce(n_general, 0) AS BIGINT) AS review_count FROM cats
UNION ALL SELECT 'text', category_name, CAST(coalesce(n_text, 0) AS BIGINT) FROM cats
UNION ALL SELECT 'price', category_name, CAST(coalesce(n_price, 0) AS BIGINT) FROM cats
UNION ALL SELECT 'content', category_name, CAST(coalesce(n_content, 0) AS BIGINT) FROM cats
"""

ORACLES = {
    "profile_rating_distribution": RATING_DISTRIBUTION_SQL,
    "profile_duplicate_signals": DUPLICATE_SIGNALS_SQL,
    "profile_join_quality": JOIN_QUALITY_SQL,
    "profile_price_distribution": PRICE_DISTRIBUTION_SQL,
    "product_retention": PRODUCT_RETENTION_SQL,
    "review_retention": REVIEW_RETENTION_SQL,
    "profile_text_readiness": TEXT_READINESS_SQL,
    "profile_text_quality": TEXT_QUALITY_SQL,
    "taxonomy_census": TAXONOMY_CENSUS_SQL,
    "polarization_summary": POLARIZATION_SQL,
    "verified_rating_behavior": VERIFIED_BEHAVIOR_SQL,
    "monthly_category_signals": MONTHLY_SIGNALS_SQL,
    "analysis_scopes": SCOPE_COUNTS_SQL,
}
