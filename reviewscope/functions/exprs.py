"""Shared definitions, each written once as a Column builder.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Text helpers use Java's Unicode-aware white-space class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), as Java's (?U)\s matches it.
_WS = r"(?U)\s"
_LEAD_TRAIL_WS = r"(?U)^\s+|\s+$"
# What a clean text doesn't hold: white space other than a space, two spaces in a row, or a space at either end.
_UNCLEAN_WS = r"(?U)[\s&&[^ ]]|  |^ | $"

# Lift smoothing used by every cohort comparison.
LIFT_EPSILON = 1e-6


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (NULL stays NULL)."""
    return F.regexp_replace(col(c), _LEAD_TRAIL_WS, "")


def collapse_ws(c: str | Column) -> Column:
    """Turn every run of Unicode white space into one ASCII space."""
    return F.regexp_replace(col(c), _WS + "+", " ")


def clean_text(c: str | Column) -> Column:
    """Trim, collapse white-space runs to one space, and turn empty into NULL.

    Most texts are clean already, and finding that out costs far less than rewriting them.
    """
    x = col(c)
    return F.nullif(F.when(x.rlike(_UNCLEAN_WS), F.trim(collapse_ws(x))).otherwise(x), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """NULL, or empty after trimming Unicode white space."""
    return col(c).isNull() | (strip_ws(c) == "")


def trimmed_length(c: str | Column) -> Column:
    """Character length after trimming, with NULL read as empty."""
    return F.length(strip_ws(F.coalesce(col(c), F.lit(""))))


def has_ascii_letter_run(c: str | Column, n: int = 3) -> Column:
    return F.coalesce(col(c).rlike(f"[A-Za-z]{{{n}}}"), F.lit(False))


def has_ascii_alnum(c: str | Column) -> Column:
    return F.coalesce(col(c).rlike("[A-Za-z0-9]"), F.lit(False))


def has_ascii_letter(c: str | Column) -> Column:
    return F.coalesce(col(c).rlike("[A-Za-z]"), F.lit(False))


def contains_url(c: str | Column) -> Column:
    """Case-sensitive 'http://', 'https://' or 'www.' anywhere in the text."""
    x = col(c)
    return F.coalesce(
        x.contains("http://") | x.contains("https://") | x.contains("www."), F.lit(False)
    )


def json_is_null_or_empty_array(c: str | Column) -> Column:
    """NULL, JSON null or an empty JSON array."""
    x = col(c)
    return x.isNull() | x.rlike(r"^\s*null\s*$") | x.rlike(r"^\s*\[\s*\]\s*$")


def json_is_null_or_empty_object(c: str | Column) -> Column:
    """NULL, JSON null or an empty JSON object."""
    x = col(c)
    return x.isNull() | x.rlike(r"^\s*null\s*$") | x.rlike(r"^\s*\{\s*\}\s*$")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows for which cond is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def share_where(cond: Column) -> Column:
    """Share of rows for which cond is true."""
    return F.avg(F.when(F.coalesce(cond, F.lit(False)), 1.0).otherwise(0.0))


def lift(a: Column, b: Column, eps: float = LIFT_EPSILON) -> Column:
    return (a + F.lit(eps)) / (b + F.lit(eps))


def rating_metrics(rating: str = "rating", prefix_count: str = "review_count") -> list[Column]:
    """Count, mean rating and the five rating-share metrics."""
    r = F.col(rating)
    return [
        F.count(F.lit(1)).alias(prefix_count),
        F.avg(r.cast("double")).alias("average_rating"),
        share_where(r.isin(1, 2)).alias("low_rating_ratio"),
        share_where(r.isin(4, 5)).alias("high_rating_ratio"),
        share_where(r == 1).alias("one_star_ratio"),
        share_where(r == 5).alias("five_star_ratio"),
        share_where(r.isin(1, 5)).alias("extreme_rating_ratio"),
    ]


def engagement_metrics(
    vote: str = "helpful_vote_clean",
    length: str = "review_text_length",
    verified: str | None = "verified_purchase",
    long_review_chars: int = 250,
) -> list[Column]:
    """Mean votes (NULL as 0), vote presence, mean length, long-review and verified shares."""
    v = F.col(vote)
    out = [
        F.avg(F.coalesce(v, F.lit(0)).cast("double")).alias("average_helpful_vote"),
        share_where(v > 0).alias("helpful_vote_presence_ratio"),
        F.avg(F.col(length).cast("double")).alias("average_review_text_length"),
        share_where(F.col(length) >= long_review_chars).alias("long_review_ratio"),
    ]
    if verified is not None:
        out.append(share_where(F.col(verified) == F.lit(True)).alias("verified_purchase_ratio"))
    return out


def price_band(price: Column, p25: Column, p50: Column, p75: Column, p95: Column) -> Column:
    """First band whose upper cut the price does not exceed."""
    return (
        F.when(price.isNull(), F.lit(None).cast("string"))
        .when(price <= p25, "Budget")
        .when(price <= p50, "Lower mid")
        .when(price <= p75, "Upper mid")
        .when(price <= p95, "Premium")
        .otherwise("Very premium")
    )


# Price bands in display order.
PRICE_BANDS = ["Budget", "Lower mid", "Upper mid", "Premium", "Very premium"]
# Issue priority levels in display order.
PRIORITY_LEVELS = ["Highest priority", "Priority review", "Monitor"]


def rating_group(rating: Column) -> Column:
    return (
        F.when(rating.isin(1, 2), "Low rating")
        .when(rating == 3, "Mid rating")
        .when(rating.isin(4, 5), "High rating")
        .otherwise("Other")
    )


def sentiment_cohort(rating: Column) -> Column:
    return (
        F.when(rating.isin(1, 2), "Dissatisfaction")
        .when(rating.isin(4, 5), "Satisfaction")
        .otherwise("Neutral")
    )


def level(ratio_col: Column, high: float, moderate: float, labels=("High", "Moderate", "Low")) -> Column:
    """Three-step ladder; a ratio at a cut-off takes the higher level, NULL the lowest."""
    return (
        F.when(ratio_col >= high, labels[0])
        .when(ratio_col >= moderate, labels[1])
        .otherwise(labels[2])
    )


def display_name(title: Column, asin: Column) -> Column:
    return F.coalesce(title, F.concat(F.lit("ASIN "), asin))


def store_display_name(store: Column) -> Column:
    return F.coalesce(store, F.lit("Unknown store"))


def md5_order_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '|', NULL parts written empty."""
    return F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))
