"""Issue themes of low-rated reviews: which products raise them, and how they move month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.operators.lexicon import ThemeRule
from reviewscope.operators.stats import with_scalars
from reviewscope.operators.themes import match_themes


def low_rated_themes(tokens: DataFrame, rules: list[ThemeRule]) -> DataFrame:
    """Every review with rating 1 or 2: product, date, month and the distinct themes it raises."""
    low = tokens.where(F.col("rating").isin(1, 2)).select(
        "parent_asin", "review_date", "review_month", F.col("product_title_clean").alias("product_display_name"),
        F.coalesce("review_text_for_modeling", F.lit("")).alias("review_text"))
    return match_themes(low, rules).select(
        "parent_asin", "review_date", "review_month", F.array_distinct("matched_buckets").alias("themes"))


def product_issue_brief(themed: DataFrame, rules: DataFrame, priority: DataFrame) -> DataFrame:
    """One row per product and theme that its low-rated reviews raise, against the share of all such reviews.

    Grouped counts carry the work; the joined tables have one row per product or per theme.
    """
    reviews = themed.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("low_rated_reviews"))
    raised = themed.select("parent_asin", "review_date", F.explode("themes").alias("bucket_name")) \
        .groupBy("parent_asin", "bucket_name").agg(
            F.count(F.lit(1)).alias("matched_reviews"), F.min("review_date").alias("first_review_date"),
            F.max("review_date").alias("last_review_date"))
    category = with_scalars(raised.groupBy("bucket_name").agg(F.sum("matched_reviews").alias("_raised")),
                            reviews.agg(F.sum("low_rated_reviews").alias("_all")))
    ranks = rules.groupBy("bucket_name").agg(F.min("match_rank").alias("_rank"))
    levels = priority.select("parent_asin", "issue_priority_level")
    j = raised.join(reviews, "parent_asin").join(category, "bucket_name").join(ranks, "bucket_name") \
        .join(levels, "parent_asin", "left")
    share, usual = F.col("matched_reviews") / F.col("low_rated_reviews"), F.col("_raised") / F.col("_all")
    order = Window.partitionBy("parent_asin").orderBy(F.col("matched_reviews").desc(), "_rank", "bucket_name")
    return j.select(
        "parent_asin", "bucket_name", "issue_priority_level", "low_rated_reviews", "matched_reviews",
        share.alias("matched_share"), usual.alias("category_share"), (share / usual).alias("lift"),
        F.row_number().over(order).alias("theme_rank"), "first_review_date", "last_review_date")


def issue_theme_trends(themed: DataFrame, themes: list[str]) -> DataFrame:
    """Each theme's share of the low-rated reviews by month, over three months, and against a year earlier.

    The windows run over one row per theme and calendar month.
    """
    dated = themed.where(F.col("review_month").isNotNull())
    months = dated.groupBy("review_month").agg(F.count(F.lit(1)).alias("low_rated_reviews"))
    raised = dated.select("review_month", F.explode("themes").alias("bucket_name")) \
        .groupBy("review_month", "bucket_name").agg(F.count(F.lit(1)).alias("matched_reviews"))
    names = F.array(*[F.lit(t) for t in sorted(set(themes))]).cast("array<string>")
    grid = months.select("*", F.explode(names).alias("bucket_name")).join(raised, ["review_month", "bucket_name"], "left") \
        .withColumn("matched_reviews", F.coalesce("matched_reviews", F.lit(0)).cast("bigint")) \
        .withColumn("_month", F.year("review_month") * 12 + F.month("review_month"))
    by_month = Window.partitionBy("bucket_name").orderBy("_month")
    quarter, year_before = by_month.rangeBetween(-2, 0), by_month.rangeBetween(-12, -12)
    shares = grid.withColumn(
        "share_3_month", F.sum("matched_reviews").over(quarter) / F.sum("low_rated_reviews").over(quarter))
    return shares.select(
        "bucket_name", "review_month", "low_rated_reviews", "matched_reviews",
        (F.col("matched_reviews") / F.col("low_rated_reviews")).alias("matched_share"), "share_3_month",
        (F.col("share_3_month") - F.first("share_3_month").over(year_before)).alias("change_12_month"))
