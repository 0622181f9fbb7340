"""Cut-offs and branches of the prioritisation, report and issue-brief tables, on rows made up for these tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewscope.operators import issue_briefs as IB
from reviewscope.operators import nmf as NMF
from reviewscope.operators import priority as PR
from reviewscope.operators import reports as R
from reviewscope.operators.lexicon import ThemeRule

PRODUCT = ("category_name string, parent_asin string, product_title string, store_name string, review_count long, "
           "average_rating double, low_rating_ratio double, one_star_ratio double, helpful_vote_presence_ratio double, "
           "text_analysis_ready_ratio double")


def by(df, key):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("level, caution, quality", [("Strong", "None", "High"), ("Limited", "Limited category metadata", "Moderate")])
def test_issue_priority_against_peers(spark, level, caution, quality):
    rows = [("c", f"p{i}", "t", "s", 300, 4.9 - i / 20, i / 100, 0.01, 0.1, 0.9) for i in range(1, 21)]
    rows += [("c", "worst", "t", None, 2000, 1.5, 0.9, 0.8, 0.9, 0.8), ("c", "bad", "t", "s", 999, 1.6, 0.8, 0.8, 0.9, 0.9),
             ("c", "unread", "t", "s", 1000, 4.9, 0.0, 0.0, 0.0, 0.79), ("c", "untitled", None, "s", 300, 4.9, 0.0, 0.0, 0.0, 0.9),
             ("c", "small", "t", "s", 249, 1.0, 1.0, 1.0, 1.0, 1.0)]
    coverage = spark.createDataFrame([("c", level)], "category_name string, content_analysis_coverage_level string")
    out = by(PR.issue_priority(spark.createDataFrame(rows, PRODUCT), coverage), "parent_asin")
    assert "small" not in out and len(out) == 24
    assert [out[p]["issue_priority_level"] for p in ("worst", "bad", "p1")] == ["Highest priority", "Priority review", "Monitor"]
    assert [out[p]["evidence_confidence_level"] for p in ("worst", "bad", "unread")] == ["High", "Moderate", "Moderate"]
    assert (out["p1"]["business_use_caution"], out["p1"]["product_identification_quality"]) == (caution, quality)
    assert out["untitled"]["product_identification_quality"] == "Low"
    assert out["untitled"]["business_use_caution"] == (caution if level == "Limited" else "Missing product title")


def reviewed(spark, products):
    """One row per review: (product, reviews, low-rated ones, has a title, features, details)."""
    df = spark.createDataFrame(products, "parent_asin string, n int, low int, title boolean, features boolean, details boolean")
    return df.select("*", F.explode(F.sequence(F.lit(1), "n")).alias("i")).select(
        F.lit("c").alias("category_name"), "parent_asin", F.when(F.col("i") <= F.col("low"), 1).otherwise(5).alias("rating"),
        F.when(F.col("i") <= F.col("low"), 1).otherwise(0).alias("helpful_vote_clean"), F.lit(True).alias("is_text_analysis_ready"),
        F.col("title").alias("has_usable_product_title"), F.lit(True).alias("has_usable_store"),
        F.col("features").alias("has_usable_features"), F.lit(False).alias("has_usable_description"),
        F.col("details").alias("has_usable_details"))


def test_metadata_and_content_gaps(spark):
    plain = [(f"p{i}", 100, i, True, True, True) for i in range(1, 16)]
    general = reviewed(spark, [*plain, ("worst", 300, 290, True, False, True), ("bare", 100, 90, True, False, False),
                               ("untitled", 100, 0, False, True, True), ("tiny", 10, 0, True, False, True)])
    coverage = lambda level: spark.createDataFrame(
        [("c", 2100, 2000, level)], "category_name string, total_review_count long, content_analysis_review_count long, "
                                    "content_analysis_coverage_level string")
    meta = PR.metadata_summary(general, coverage("Strong"))
    row = meta.first()
    assert (row["review_count"], row["reviewed_product_count"], row["content_excluded_review_count"]) == (2010, 19, 100)
    assert (row["products_with_title"], row["products_with_minimum_support"], row["products_with_rich_support"]) == (18, 17, 15)
    assert row["reviews_with_rich_support"] == 1500 and row["rich_support_product_ratio"] == pytest.approx(15 / 19)
    out = by(PR.content_gap_priority(general, coverage("Usable"), meta), "parent_asin")
    label = lambda p: tuple(out[p][c] for c in ("content_gap_type", "content_priority_level", "content_evidence_level"))
    assert label("worst") == ("Missing rich support", "Highest priority", "High")
    assert label("bare") == ("Missing minimum support", "Priority review", "Moderate")
    assert label("untitled") == ("Missing title", "Use with caution", "Moderate")
    assert label("tiny") == ("Missing rich support", "Monitor", "Low") and label("p1") == ("None", "Monitor", "Moderate")
    limited = PR.content_gap_priority(general, coverage("Limited"), meta)
    assert {(r[0], r[1]) for r in limited.select("content_priority_level", "content_evidence_level").collect()} == \
        {("Use with caution", "Low")}


def test_trust_groups_and_report(spark):
    rows = [("c", True, 1, 60_000, 1.0), ("c", True, 2, 40_000, 2.0), ("c", False, 3, 10_000, 0.0), ("c", None, 5, 9_999, 0.0)]
    behavior = spark.createDataFrame(rows, "category_name string, verified_purchase boolean, rating int, review_count long, x double") \
        .select("*", *[F.col("x").alias(c) for c in ("average_helpful_vote", "helpful_vote_presence_ratio",
                                                     "average_review_text_length", "long_review_ratio")])
    trust = PR.trust_summary(behavior)
    out = by(trust, "verified_purchase")
    assert [out[v]["segment_evidence_level"] for v in (True, False, None)] == ["High", "Moderate", "Limited"]
    assert out[True]["review_count"] == 100_000 and out[True]["average_helpful_vote"] == pytest.approx(1.4)
    assert {r["verified_purchase_label"] for r in R.report_trust(trust).collect()} == {"Verified purchase", "Non-verified purchase"}


def test_price_strength_and_band_order(spark):
    bands = spark.createDataFrame([("a", "Premium"), ("b", "Budget"), ("c", "Lower mid")], "category_name string, price_band string")
    coverage = spark.createDataFrame([("a", 0.7, "x"), ("b", 0.5, "x"), ("c", 0.4999, "x")],
                                     "category_name string, price_analysis_coverage_ratio double, price_analysis_coverage_level string")
    behavior = PR.price_behavior(bands, coverage)
    assert {k: (r["price_interpretation_strength"], r["price_band_order"]) for k, r in by(behavior, "category_name").items()} == \
        {"a": ("Strong", 4), "b": ("Usable with caution", 1), "c": ("Limited", 2)}
    assert set(by(R.report_price(behavior), "category_name")) == {"a", "b"}


def test_label_counts_actions_and_top_products(spark):
    priority = spark.createDataFrame(
        [("c", f"p{i}", f"n{i}", "s", 100 + i // 2, 4.0, i / 10, "Highest priority" if i < 4 else "Monitor", "High", "None")
         for i in range(6)], "category_name string, parent_asin string, product_display_name string, store_display_name string, "
        "review_count long, average_rating double, low_rating_ratio double, issue_priority_level string, "
        "evidence_confidence_level string, business_use_caution string")
    top = R.top_products_per_level(priority, k=3).where("issue_priority_level = 'Highest priority'").orderBy("rank_in_level")
    assert [r["parent_asin"] for r in top.collect()] == ["p3", "p2", "p1"]
    assert R.report_issue_actions(priority).count() == 4
    gaps = spark.createDataFrame([("c", "None", "Monitor"), ("c", "Missing title", "Priority review")],
                                 "category_name string, content_gap_type string, content_priority_level string")
    assert R.report_content_actions(gaps).count() == 1
    months = spark.createDataFrame([("c", "Low")], "category_name string, trend_evidence_level string")
    counts = {(r["label_kind"], r["label"]): r["item_count"] for r in R.label_counts(priority, gaps, months).collect()}
    assert counts[("issue_priority", "Highest priority")] == 4 and counts[("trend_evidence", "Low")] == 1 and len(counts) == 7


def test_executive_overview_shares(spark):
    feedback = spark.createDataFrame([("a", 1000, 3.0, 0.3), ("b", 10, 5.0, 0.0)], "category_name string, "
                                     "analysis_review_count long, average_rating double, low_rating_ratio double")
    priority = spark.createDataFrame([("a", 300, 0.5, "Highest priority"), ("a", 100, 0.3, "Priority review"), ("a", 300, 0.1, "Monitor")],
                                     "category_name string, review_count long, low_rating_ratio double, issue_priority_level string")
    out = by(R.executive_overview(feedback, priority), "category_name")
    assert tuple(out["a"])[4:] == (3, 1, 1, pytest.approx(0.4), pytest.approx(0.6))
    assert tuple(out["b"])[4:] == (0, 0, 0, 0.0, None)


def test_issue_briefs_and_trends(spark):
    rule = lambda name, word, rank: ThemeRule(name, rank, rank, [], [word], ["broken"], [], False, 0.8)
    rules = [rule("power", "charger", 2), rule("sound", "speaker", 1), rule("unseen", "lens", 3)]
    d = dt.date
    rows = [("p", 1, d(2020, 1, 5), "charger speaker broken"), ("p", 2, None, "charger fine"), ("p", 5, d(2020, 1, 9), "charger broken"),
            ("q", 1, d(2020, 3, 1), "charger broken"), ("q", 2, d(2021, 1, 1), None)]
    tokens = spark.createDataFrame(rows, "parent_asin string, rating int, review_date date, review_text_for_modeling string") \
        .withColumn("review_month", F.trunc("review_date", "month").cast("date")).withColumn("product_title_clean", F.lit(None).cast("string"))
    themed = IB.low_rated_themes(tokens, rules)
    ranks = spark.createDataFrame([(r.bucket_name, r.match_rank) for r in rules], "bucket_name string, match_rank int")
    levels = spark.createDataFrame([("q", "Monitor")], "parent_asin string, issue_priority_level string")
    brief = {(r["parent_asin"], r["bucket_name"]): r for r in IB.product_issue_brief(themed, ranks, levels).collect()}
    assert set(brief) == {("p", "power"), ("p", "sound"), ("q", "power")}
    assert [brief[("p", t)]["theme_rank"] for t in ("sound", "power")] == [1, 2]
    power = brief[("q", "power")]
    assert (power["low_rated_reviews"], power["matched_share"], power["category_share"], power["lift"]) == (2, 0.5, 0.5, 1.0)
    assert power["issue_priority_level"] == "Monitor" and brief[("p", "power")]["issue_priority_level"] is None
    trend = {(r["bucket_name"], r["review_month"]): r for r in IB.issue_theme_trends(themed, [r.bucket_name for r in rules]).collect()}
    assert len(trend) == 9 and trend[("unseen", d(2020, 1, 1))]["matched_reviews"] == 0
    assert trend[("sound", d(2020, 3, 1))]["share_3_month"] == 0.5
    assert trend[("power", d(2021, 1, 1))]["change_12_month"] == -1.0 and trend[("power", d(2020, 3, 1))]["change_12_month"] is None


def test_batch_least_squares_equals_exact_solver():
    rng = np.random.default_rng(3)
    H = rng.random((6, 40)) * (rng.random((6, 40)) < 0.4)
    H[5] = 0
    targets = rng.normal(size=(50, 40)) @ H.T
    batch = NMF.solve_batch(H @ H.T, targets)
    assert np.allclose(batch, [NMF.nnls_gram(H @ H.T, b) for b in targets], atol=1e-7)


def test_rows_with_similar_topics_are_solved_in_batches(monkeypatch):
    rng = np.random.default_rng(5)
    H = rng.random((6, 1)) @ np.ones((1, 40)) + 0.3 * rng.random((6, 40))
    targets = rng.random((200, 40)) @ H.T
    exact = [NMF.nnls_gram(H @ H.T, b) for b in targets]
    one_by_one = []
    monkeypatch.setattr(NMF, "nnls_gram", lambda G, b: one_by_one.append(b))
    assert np.allclose(NMF.solve_batch(H @ H.T, targets), exact, atol=1e-9) and not one_by_one
