"""From review text to modelling documents on hand-made rows: every branch, cut-off and NULL rule. All reviews are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from reviewscope.config import SamplingSettings
from reviewscope.operators import sampling as S
from reviewscope.operators import text as T
from reviewscope.operators.lexicon import Lexicon


def test_tokens_and_modeling_candidates(spark):
    rows = {  # text, stated length, only symbols -> tokens, letter tokens, digits, non-ASCII, candidate
        "Great  PHONE,\tworks 100% see https://x.y/z now": (47, False, "great phone works 100 see now", 5, True, False, True),
        "one two three four five": (30, False, "one two three four five", 5, False, False, True),
        "one two three four fiver": (29, False, "one two three four fiver", 5, False, False, False),
        "one two three four": (90, False, "one two three four", 4, False, False, False),
        "aa bb cc 1 2": (90, False, "aa bb cc 1 2", 3, True, False, True),
        "aa bb 3 1 2": (90, False, "aa bb 3 1 2", 2, True, False, False),
        "café has very good coffee": (90, False, "caf has very good coffee", 5, False, True, True),
        "marked as symbols but has words": (90, True, "marked as symbols but has words", 6, False, False, False),
        None: (None, False, None, 0, False, False, False),
    }
    df = spark.createDataFrame([("a", t, *r[:2]) for t, r in rows.items()] + [("b", "other category", 90, False)],
                               "category_name string, review_text_clean string, review_text_length int, is_symbol_only_text boolean")
    got = {r["review_text_clean"]: (r["review_text_for_modeling"] or None, r["alphabetic_token_count"], r["contains_digits"],
                                    r["contains_non_ascii"], r["is_text_modeling_candidate"])
           for r in S.tokenize_reviews(df, "a").collect()}
    assert got == {t: r[2:] for t, r in rows.items()}


def test_first_exclusion_reason_and_price_band(spark):
    rows = [("p1", 1.0, 10.0, True), ("p1", 5.0, 20.0, True), ("p1", 2.0, 30.0, False), ("p1", 4.0, 40.0, True),
            ("p2", 1.0, 10.0, False), ("p1", 3.0, None, False), ("p2", 1.0, None, False), ("p1", None, 10.0, True)]
    tokens = spark.createDataFrame([(k, "a", *r, r[2] is not None) for k, r in enumerate(rows)],
                                   "id int, category_name string, parent_asin string, rating double, price_amount double, "
                                   "is_text_modeling_candidate boolean, has_usable_price boolean")
    priority = spark.createDataFrame([("a", "p1", "Monitor", "High")],
                                     "category_name string, parent_asin string, issue_priority_level string, evidence_confidence_level string")
    found = S.text_foundation(tokens, priority)
    got = [(r["comparison_exclusion_reason"], r["price_band"], r["issue_priority_level"]) for r in found.orderBy("id").collect()]
    below = "Below product evidence threshold"
    assert got == [(None, "Budget", "Monitor"), (None, "Upper mid", "Monitor"), ("Not text-modeling eligible", "Upper mid", "Monitor"),
                   (None, "Premium", "Monitor"), (below, "Budget", below), ("Not target sentiment cohort", None, "Monitor"),
                   ("Price unavailable", None, below), ("Not target sentiment cohort", "Budget", "Monitor")]
    assert {r["id"] for r in S.modeling_scope(found).collect()} == {0, 1, 3}


GROUPS = "sentiment_cohort string, verified_purchase boolean, price_band string, issue_priority_level string, parent_asin string"


def test_strata_are_paired_graded_and_share_the_budget(spark):
    d, s = "Dissatisfaction", "Satisfaction"
    sizes = [(d, True, "Budget", "p1", 3), (d, True, "Budget", "p2", 4), (d, True, "Budget", "p3", 1), (s, True, "Budget", "p1", 2),
             (s, True, "Budget", "p4", 10), (d, False, "Budget", "p1", 6), (s, False, "Budget", "p1", 6), (s, False, "Budget", "p2", 6),
             *[(c, True, "Premium", p, 2) for c in (d, s) for p in ("p1", "p2")], *[(c, True, "Upper mid", p, 7) for c in (d, s) for p in ("p1", "p2")],
             (s, True, "Lower mid", "p1", 9), (d, None, "Budget", "p1", 50), (s, None, "Budget", "p1", 50)]
    scope = spark.createDataFrame([(c, v, band, "Monitor", p) for c, v, band, p, n in sizes for _ in range(n)], GROUPS)
    strata = S.allocate_strata(scope, SamplingSettings(reviews_per_group=2, groups_per_stratum=2, stratum_capacity=5, budget=100))
    got = {(r["verified_purchase"], r["price_band"]): (r["balanced_review_capacity"], r["stratum_evidence_level"],
                                                       r["target_review_count_per_sentiment"], r["is_selected_for_modeling"])
           for r in strata.collect()}
    assert got == {(True, "Budget"): (7, "Usable", 33, True), (True, "Upper mid"): (14, "Usable", 67, True),
                   (True, "Premium"): (4, "Comparison thin", 19, False), (False, "Budget"): (6, "Limited", 29, False)}


def test_documents_join_reviews_in_rank_order(spark):
    group = ("Dissatisfaction", True, "Budget", "Monitor", "p1")
    sample = spark.createDataFrame([(*group, 3, "c"), (*group, 1, "a"), (*group, 2, None)],
                                   f"{GROUPS}, review_rank_in_product_stratum int, review_text_for_modeling string")
    scope = spark.createDataFrame([(*group, 1.0, 4, 10), (*group, 2.0, None, 20), (*group, 2.0, 0, 30), (*group, 1.0, 0, 40)],
                                  f"{GROUPS}, rating double, helpful_vote_clean int, review_text_length int")
    products = spark.createDataFrame([("a", "p1", "Lamp", "Shop"), ("b", "p1", "Other", "Other")],
                                     "category_name string, parent_asin string, product_title_clean string, store_clean string")
    first, second = S.build_documents(sample, scope, products, "a", cap=2).orderBy("document_chunk_number").collect()
    assert first["document_id"] == "Dissatisfaction|true|Budget|Monitor|p1|chunk_1" and second["document_id"].endswith("chunk_2")
    assert (first["aggregated_text"], second["aggregated_text"]) == ("a review_boundary ", "c")
    assert (first["sampled_review_count"], first["review_count"], first["sampled_review_ratio"]) == (2, 4, 0.5)
    assert (first["average_rating"], first["average_helpful_vote"], first["average_review_text_length"]) == (1.5, 1.0, 25.0)
    assert (first["product_display_name"], first["store_display_name"]) == ("Lamp", "Shop")


DOCS = "document_id string, analysis_pool_role string, price_band string, issue_priority_level string, parent_asin string, " \
       "sampled_review_count int, aggregated_text string"


@pytest.fixture(scope="module")
def docs(spark):
    row = lambda i, text, n=25, asin="p", role="D": (i, role, "Budget", "Monitor", asin, n, text)
    return spark.createDataFrame([
        row("1", "x" * 100), row("2", "x" * 99), row("3", "x" * 100, 24), row("4", None, asin=None), row("5", "  "), row("5", "br  &amp; 2020 é", role="S"),
        row("6", "x" * 100_001), row("7", "brand &x 202")], DOCS).withColumn("aggregated_text_length", F.length("aggregated_text"))


def test_document_profile_audit_and_usability(spark, docs):
    profile = {r["analysis_pool_role"]: r for r in T.segment_profile(docs).collect()}
    assert (profile["S"]["document_count"], profile["S"]["total_text_length"], profile["S"]["min_text_length"]) == (1, 16, 16)
    assert (profile["D"]["document_count"], profile["D"]["sampled_review_count"], profile["D"]["max_text_length"]) == (7, 174, 100_001)
    audit = {r["check_name"]: r["document_count"] for r in T.document_audit(docs).collect()}
    assert audit == {"documents": 8, "distinct_ids": 7, "duplicate_id_rows": 1, "null_or_blank_text": 2, "null_parent_asin": 1,
                     "has_br_token": 1, "has_html_entity": 1, "has_non_ascii": 1, "has_double_space": 2, "has_digit_run": 1,
                     "over_100000_chars": 1}
    usable = {(r["document_id"], r["clean_text_length"]) for r in T.usable_documents(docs).where("is_usable").collect()}
    assert usable == {("1", 100), ("6", 100_001)}


def test_described_columns(spark):
    rows = spark.createDataFrame([(1.0, 7.0), (2.0, None), (4.0, None), (None, None)], "a double, b double").withColumn("c", F.lit(None))
    got = {r["column_name"]: r for r in T.describe_documents(rows, ["a", "b", "c"]).collect()}
    assert (got["a"]["count"], got["a"]["min"], got["a"]["p25"], got["a"]["p50"], got["a"]["max"]) == (3, 1.0, 1.5, 2.0, 4.0)
    assert got["a"]["std"] == pytest.approx(1.5275, abs=1e-4)
    assert (got["b"]["count"], got["b"]["mean"], got["b"]["std"]) == (1, 7.0, None) and (got["c"]["count"], got["c"]["mean"]) == (0, None)


def test_sample_is_the_first_in_hash_order(spark):
    rows = [(str(i), "D" if i % 3 else "S", "Budget", "Monitor", "p", 1, "") for i in range(30)]
    got = T.stratified_sample(spark.createDataFrame(rows, DOCS), n=4).collect()
    for role in "DS":
        ids = sorted((r[0] for r in rows if r[1] == role), key=lambda i: hashlib.md5(f"42|{i}".encode()).hexdigest())
        assert [r["document_id"] for r in sorted(got, key=lambda r: r["sample_rank"]) if r["analysis_pool_role"] == role] == ids[:4]


LEXICON = Lexicon(families={"transaction": ["refund"], "evaluative": ["great"], "delivery": ["late"], "failure": ["broke", "great"]})


def test_views_drop_families_and_coverage_counts_terms(spark):
    tokens = spark.createDataFrame([("1", "refund broke review_boundary late broke", 4), ("2", "great late refund", 3)],
                                   "document_id string, modeling_text string, token_count int")
    views = T.cause_views(tokens, LEXICON)
    got = {(r["document_id"], r["view"]): (r["view_text"], r["token_count"]) for r in views.collect()}
    assert got == {("1", "broad"): ("refund broke review_boundary late broke", 4), ("1", "root_cause"): ("broke review_boundary late broke", 3),
                   ("1", "product_cause"): ("broke review_boundary broke", 2), ("2", "broad"): ("great late refund", 3),
                   ("2", "root_cause"): ("late", 1), ("2", "product_cause"): ("", 0)}
    found = {(r["view"], r["family"], r["term"]): (r["document_count"], r["document_ratio"]) for r in T.lexicon_coverage(views, LEXICON).collect()}
    assert len(found) == 3 * (5 + 4)
    assert found["broad", "failure", "broke"] == (1, 0.5) and found["broad", "failure", None] == (2, 1.0)
    assert found["root_cause", "delivery", "late"] == (2, 1.0) and found["product_cause", "delivery", None] == (0, 0.0)
    stats = {r["view"]: r for r in T.cause_view_stats(views).collect()}
    assert (stats["product_cause"]["blank_count"], stats["product_cause"]["median_token_count"], stats["broad"]["under_30_count"]) == (1, 1.0, 2)


def test_clipping_impact_and_diagnostics(spark):
    clipped = spark.createDataFrame([("1", "a b c", True, 200, 120), ("2", "d", False, 10, 10), ("3", "", False, 20, 20)],
                                    "document_id string, clipped_text string, was_clipped boolean, review_count_before int, review_count_after int")
    tokens = spark.createDataFrame([("1", "aa aa review_boundary a1 " + "z" * 31, 4), ("2", "dd", 1)],
                                   "document_id string, modeling_text string, token_count int")
    impact = {r["group"]: tuple(r)[1:] for r in T.clipping_impact(clipped, tokens).collect()}
    assert impact["clipped"] == (1, 1 / 3, 200.0, 120.0, 4.0) and impact["unclipped"] == (2, 1 / 3, 15.0, 15.0, 0.5)
    assert impact["all"][0] == 3 and impact["all"][4] == pytest.approx(5 / 3)
    docs = spark.createDataFrame([("1", "D", "w " * 10), ("2", "D", "w " * 100), ("3", "S", None)],
                                 "document_id string, analysis_pool_role string, aggregated_text string")
    normalized = docs.select("document_id", F.lit("v w").alias("normalized_text"))
    collapsed = docs.select("document_id", (F.col("document_id") == "2").alias("had_long_run"))
    got = {r["document_id"]: r for r in T.corpus_diagnostics(docs, normalized, collapsed, clipped, tokens).collect()}
    one, two, three = got["1"], got["2"], got["3"]
    assert (one["raw_word_count"], one["cleaned_word_count"], one["clipped_word_count"], one["token_count"]) == (10, 2, 3, 4)
    assert (one["unique_token_ratio"], one["retention_ratio"], one["low_retention"], one["low_uniqueness"]) == (0.75, 0.4, False, False)
    assert (one["digit_token_residue"], one["overlong_token_residue"], one["under_100_words"], two["under_100_words"]) == (1, 1, True, False)
    assert two["low_retention"] and two["had_long_run"] and (three["token_count"], three["retention_ratio"]) == (0, None)
