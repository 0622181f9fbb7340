"""Phrase search, rule errors and topic profiles on hand-made rows. Reviews, titles and labels are made up."""

import random

import pytest
from pyspark.sql import functions as F

from reviewscope.operators import themes as K
from reviewscope.operators import topics as TP
from reviewscope.operators.lexicon import load_rules


def held(text, terms):
    words = text.split(" ")
    return any(words[k:k + len(t.split())] == t.split() for t in terms for k in range(len(words)) if t.split())


def test_one_search_finds_what_a_search_per_term_finds(spark):
    rng = random.Random(2)
    words = ["a", "ab", "b", "a.b", "c+", "abc", "stop"]
    terms = sorted({" ".join(rng.choices(words, k=rng.randint(1, 3))) for _ in range(40)}) + ["", "  ", None]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 9))) for _ in range(300)]
    phrases = K.phrases_of(terms)
    wanted = [rng.sample(terms, 3) for _ in range(12)]
    found = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string").select(
        "text", K.phrases_in(F.col("text"), phrases).alias("found"))
    rows = found.select("text", *[K.holds_term(F.col("found"), phrases, w).alias(f"w{k}") for k, w in enumerate(wanted)]).collect()
    for r in rows:
        assert [r[f"w{k}"] for k in range(12)] == [held(r["text"] or "", [t for t in w if t]) for w in wanted], r["text"]


RULES = "bucket_name string, display_order int, match_rank int, title_terms array<string>, review_terms array<string>, " \
        "failure_terms array<string>, exclude_terms array<string>, title_only boolean, precision_target double"


@pytest.fixture(scope="module")
def rules_df(spark):
    return spark.createDataFrame([
        ("power", 1, 1, ["charger"], ["battery", "battery pack"], ["died", "stopped working"], ["toy"], False, 0.9),
        ("sound", 2, 2, ["speaker"], ["volume"], ["crackles"], [], True, 0.8)], RULES)


def test_match_flags_gate_exclusion_and_primary_theme(spark, rules_df):
    rows = [("Fast Charger!", "it died"), ("Lamp", "battery died"), ("Lamp", "battery fine"), ("Toy Charger", "it died"),
            ("Charger", "the toy died"), ("Lamp", "volume crackles"), ("Speaker", "crackles and the battery stopped working"),
            (None, "batteries died"), ("Lamp", "stopped battery working")]
    units = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "id int, product_display_name string, review_text string")
    got = K.match_themes(units, load_rules(rules_df)).orderBy("id").collect()
    assert [r["matched_buckets"] for r in got] == [["power"], ["power"], [], [], [], [], ["power", "sound"], [], []]
    assert [r["review_primary_bucket"] for r in got] == ["power", "power", None, None, None, None, "power", None, None]
    hits = {h["bucket_name"]: h for h in got[5]["theme_hits"]}["sound"]
    assert (hits["title_hit"], hits["review_hit"], hits["failure_hit"], hits["object_gate"]) == (False, True, True, False)
    assert K.match_themes(units, []).select("matched_bucket_count").distinct().collect()[0][0] == 0


DOC = "document_id string, review_total_count int, analysis_pool_role string, price_band string, issue_priority_level string, " \
      "product_display_name string, matched_buckets array<string>, matched_bucket_count int"


def test_document_themes_hold_at_two_reviews(spark, rules_df):
    doc = lambda i, n, found: (i, n, K.ROLE_D if i < "d3" else K.ROLE_S, "Budget", "Monitor", "X", found, len(found))
    matches = spark.createDataFrame(
        [doc("d1", 4, ["power", "sound"]), doc("d1", 4, ["power", "sound"]), doc("d1", 4, ["sound"]), doc("d1", 4, []),
         doc("d2", 3, ["power"]), doc("d2", 3, []), doc("d2", 3, []), doc("d3", 1, []),
         doc("d4", 2, ["power"]), doc("d4", 2, ["power"])], DOC)
    rules = load_rules(rules_df)
    pairs = K.theme_pairs(matches, rules)
    counts = {(r["document_id"], r["bucket_name"]): (r["matched_review_count"], r["matched_review_ratio"], r["holds"]) for r in pairs.collect()}
    assert counts == {("d1", "power"): (2, 0.5, True), ("d1", "sound"): (3, 0.75, True), ("d2", "power"): (1, 1 / 3, False),
                      ("d4", "power"): (2, 1.0, True)}
    docs = K.document_themes(matches, pairs)
    assert {r["document_id"]: (r["held_buckets"], r["has_any_bucket"], r["has_multiple_buckets"]) for r in docs.collect()} == {
        "d1": (["power", "sound"], True, True), "d2": ([], False, False), "d3": ([], False, False), "d4": (["power"], True, False)}
    assert {r["document_id"]: r["primary_bucket"] for r in K.primary_theme(pairs).collect()} == {"d1": "sound", "d4": "power"}
    coverage = {r["analysis_pool_role"]: r for r in K.theme_coverage(docs).collect()}
    assert (coverage[K.ROLE_D]["document_count"], coverage[K.ROLE_D]["any_bucket_count"], coverage[K.ROLE_D]["unclassified_ratio"]) == (2, 1, 0.5)
    lift = {r["bucket_name"]: r for r in K.theme_lift(docs, rules_df).collect()}
    assert (lift["power"]["ratio_d"], lift["power"]["ratio_s"], lift["power"]["gap"], lift["power"]["lift"]) == (0.5, 0.5, 0.0, 1.0)
    assert (lift["sound"]["document_count_d"], lift["sound"]["document_count_s"]) == (1, 0)


def test_rule_errors_name_the_terms_of_false_matches(spark, rules_df):
    labels = spark.createDataFrame(
        [(1, "TRUE", "p1", "u1", 10), (2, " false", "p1", "u2", 10), (2, " false", "p1", "u2", 10), (3, "FALSE", "p2", "u3", 10),
         (4, "maybe", "p2", "u4", 10), (5, "TRUE", "gone", "u5", 10), (6, "TRUE", None, "u1", 10)],
        "label_id long, verdict string, parent_asin string, user_id string, review_timestamp long") \
        .select("*", F.lit("positive").alias("sheet"), F.lit("power").alias("bucket_name"))
    reviews = spark.createDataFrame(
        [("c", "p1", "u1", 10, "The battery, died!"), ("c", "p1", "u2", 10, "BATTERY pack fine"), ("c", "p1", "u2", 10, "it stopped  working"),
         ("c", "p2", "u3", 10, None), ("c", None, "u1", 10, "battery")],
        "category_name string, parent_asin string, user_id string, timestamp long, text string")
    products = spark.createDataFrame([("c", "p1", "USB-Charger"), ("other", "p2", "Charger")],
                                     "category_name string, parent_asin string, product_title string")
    rows = K.rule_errors(labels, rules_df, load_rules(rules_df), reviews, products).collect()
    got = {(r["bucket_name"], r["term_kind"], r["term"]): tuple(r)[3:] for r in rows}
    assert len(got) == len(rows) == 8
    assert got["power", "title", "charger"] == (2, 1, 0.5, 0.0)
    assert got["power", "review", "battery"] == (2, 1, 0.5, 0.0)
    assert got["power", "review", "battery pack"] == (1, 1, 0.0, 0.5)
    assert got["power", "failure", "died"] == (1, 0, 1.0, 0.0)
    assert got["power", "failure", "stopped working"] == (1, 1, 0.0, 0.5)
    assert got["sound", "review", "volume"] == (0, 0, None, None)


def test_topic_profiles_rank_terms_and_documents(spark):
    rows = [(str(i), role, topic, strength, 10, rating, None if i % 2 else 1.0)
            for i, role, topic, strength, rating in [(9, "D", 0, 0.5, 1.0), (10, "D", 0, 0.5, 2.0), (11, "D", 0, 0.9, 3.0),
                                                     (12, "D", 1, 0.1, 1.0), (13, "S", 0, 0.2, 5.0)]]
    assigned = spark.createDataFrame(rows, "document_id string, analysis_pool_role string, dominant_topic int, topic_strength double, "
                                           "sampled_review_count long, average_rating double, average_helpful_vote double")
    terms = spark.createDataFrame([(0, 2, "b"), (0, 1, "z"), (2, 1, "q")], "topic int, term_rank int, term string")
    view = spark.createDataFrame([("9", "one review_boundary two"), ("11", "x" * 700)], "document_id string, view_text string")
    got = {(r["analysis_pool_role"], r["topic"]): r for r in TP.topic_profiles(assigned, terms, view, shown=2).collect()}
    assert got.keys() == {("D", 0), ("D", 1), ("S", 0)}
    first = got["D", 0]
    assert first["top_terms"] == ["z", "b"] and got["D", 1]["top_terms"] == []
    assert (first["document_count"], first["review_count"], first["median_strength"], first["mean_rating"]) == (3, 30, 0.5, 2.0)
    assert first["representative_documents"] == ["11", "9"] and first["text_previews"] == ["x" * 600, "one two"]
    assert first["mean_helpful_vote"] == 1.0 and got["S", 0]["mean_helpful_vote"] is None

