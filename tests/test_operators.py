"""Hand-built cases for the operators' edge rules and properties."""

import datetime as dt
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from reviewscope.operators import base as B
from reviewscope.operators import catalog as C
from reviewscope.operators import ranking as RK
from reviewscope.operators import sampling as S
from reviewscope.operators import signals as M
from reviewscope.operators import stats as ST
from reviewscope.operators import text as T
from reviewscope.operators import themes as K
from reviewscope.operators import topics as TP
from reviewscope.operators.lexicon import Lexicon, ThemeRule, load_lexicon


def test_price_is_first_number(spark):
    df = spark.createDataFrame([("12.50",), ("from 9.99",), ("None",), ("$1,299.99",), ("-5.00",), (None,), ("",)],
                               "price string")
    got = [r[0] for r in df.select(C.parse_price(F.col("price"))).collect()]
    assert got == [12.5, 9.99, None, 1.0, 5.0, None, None]


def _product(asin, rating_number, title, cat="electronics"):
    return Row(category_name=cat, parent_asin=asin, product_title=title, main_category="m", store="s",
               average_rating=4.0, rating_number=rating_number, price_amount=1.0, categories_json="[]",
               features_json="[]", description_json="[]", details_json="{}")


def test_product_dedupe_keeps_highest_rating_number(spark):
    rows = [_product("A", 5, "x"), _product("A", 9, "y"), _product("A", None, "a"), _product(None, 99, "z"),
            _product("B", 3, None), _product("B", 3, "b")]
    out = {r["parent_asin"]: r for r in C.dedupe_products(spark.createDataFrame(rows)).collect()}
    assert set(out) == {"A", "B"}
    assert out["A"]["rating_number"] == 9
    assert out["B"]["product_title"] is None  # NULL title sorts first


def test_catalog_filter_rules(spark):
    policy = spark.createDataFrame([
        ("allowed_main_category", "electronics", "Gadgets"),
        ("allowed_entity", "electronics", "Chargers"),
        ("excluded_main_category", "electronics", "Books"),
    ], "list_name string, category_name string, value string")
    base = dict(store="s", average_rating=4.0, rating_number=1, price_amount=1.0, features_json="[]",
                description_json="[]", details_json="{}", category_name="electronics", product_title="t")
    rows = [
        Row(parent_asin="p1", main_category=" Books ", categories_json='["Chargers"]', **base),
        Row(parent_asin="p2", main_category=None, categories_json='["Chargers","Chargers","Other"]', **base),
        Row(parent_asin="p3", main_category="Gadgets", categories_json=None, **base),
        Row(parent_asin="p4", main_category="Gadgets ", categories_json='["Other"]', **base),
    ]
    kept = {r["parent_asin"]: r["categories_json"]
            for r in C.filter_catalog(spark.createDataFrame(rows), policy).collect()}
    assert kept == {"p2": '["Chargers"]', "p3": "[]"}


def _review(**kw):
    d = dict(category_name="electronics", asin="a1", parent_asin="P", user_id="u", rating=5.0, helpful_vote=1,
             verified_purchase=True, review_title="t", review_text="good enough text here for the test ok",
             review_timestamp_ms=1, review_date=dt.date(2020, 1, 1), review_month=dt.date(2020, 1, 1))
    d.update(kw)
    return Row(**d)


def test_clean_reviews_ratings_votes_and_text(spark):
    rows = [_review(rating=0.0), _review(rating=None), _review(rating=4.5, helpful_vote=-1),
            _review(rating=3.0, review_text="a" * 29), _review(rating=3.0, review_text="b" * 30),
            _review(rating=3.0, review_text="1" * 30), _review(rating=3.0, review_text="")]
    out = B.clean_reviews(spark.createDataFrame(rows)).collect()
    assert len(out) == 5
    r45 = out[0]
    assert r45["rating"] == 5 and r45["helpful_vote_clean"] is None and r45["had_negative_helpful_vote"]
    ready = [r["is_text_analysis_ready"] for r in out[1:]]
    symbol = [r["is_symbol_only_text"] for r in out[1:]]
    assert ready == [False, True, False, False]
    assert symbol == [False, False, False, True]


def test_duplicates_one_primary_lowest_asin(spark):
    rows = [_review(asin="b2", review_text="same  text"), _review(asin="a1", review_text="same text"),
            _review(asin="c3", review_text="other text")]
    out = B.flag_duplicates(B.clean_reviews(spark.createDataFrame(rows))).collect()
    by = {r["asin"]: r for r in out}
    assert by["a1"]["is_primary_duplicate_record"] and not by["b2"]["is_primary_duplicate_record"]
    assert by["a1"]["duplicate_group_size"] == 2 and by["c3"]["duplicate_group_size"] == 1


def test_moving_mean_spans_ineligible_gap(spark):
    months = [dt.date(2020, m, 1) for m in (1, 2, 3, 4)]
    rows = [Row(category_name="c", review_month=m, review_count=n, average_rating=r, low_rating_ratio=0.0,
                helpful_vote_presence_ratio=0.0, long_review_ratio=0.0, is_trend_analysis_eligible=e,
                is_high_confidence_trend_period=False)
            for m, n, r, e in zip(months, [10, 10, 1, 10], [1.0, 2.0, 9.0, 3.0], [True, True, False, True])]
    out = {r["review_month"]: r["average_rating_3_month_moving_average"]
           for r in M.monthly_trends(spark.createDataFrame(rows)).collect()}
    assert out[dt.date(2020, 4, 1)] == pytest.approx(2.0) and dt.date(2020, 3, 1) not in out


def test_risk_score_example(spark):
    df = spark.createDataFrame([Row(low_rating_ratio=0.5, one_star_ratio=0.25, helpful_vote_presence_ratio=0.2,
                                    long_review_ratio=0.4, average_rating=3.0)])
    assert df.select(M.risk_score()).first()[0] == pytest.approx(0.375)


def test_discrete_percentiles_and_band_edges(spark):
    df = spark.createDataFrame([("c", float(v)) for v in range(1, 21)], "category_name string, price_amount double")
    cuts = ST.discrete_percentiles(df, ["category_name"], "price_amount", {"p25": 25, "p50": 50, "p95": 95}).first()
    assert (cuts["p25"], cuts["p50"], cuts["p95"]) == (5.0, 10.0, 19.0)
    banded = M.with_price_band(df, M.band_cuts(df))
    assert banded.where("price_amount = 5.0").first()["price_band"] == "Budget"


def test_hash_bucket_ranking_equals_single_window(spark):
    from pyspark.sql import Window
    df = spark.range(0, 3000).select(
        F.when(F.col("id") < 2000, "hot").otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string"))).alias("g"),
        F.md5(F.col("id").cast("string")).alias("h"), F.col("id"), F.lit(5).alias("lim"))
    fast = RK.rank_in_hash_order(df, ["g"], "h", [F.col("id")], prefix_chars=2)
    slow = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("h", "id")))
    assert fast.select("g", "id", "rank").exceptAll(slow.select("g", "id", "rank")).count() == 0
    limited = RK.rank_in_hash_order(df, ["g"], "h", [F.col("id")], limit_col="lim", prefix_chars=2)
    assert limited.groupBy("g").count().where("count != 5").count() == 0


def test_quota_and_chunks(spark):
    rows = []
    for p, n in (("A", 30), ("B", 50)):
        for i in range(n):
            rows.append(Row(sentiment_cohort="Dissatisfaction", verified_purchase=True, price_band="Budget",
                            issue_priority_level="Monitor", parent_asin=p, asin=f"{p}{i}", user_id=f"u{i}",
                            review_date=dt.date(2020, 1, 1), review_text_for_modeling=f"text {i}",
                            review_timestamp_ms=i))
    scope = spark.createDataFrame(rows)
    strata = spark.createDataFrame([Row(verified_purchase=True, price_band="Budget", issue_priority_level="Monitor",
                                        target_review_count_per_sentiment=10, is_selected_for_modeling=True)])
    sample = S.sample_reviews(scope, strata)
    q = {r["parent_asin"]: r["count"] for r in sample.groupBy("parent_asin").count().collect()}
    assert q == {"A": 4, "B": 7}
    chunks = sample.withColumn("c", F.ceil(F.col("review_rank_in_product_stratum") / F.lit(5)))
    assert chunks.where("parent_asin = 'B'").select("c").distinct().count() == 2


def test_cap_documents_keeps_while_before_under_target(spark):
    docs = spark.createDataFrame([
        Row(document_id=f"d{i}", sentiment_cohort="Satisfaction", verified_purchase=True, price_band="Budget",
            issue_priority_level="Monitor", sampled_review_count=60, aggregated_text="x") for i in range(3)])
    strata = spark.createDataFrame([Row(verified_purchase=True, price_band="Budget", issue_priority_level="Monitor",
                                        target_review_count_per_sentiment=100)])
    out = S.cap_documents(docs, strata).collect()
    assert len(out) == 2 and all(r["analysis_pool_role"] == "Comparison baseline" for r in out)


def test_collapse_and_clip(spark):
    df = spark.createDataFrame([("d1", "bad bad bad bad good"), ("d2", "   ")], "document_id string, aggregated_text string")
    out = {r["document_id"]: r for r in T.collapse_repeats(df).collect()}
    assert out["d1"]["collapsed_text"] == "bad bad good" and out["d1"]["had_long_run"]
    assert out["d2"]["collapsed_text"] == "" and not out["d2"]["had_long_run"]
    texts = [(f"n{n}", " review_boundary ".join(f"r{i}" for i in range(n))) for n in (140, 141)]
    clip = {r["document_id"]: r for r in T.clip_documents(
        spark.createDataFrame(texts, "document_id string, collapsed_text string")).collect()}
    assert not clip["n140"]["was_clipped"] and clip["n140"]["review_count_after"] == 140
    kept = clip["n141"]["clipped_text"].split(" review_boundary ")
    expect = [f"r{i}" for i in list(range(0, 40)) + list(range(50, 90)) + list(range(101, 141))]
    assert kept == expect


def test_modeling_tokens_lemma_stop_protected(spark):
    lex = Lexicon(lemmas={"chargers": "charger"}, stops=["the"], protected=["tv"])
    df = spark.createDataFrame([("d", "the tv chargers 123 ab review_boundary ok fine")],
                               "document_id string, clipped_text string")
    r = T.modeling_tokens(df, lex).first()
    assert r["modeling_text"] == "tv charger review_boundary fine" and r["token_count"] == 3


def test_lexicon_rows_without_target_are_skipped(spark):
    df = spark.createDataFrame(
        [(1, "family", "wifi", None), (2, "family", "router", "connectivity"), (3, "lemma", "cables", None),
         (4, "lemma", "chargers", "charger"), (5, "stop", "the", None)],
        "seq int, kind string, term string, replacement string")
    lex = load_lexicon(df)
    assert lex.families == {"connectivity": ["router"]}
    assert lex.lemmas == {"chargers": "charger"} and lex.stops == ["the"]


RULE = ThemeRule("power", 1, 1, ["charger"], ["charger"], ["not charging"], ["bag"], False, 0.85)
ANTENNA = ThemeRule("antenna", 2, 2, ["tv antenna"], ["tv antenna"], ["weak signal"], [], True, 0.75)


def test_theme_rules(spark):
    units = spark.createDataFrame([
        ("d1", 1, "Phone Case", "the charger is not charging"),
        ("d1", 2, "Phone Case", "the charger is not charging in the bag"),
        ("d2", 1, "Desk Lamp", "tv antenna weak signal"),
        ("d3", 1, "TV Antenna (Indoor)", "weak signal all day"),
    ], "document_id string, review_index int, product_display_name string, review_text string")
    m = {(r["document_id"], r["review_index"]): r["matched_buckets"]
         for r in K.match_themes(units, [RULE, ANTENNA]).collect()}
    assert m[("d1", 1)] == ["power"] and m[("d1", 2)] == [] and m[("d2", 1)] == [] and m[("d3", 1)] == ["antenna"]


def test_theme_precision_verdicts(spark):
    # Hand-typed label sheet rows, made up for the test.
    labels = spark.createDataFrame([
        (1, "positive", "power", "TRUE", None), (2, "positive", "power", "true", None),
        (3, "positive", "power", "FALSE", " wrong object "), (4, "positive", "power", " ", None),
        (5, "positive", "power", "maybe", None), (1, "positive", "power", "TRUE", None),
    ], "label_id long, sheet string, bucket_name string, verdict string, error_type string")
    rules = spark.createDataFrame([("power", 0.85)], "bucket_name string, precision_target double")
    r = K.theme_precision(labels, rules).first()
    assert (r["reviewed_count"], r["valid_count"]) == (3, 2)
    assert r["precision"] == pytest.approx(2 / 3) and r["decision"] == "Tighten rule"
    assert r["invalid_by_error_type"] == ["wrong object=1"]


def test_cooccurrence_lists_pairs_without_documents(spark):
    docs = spark.createDataFrame([("d1", "Topic modeling target", ["power"])],
                                 "document_id string, analysis_pool_role string, held_buckets array<string>")
    out = K.theme_cooccurrence(docs, [RULE, ANTENNA]).where("scope = 'All'").collect()
    assert len(out) == 1 and out[0]["joint_count"] == 0 and out[0]["joint_over_b"] == 0.0


def test_assign_topics_example(spark):
    w = spark.createDataFrame([("d", 0, 0.02), ("d", 1, 0.09), ("d", 2, 0.05)],
                              "document_id string, topic int, weight double")
    docs = spark.createDataFrame([Row(document_id="d", analysis_pool_role="Topic modeling target", price_band="Budget",
                                      issue_priority_level="Monitor", sampled_review_count=3, average_rating=2.0,
                                      average_helpful_vote=0.0)])
    r = TP.assign_topics(w, docs).first()
    assert r["dominant_topic"] == 1 and r["topic_margin"] == pytest.approx(0.04) and r["is_core_topic_member"]


def test_duplicate_flags_by_row_id_equal_window_flags(spark, data_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "review_raw.parquet"))
    core = C.standardize_reviews(raw)
    # Every odd review three times over, so groups of exact copies abound.
    core.unionByName(core).unionByName(core).write.parquet(str(tmp_path / "reviews"))
    stored = spark.read.parquet(str(tmp_path / "reviews"))
    with_id = stored.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                                          F.col("_metadata.row_index").alias("row")).alias("_row_id"))
    by_id = B.reviews_analysis_base(with_id, row_id="_row_id")
    by_window = B.reviews_analysis_base(stored)
    assert by_id.count() == by_window.count()
    assert by_id.exceptAll(by_window).count() == 0 and by_window.exceptAll(by_id).count() == 0
    per_group = by_id.groupBy(*B.DUPLICATE_KEYS).agg(
        F.count_if("is_primary_duplicate_record").alias("p"), F.count(F.lit(1)).alias("n"),
        F.min("duplicate_group_size").alias("lo"), F.max("duplicate_group_size").alias("hi"))
    assert per_group.where((F.col("p") != 1) | (F.col("n") != F.col("lo")) | (F.col("lo") != F.col("hi"))).count() == 0
